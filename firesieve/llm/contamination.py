"""Benchmark passages in training text, edited copies included.

A Smith-Waterman alignment of the words scores a text against an item, so that
changed, missing and added words cost little.  Only places that can reach the
wanted score are aligned.  They are told by seeds: a few words in order, with a
word or two skipped between them.  An alignment with a given score has room for
only so many edits, so it must hold a certain number of seeds close together;
places with fewer are passed over, and no place is dropped for having common ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import free_name
from firesieve.sources.tables import read_table

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SCORE = 0.5
LEAST_WORDS = 4
# Item words that one pass over the texts looks for; more items take more passes.
BLOCK_WORDS = 250_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_ids(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_keys(words: list[str], size: int) -> np.ndarray:
    """A signed 64-bit key for each run of ``size`` words; texts with fewer words have none."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    ids = word_ids(words)
    n = len(words) - size + 1
    keys = ids[:n].copy()
    for k in range(1, size):
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + ids[k:k + n]
    return keys.view(np.int64)


def seed_keys(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and first places of all seeds: ``size`` words in order with fewer than ``size`` skipped between them.

    Words with the id 0 are in no seed.
    """
    known = ids != 0
    ways = [(0, d) for d in range(1, 3)] if size == 2 else [(0, a, b) for a in range(1, 4) for b in range(a + 1, 5)]
    keys, starts = [], []
    for way in ways:
        n = max(0, len(ids) - way[-1])
        start = np.flatnonzero(np.logical_and.reduce([known[step:step + n] for step in way]))
        key = ids[start]
        for step in way[1:]:
            key = (key ^ (key >> np.uint64(29))) * MIX + ids[start + step]
        keys.append(key)
        starts.append(start)
    return np.concatenate(keys), np.concatenate(starts)


def least_seeds(n_words: int, min_score: float) -> tuple[int, int]:
    """``(size, number)`` of the seeds that any alignment with ``min_score`` shares with an item of ``n_words``.

    An alignment with M matches and C edits scores 2M - C.  Seeds of two words
    that it does not hold cost it two edits each, so at least ``min_score *
    n_words - 1`` are left; those of three words cost three, and each edit
    breaks two of them at most.  Three words are rarer, but short items have
    room for too few.
    """
    three = (4 * min_score - 1) * n_words / 3 - 2
    return (3, math.ceil(three - 1e-9)) if three > 1e-9 else (2, max(1, math.ceil(min_score * n_words - 1 - 1e-9)))


def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Best local alignment: its share of a perfect score for ``item``, and where it begins and ends in ``passage``.

    One row of the matrix at a time; gaps along the row are a running maximum.
    """
    if not item or not passage:
        return 0.0, 0, 0
    numbers: dict[str, int] = {}
    a = [numbers.setdefault(w, len(numbers)) for w in item]
    b = np.array([numbers.get(w, -1) for w in passage])
    n = len(b)
    slope = GAP * np.arange(n + 1)
    row, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best, begin, end = 0, 0, 0
    for word in a:
        step = np.zeros(n + 1, np.int64)
        source = np.arange(n + 1)
        diagonal = row[:-1] + np.where(b == word, MATCH, MISMATCH)
        up = row[1:] + GAP
        step[1:] = np.maximum(np.maximum(diagonal, up), 0)
        source[1:] = np.where(step[1:] == 0, source[1:], np.where(diagonal >= up, origin[:-1], origin[1:]))
        lifted = step - slope
        top = np.maximum.accumulate(lifted)
        leader = np.maximum.accumulate(np.where(lifted == top, np.arange(n + 1), 0))
        row, origin = top + slope, source[leader]
        at = int(row.argmax())
        if row[at] > best:
            best, begin, end = int(row[at]), int(origin[at]), at
    return best / (MATCH * len(item)), begin, end


class Seeds(NamedTuple):
    """The seeds of one size, sorted by key, with the number of their item; ``used`` tells by a key's top bits that it may be one."""

    size: int
    used: np.ndarray
    shift: np.uint64
    keys: np.ndarray
    owners: np.ndarray


class ItemIndex:
    """Items of a benchmark and their seeds, to find in one text after another."""

    def __init__(self, items: list[tuple[object, list[str]]], min_score: float):
        self.items, self.min_score = items, min_score
        vocabulary = list({w for _, words in items for w in words})
        self.numbers = dict(zip(vocabulary, word_ids(vocabulary).tolist()))
        least = [least_seeds(len(words), min_score) for _, words in items]
        self.needed = np.array([n for _, n in least], np.int64)
        # An alignment that reaches the score covers no more words of the text.
        self.reach = np.array([math.ceil(len(words) * max(1, 3 - 2 * min_score)) for _, words in items], np.int64)
        self.seeds = []
        for size in sorted({s for s, _ in least}):
            found = [(k, np.unique(seed_keys(word_ids(items[k][1]), size)[0])) for k, (s, _) in enumerate(least) if s == size]
            keys = np.concatenate([x for _, x in found])
            owners = np.repeat([k for k, _ in found], [len(x) for _, x in found])
            order = np.argsort(keys, kind="stable")
            bits = max(12, (8 * len(keys)).bit_length())
            used, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
            used[keys >> shift] = True
            self.seeds.append(Seeds(size, used, shift, keys[order], owners[order]))

    def places(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """``(item number, begin, end)`` of the stretches that hold enough seeds of an item."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        for seeds in self.seeds:
            keys, starts = seed_keys(ids, seeds.size)
            hit = np.flatnonzero(seeds.used[keys >> seeds.shift])
            first = np.searchsorted(seeds.keys, keys[hit])
            count = np.searchsorted(seeds.keys, keys[hit], "right") - first
            total = int(count.sum())
            if not total:
                continue
            rows = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            # Each place of the text counts once for an item.
            pairs = np.unique(seeds.owners[rows] * len(ids) + np.repeat(starts[hit], count))
            owner, at = np.divmod(pairs, len(ids))
            last = np.arange(len(pairs)) + self.needed[owner] - 1
            inside = np.minimum(last, len(pairs) - 1)
            enough = (last < len(pairs)) & (owner[inside] == owner) & (at[inside] - at <= self.reach[owner])
            owner, at = owner[enough], at[enough]
            if not len(at):
                continue
            reach = self.reach[owner]
            cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(at) > 2 * reach[1:])) + 1
            for part in np.split(np.arange(len(at)), cuts):
                k = part[0]
                yield int(owner[k]), max(0, int(at[k] - reach[k])), int(at[part[-1]] + reach[k])

    def leaks(self, text: str) -> Iterator[tuple[object, float, int, int]]:
        """``(item_id, score, start_word, end_word)`` of the places where ``text`` holds an item."""
        words = split_words(text)
        for k, begin, end in self.places(words):
            item_id, item = self.items[k]
            score, start, stop = align(item, words[begin:end])
            if score >= self.min_score:
                yield item_id, score, begin + start, begin + stop


def item_blocks(items: DataFrame, min_score: float) -> Iterator[ItemIndex]:
    """The items in parts of about ``BLOCK_WORDS`` words, so that neither driver nor tasks hold all of a large benchmark."""
    size = F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]+"))
    n_blocks = (items.select(F.sum(size)).first()[0] or 0) // BLOCK_WORDS + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).distinct().collect()
        split = [(r["item_id"], split_words(r["text"])) for r in rows]
        split = [x for x in split if len(x[1]) >= LEAST_WORDS]
        if split:
            yield ItemIndex(split, min_score)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs ``(key, item_id, score, start_word, end_word)`` of texts that hold most of an item.

    ``docs`` has ``key`` and ``text``, ``items`` has ``item_id`` and ``text``.
    ``score`` is 1 for a word-for-word copy; pairs below ``min_score``, which
    must be over 0.25, are left out.  A pair appears once, with its best place.
    Null and empty texts, and items of fewer than four words, have no leaks;
    repeated rows count as one.
    """
    if min_score <= 0.25:
        raise ValueError("min_score must be over 0.25")
    docs = docs.select(F.col(key).alias("key"), "text").where(F.col("text").isNotNull())
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    names = ["key", "item_id", "score", "start", "end"]
    kinds = f"key {docs.schema['key'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    schema = f"{kinds}, score double, start int, end int"

    def scan(index: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def batches_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(k, *leak) for k, text in zip(batch["key"], batch["text"])
                                    for leak in index.value.leaks(text)], columns=names)

        return batches_of

    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, min_score):
        found = found.unionByName(docs.mapInPandas(scan(docs.sparkSession.sparkContext.broadcast(block)), schema))
    best = found.groupBy("key", "item_id").agg(F.max(F.struct("score", (-F.col("start")).alias("start"), "end")).alias("b"))
    return best.select(F.col("key").alias(key), "item_id", F.col("b.score").alias("score"),
                       (-F.col("b.start")).alias("start_word"), F.col("b.end").alias("end_word"))


def drop_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; null texts stay."""
    name = free_name(docs, "text_key")
    keyed = docs.withColumn(name, F.md5("text"))
    leaks = find_leaks(keyed.select(name, "text").where(F.col("text").isNotNull()), items, name, min_score)
    kept = keyed.where(F.col("text").isNotNull()).join(leaks.select(name).distinct(), name, "left_anti")
    return kept.unionByName(keyed.where(F.col("text").isNull())).select(*[F.col(f"`{c}`") for c in docs.columns])


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds, whole or edited."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
