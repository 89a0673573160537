"""Token counts as a SentencePiece model with merges gives them.

Such a model starts from characters and always merges the pair of neighbours
whose piece ranks lowest, the leftmost of equals.  Nothing merges across a space
that follows another character, nor between two characters that stand side by
side in no piece.  Texts fall apart there into short sequences, which recur.

New sequences are merged together, held as one ragged array: each step finds the
lowest-ranked pair of every sequence and merges all of them at once.  Characters
without a piece count as their bytes, as the model spells them out.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import free_name
from firesieve.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
WORDS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
CHARS = 0x110000
NEVER = np.iinfo(np.int32).max
CACHED_WORDS = 400_000
SLICE_CHARS = 1_000_000
# Sequences up to this length merge in steps over arrays; a step costs their whole length.
LONGEST_STEPPED = 256


class Merges:
    """The pairs of symbols that a model merges.  A symbol is a piece's id, or the piece count plus a character."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = len(model)
        ids = {model.id_to_piece(i): i for i in range(self.pieces)
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        chars = np.arange(CHARS)
        self.symbol = (self.pieces + chars).astype(np.int64)
        self.tokens = np.concatenate([np.ones(self.pieces, np.int64), 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)])
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        place = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}

        def symbol(part: str) -> int | None:
            return int(self.symbol[ord(part)]) if len(part) == 1 else ids.get(part)

        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 21 | right] = place[model.get_score(i)], i
        self.keys = np.array(sorted(pairs), np.int64)
        # One more entry stands for pairs that don't merge.
        self.rank = np.array([pairs[k][0] for k in self.keys.tolist()] + [NEVER], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()] + [0], np.int64)
        self.neighbours = np.unique([int(self.symbol[ord(a)]) << 21 | int(self.symbol[ord(b)])
                                     for piece in ids for a, b in zip(piece, piece[1:])])

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The entry of each pair."""
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; no word is empty."""
        sizes = np.array([len(w) for w in words])
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts = np.zeros(len(symbols), bool)
        starts[np.cumsum(sizes) - sizes] = True
        pairs = symbols[:-1] << 21 | symbols[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        starts[1:] |= self.neighbours[at] != pairs
        firsts = np.flatnonzero(starts)
        lengths = np.diff(np.append(firsts, len(symbols)))
        counts = np.zeros(len(firsts), np.int64)
        for k in np.flatnonzero(lengths > LONGEST_STEPPED):
            counts[k] = self.count_long(symbols[firsts[k]:firsts[k] + lengths[k]].tolist())
        short = np.flatnonzero(lengths <= LONGEST_STEPPED)
        kept = np.repeat(lengths <= LONGEST_STEPPED, lengths)
        counts[short] = self.merge_all(symbols[kept], lengths[short])
        word = np.repeat(np.arange(len(words)), sizes)[firsts]
        return np.bincount(word, counts, len(words)).astype(np.int64)

    def merge_all(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the lowest-ranked pair of every sequence at once until none is left; the tokens of each."""
        counts, live = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
        entry = np.full(len(symbols), len(self.keys))
        entry[:-1] = self.find(symbols[:-1], symbols[1:])
        entry[np.cumsum(lengths) - 1] = len(self.keys)
        while len(live):
            firsts = np.cumsum(lengths) - lengths
            # Rank first, then position: the leftmost of equals wins.
            best = np.minimum.reduceat(self.rank[entry] << 32 | np.arange(len(symbols)), firsts)
            going = best >> 32 != NEVER
            if not going.all():
                tokens = np.add.reduceat(self.tokens[symbols], firsts)
                counts[live[~going]] = tokens[~going]
                kept = np.repeat(going, lengths)
                shift = np.cumsum(~kept)
                symbols, entry, live, lengths, best = symbols[kept], entry[kept], live[going], lengths[going], best[going]
                at = best & 0xFFFFFFFF
                at -= shift[at]
            else:
                at = best & 0xFFFFFFFF
            if not len(live):
                break
            symbols[at] = self.merged[entry[at]]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(lengths) - 1] = True
            ends[at] |= ends[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            symbols, entry, ends, lengths = symbols[kept], entry[kept], ends[kept], lengths - 1
            for changed in (at, at[at > 0] - 1):
                right = symbols[np.minimum(changed + 1, len(symbols) - 1)]
                entry[changed] = np.where(ends[changed], len(self.keys), self.find(symbols[changed], right))
        return counts

    def count_long(self, symbols: list[int]) -> int:
        """The same for one long sequence, pair by pair from a heap, whose time grows with its length only."""
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        table = self.table()
        heap = [(*table[pair], i, pair) for i in range(size - 1) if (pair := symbols[i] << 21 | symbols[i + 1]) in table]
        heap = [(rank, i, merged, pair) for rank, merged, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, merged, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= size or symbols[i] << 21 | symbols[j] != pair:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (found := table.get(symbols[left] << 21 | symbols[right])):
                    heapq.heappush(heap, (found[0], left, found[1], symbols[left] << 21 | symbols[right]))
        return int(self.tokens[[s for s in symbols if s >= 0]].sum())

    def table(self) -> dict[int, tuple[int, int]]:
        """The pairs as a dictionary, built when the first long sequence needs it."""
        if not hasattr(self, "_table"):
            self._table = dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.merged.tolist())))
        return self._table


def slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about a million characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def count_texts(texts: list[str], merges: Merges, known: dict[str, int]) -> list[int]:
    """The tokens of each text.  ``known`` holds the counts of words seen before and is kept within its limit."""
    found = []
    for part in slices(texts):
        words = [WORDS.findall(" " + text) if text else [] for text in part]
        if len(known) > CACHED_WORDS:
            known.clear()
        fresh = list(set().union(*words) - known.keys())
        if fresh:
            known.update(zip(fresh, merges.count(fresh).tolist()))
        found += [sum(map(known.__getitem__, ws)) for ws in words]
    return found


def with_token_count(docs: DataFrame, path: str, column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` under the model file at ``path``, which every executor can open.

    Null and empty texts have none.  The model puts a space before every text;
    begin and end marks don't count.  If ``docs`` has ``column`` already, the
    new one gets underscores at its end.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, known = Merges(path), {}
        for texts in batches:
            yield pd.Series(count_texts(texts.fillna("").tolist(), merges, known), dtype="int64")

    return docs.withColumn(free_name(docs, column), count("text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = with_token_count(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
