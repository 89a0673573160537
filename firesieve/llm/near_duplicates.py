"""Groups of near-duplicate texts: an n-gram Jaccard join.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least the threshold.  MinHash bands put similar texts into
common buckets, and the shingles themselves decide.

Texts that share buckets, directly or through others, form a family.  Inside a
family all pairs are candidates, in blocks, so that a large family is spread over
many tasks.  A pair's MinHash values are compared a few at a time.  Once the
matches so far make a similarity at the threshold too improbable, the pair is
dropped; the shingles of the rest are compared exactly.  A block returns one row
for each linked text, with the number of its links, and never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import free_name, store
from firesieve.llm.contamination import gram_keys, split_words
from firesieve.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
BLOCK = 512
# A pair is dropped when its probability of reaching the threshold falls below this.
TOLERANCE = 1e-6

_rng = np.random.default_rng(20)
FACTORS = _rng.integers(0, 2 ** 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(0, 2 ** 32, HASHES, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Distinct keys of the text's word runs; a shorter text is one run of all its words."""
    words = split_words(text)
    return np.unique(gram_keys(words, min(SHINGLE, max(1, len(words)))))


def min_hashes(keys: np.ndarray) -> np.ndarray:
    x = (keys.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 2 ** 32 - 1, np.uint32)
    for k in range(0, len(x), 2048):
        lowest = np.minimum(lowest, (x[k:k + 2048, None] * FACTORS + OFFSETS).min(0))
    return lowest


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of values."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + rows[:, k]
    return (key ^ (key >> np.uint64(31))).view(np.int64)


def jaccard(a: str, b: str) -> float:
    x, y = shingles(a), shingles(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


def describe_texts(docs: DataFrame) -> DataFrame:
    """``(text_key, bands)`` for each row of ``docs(text_key, text)`` that has a word."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                keys = shingles(text)
                if len(keys):
                    rows.append((key, band_keys(min_hashes(keys))))
            yield pd.DataFrame(rows, columns=["text_key", "bands"])

    return docs.mapInPandas(describe, "text_key string, bands array<bigint>")


@cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each band of MinHash values, the matches that a pair needs to stay a candidate.

    With every similarity equally probable beforehand, m matches among n values
    leave a Beta(m + 1, n - m + 1) distribution.  Its part above the threshold t
    equals the chance of at most m successes in n + 1 trials that succeed with t.
    """
    least = []
    for n in range(ROWS, HASHES + 1, ROWS):
        above, m = 0.0, 0
        while (above := above + math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)) < tolerance:
            m += 1
        least.append(m)
    return least


def links_among(texts: list[str], sides: np.ndarray, crossing: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text, one text of its linked group and the number of its links.

    When ``crossing``, only texts of different sides are compared.
    """
    keys = [shingles(t) for t in texts]
    # Sorted by size, the texts that can be similar to one follow it directly.
    order = np.argsort([len(k) for k in keys], kind="stable")
    sizes, sides = np.array([len(keys[k]) for k in order]), sides[order]
    signatures = np.stack([min_hashes(keys[k]) for k in order])
    _, numbers = np.unique(np.concatenate([keys[k] for k in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts, stops = ends - sizes, np.searchsorted(sizes, sizes / threshold + 1e-6, "right")
    held = np.zeros(len(numbers), np.uint8)
    labels, counts = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    for i, stop in enumerate(stops):
        near = np.arange(i + 1, stop)
        if crossing:
            near = near[sides[near] != sides[i]]
        matches = np.zeros(len(near), np.int64)
        for at, least in zip(range(0, HASHES, ROWS), least_matches(threshold)):
            matches += (signatures[near, at:at + ROWS] == signatures[i, at:at + ROWS]).sum(1)
            near, matches = near[matches >= least], matches[matches >= least]
        if not len(near):
            continue
        firsts = np.cumsum(sizes[near]) - sizes[near]
        held[numbers[starts[i]:ends[i]]] = 1
        both = np.add.reduceat(
            held[numbers[np.repeat(starts[near] - firsts, sizes[near]) + np.arange(sizes[near].sum())]], firsts, dtype=np.int64)
        held[numbers[starts[i]:ends[i]]] = 0
        near = near[both / (sizes[i] + sizes[near] - both) >= threshold]
        if len(near):
            counts[i] += len(near)
            counts[near] += 1
            joined = np.unique(np.append(labels[near], labels[i]))
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
    back = np.argsort(order)
    return order[labels][back], counts[back]


def merge_groups(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links(a, b)``; connected ids have the same root, one of them.

    Every id joins the neighbour (or itself) that a hash ranks first, and links
    are then drawn between those.  Each round ranks anew, so that the graph
    shrinks by a constant share whatever its shape.
    """
    edges = store(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    rounds = []
    while not edges.isEmpty():
        rank, own = (F.xxhash64(F.lit(len(rounds)), c) for c in ("b", "a"))
        nearest = edges.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), "b")).alias("first"))
        chosen = store(nearest.select(F.col("a").alias("id"), F.when(own < F.col("first.rank"), F.col("a")).otherwise(
            F.col("first.b")).alias("root")), "roots")
        rounds.append(chosen)
        drawn = (edges.join(chosen.select(F.col("id").alias("a"), F.col("root").alias("x")), "a")
                 .join(chosen.select(F.col("id").alias("b"), F.col("root").alias("y")), "b").where("x != y"))
        edges = store(drawn.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        # Ids that had no link left keep their root.
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("last"))
        roots = rounds.pop().join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    return store(roots, "groups")


def find_families(texts: DataFrame) -> DataFrame:
    """``(id, root)`` for the texts that share a bucket with another one, directly or through others."""
    members = texts.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return merge_groups(members.join(shared, "bucket").where("id != a").select("a", F.col("id").alias("b")).distinct())


def family_links(members: DataFrame, threshold: float) -> DataFrame:
    """``(id, near, n_links)`` from each block that has links of a text in ``members(id, root, text)``.

    ``near`` is a text of the same group.  Families of more than ``BLOCK`` texts
    are divided, and each two of their parts meet in one block; small families
    share blocks.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    n_blocks = members.count() // BLOCK + 1
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = members.join(sizes, "root").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select(
        "id", "root", "text", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(n_blocks))).otherwise(-1 - F.col("root")).alias("block"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in block.groupby("root"):
            if len(family) > 1:
                crossing = family["low"].iloc[0] != family["high"].iloc[0]
                labels, counts = links_among(family["text"].tolist(), family["part"].to_numpy(), crossing, threshold)
                ids = family["id"].to_numpy()
                found.append(pd.DataFrame({"id": ids, "near": ids[labels], "n_links": counts})[counts > 0])
        return pd.concat(found) if found else pd.DataFrame({"id": [], "near": [], "n_links": []}, dtype="int64")

    return dealt.groupBy("block", "low", "high").applyInPandas(compare, "id long, near long, n_links long")


def group_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(text_key, group_key, n_links)`` for each distinct text of ``docs(text_key, text)`` that has a word.

    ``group_key`` is the key of one text of the group; ``n_links`` counts the
    other texts that are linked to the text.
    """
    rows = describe_texts(docs)
    texts = store(rows.groupBy("text_key").agg(F.first("bands").alias("bands"))
                  .withColumn("id", F.monotonically_increasing_id()), "texts")
    families = find_families(texts).join(texts.select("id", "text_key"), "id")
    wording = docs.join(families.select("id", "text_key"), "text_key").groupBy("id").agg(F.first("text").alias("text"))
    members = store(families.select("id", "root").join(wording, "id"), "families")
    links = store(family_links(members, threshold), "links")
    groups = merge_groups(links.select(F.col("near").alias("a"), F.col("id").alias("b")).distinct())
    found = groups.join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id")
    named = found.join(texts.select(F.col("id").alias("root"), F.col("text_key").alias("group_key")), "root").select(
        "id", "group_key", "n_links")
    return texts.select("id", "text_key").join(named, "id", "left").select(
        "text_key", F.coalesce("group_key", "text_key").alias("group_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``docs(doc_id, text)`` with its group: ``(doc_id, class_id, n_links, n_copies)``.

    ``class_id`` is the smallest id in the group, ``n_links`` the number of
    other texts linked to the document's own, ``n_copies`` the number of
    documents with exactly its text.  Texts without a word are never grouped:
    null and empty texts get their own id, no links and one copy.
    """
    docs = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    groups = store(group_texts(docs.select("text_key", "text").where(F.col("text").isNotNull()), threshold), "text-groups")
    ids = docs.select("doc_id", "text_key")
    copies = ids.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    texts = groups.join(copies, "text_key")
    classes = texts.groupBy("group_key").agg(F.min("first_id").alias("class_id"))
    texts = texts.join(classes, "group_key").select("text_key", "class_id", "n_links", "n_copies")
    # Null keys go to one task in an outer join; those rows need no partner.
    single = ids.where(F.col("text_key").isNull()).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    joined = ids.where(F.col("text_key").isNotNull()).join(texts, "text_key", "left").select(
        "doc_id", F.when(F.col("n_copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
    return joined.unionByName(single)


def keep_one_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; texts without a word all stay."""
    name = free_name(docs, "text_key")
    keyed = docs.withColumn(name, F.md5("text"))
    texts = keyed.select(F.col(name).alias("text_key"), "text").where(F.col("text").isNotNull())
    groups = store(group_texts(texts, threshold), "text-groups")
    leaders = groups.where(F.col("text_key") == F.col("group_key")).select(F.col("text_key").alias(name))
    kept = keyed.join(leaders, name, "left_semi").dropDuplicates([name])
    wordless = keyed.where(~F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}_]"), F.lit(False)))
    return kept.unionByName(wordless).select(*[F.col(f"`{c}`") for c in docs.columns])


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
