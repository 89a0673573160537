"""Which tokens of one tokenizer cover which of another, in each text and over all texts.

Both tokenizers spell out the same bytes, so their tokens can be laid side by
side.  Where tokens of both end at the same byte and the next ones start with a
space, a text is cut into windows, mostly of one word.  A window's alignment
depends on its token ids only, so it is worked out once per pair of id sequences
and then looked up.  A word's windows are kept for its next occurrence.

Two tokens are linked where their bytes overlap.  How often each pair of ids is
linked in the whole corpus shows which token of one vocabulary best stands for
one of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firesieve.llm.common import store
from firesieve.llm.token_counts import slices
from firesieve.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Pairs with at least this share of all links are sent to every task; there are at most a million of them.
COMMON_SHARE = 2 ** -20
# Words and windows that a task remembers.
CACHED = 150_000
# Words that are encoded side by side.
LINE_WORDS = 64
# A space after a letter or visible sign; one that ends a text stays with its word.
WORD_ENDS = re.compile(r"(?<=[\w!-~])(?= .)", re.DOTALL)
WORD_CLOSED = re.compile(r"[\w!-~]")

# Stands for a word whose bytes a tokenizer changes.
CHANGED = -1

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, counts array<int>"


class Runs:
    """Runs of numbers that are appended once and then read by their places."""

    def __init__(self):
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, len(self.values) + np.cumsum(sizes)])
        self.values = np.concatenate([self.values, values])

    def sizes(self, places: np.ndarray) -> np.ndarray:
        return self.ends[places + 1] - self.ends[places]

    def read(self, places: np.ndarray) -> np.ndarray:
        """The runs at these places, one after another."""
        sizes = self.sizes(places)
        return self.values[np.repeat(self.ends[places] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Vocabularies:
    """The two tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy.
        self.byte_level = Tokenizer.from_file(byte_path)
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
        self.a = [b""] * self.byte_level.get_vocab_size()
        for token, i in self.byte_level.get_vocab(with_added_tokens=False).items():
            self.a[i] = bytes(byte_of[c] for c in token)
        self.b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                  for i, piece in enumerate(map(self.pieces.id_to_piece, range(len(self.pieces))))]
        self.a_sizes, self.b_sizes = np.array(list(map(len, self.a))), np.array(list(map(len, self.b)))

    def encode(self, words: list[str]) -> tuple[list[str], list[np.ndarray]]:
        """The words whose bytes both tokenizers keep, in a new order; then for each tokenizer all ids and their number by word.

        Every word has its space before it.  Neither tokenizer looks past the end
        of a word that a space follows, so words are encoded side by side in lines.
        """
        lines, line = [], []
        for word in words:
            line.append(word)
            if len(line) == LINE_WORDS or not WORD_CLOSED.match(word[-1]):
                lines.append(line)
                line = []
        same, changed = self.encode_lines(lines + [line] if line else lines)
        if single := [[word] for line in changed if len(line) > 1 for word in line]:
            more, _ = self.encode_lines(single)
            same = [one + other for one, other in zip(same, more)]
        kept, *ids = same
        ends = np.cumsum([len(word.encode()) for word in kept])
        found = []
        for side, sizes in zip(ids, (self.a_sizes, self.b_sizes)):
            side = np.array(side, np.int64)
            found += [side, np.diff(np.searchsorted(np.cumsum(sizes[side]), ends, "right"), prepend=0)]
        return kept, found

    def encode_lines(self, lines: list[list[str]]) -> tuple[tuple[list, list, list], list[list[str]]]:
        """Words and ids of the lines whose bytes both tokenizers keep, and the other lines."""
        texts = ["".join(line) for line in lines]
        a = [found.ids for found in self.byte_level.encode_batch(texts, add_special_tokens=False)]
        b = self.pieces.encode([text[1:] for text in texts], num_threads=1)
        same, changed = ([], [], []), []
        for line, text, i, j in zip(lines, texts, a, b):
            if b"".join(map(self.a.__getitem__, i)) == text.encode() == b"".join(map(self.b.__getitem__, j)):
                for held, found in zip(same, (line, i, j)):
                    held.extend(found)
            else:
                changed.append(line)
        return same, changed


class Windows:
    """Alignments of windows by their token ids, worked out when first met."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.a, self.b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        self.a_spaced = np.array([t.startswith(b" ") for t in a])
        self.b_spaced = np.array([t.startswith(b" ") for t in b])
        ids = range(max(len(a), len(b)))
        self.written = np.array([f"{i}{sign}" for sign in ",|;" for i in ids], object).reshape(3, -1)
        self.clear()

    def clear(self) -> None:
        # A window is a pair of id sequences, packed with four bytes for each id.
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.group_counts, self.links = np.zeros(0, np.int64), Runs()

    def align(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Work out new windows side by side, as one long line of bytes that both tokenizers cut."""
        a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in zip(*windows))
        a_ends, b_ends = np.cumsum(self.a[a]), np.cumsum(self.b[b])
        a_last, b_last = (np.cumsum([len(w[side]) // 4 for w in windows]) for side in (0, 1))
        window_ends = a_ends[a_last - 1]
        # Between two neighbouring cuts lies one token of each side: a link.
        cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        twice = np.diff(cuts, prepend=0) == 0
        cuts, shared = cuts[~twice], cuts[twice]
        links = a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        written = np.concatenate([self.written[(shared[a_group] == a_ends) * 1, a],
                                  self.written[(shared[b_group] == b_ends) * 2, b]])
        signs = written[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        ends = (a_last + b_last).tolist()
        self.known.update(zip(windows, range(len(self.groups), len(self.groups) + len(windows))))
        self.groups += ["".join(signs[start:end]) for start, end in zip([0] + ends, ends)]
        counts = np.diff(np.searchsorted(shared, window_ends, "right"), prepend=0)
        self.group_counts = np.concatenate([self.group_counts, counts])
        self.links.append(links, np.diff(np.searchsorted(cuts, window_ends, "right"), prepend=0))

    def of_words(self, a_ids: np.ndarray, b_ids: np.ndarray, a_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of all words, as places, and their number in each word."""
        a_starts, b_starts = np.cumsum(self.a[a_ids]) - self.a[a_ids], np.cumsum(self.b[b_ids]) - self.b[b_ids]
        # Every word starts with a space in both, so windows end with their word.
        a_marks, b_marks = np.flatnonzero(self.a_spaced[a_ids]), np.flatnonzero(self.b_spaced[b_ids])
        _, a_at, b_at = np.intersect1d(a_starts[a_marks], b_starts[b_marks], assume_unique=True, return_indices=True)
        a_cuts, a, b = a_marks[a_at], a_ids.astype(np.uint32).tobytes(), b_ids.astype(np.uint32).tobytes()
        a_from, b_from = (4 * a_cuts).tolist(), (4 * b_marks[b_at]).tolist()
        windows = [(a[a0:a1], b[b0:b1]) for a0, a1, b0, b1 in zip(
            a_from, a_from[1:] + [len(a)], b_from, b_from[1:] + [len(b)])]
        if fresh := list(set(windows) - self.known.keys()):
            self.align(fresh)
        places = np.fromiter(map(self.known.__getitem__, windows), np.int64, len(windows))
        return places, np.diff(np.searchsorted(a_cuts, np.cumsum(a_counts)), prepend=0)


class Words:
    """The words met so far, each with its space before it, their tokens' numbers and their windows."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies, self.windows = vocabularies, Windows(vocabularies.a, vocabularies.b)
        self.clear()

    def clear(self) -> None:
        self.windows.clear()
        self.known: dict[str, int] = {}
        self.n_a, self.n_b, self.places = np.zeros(0, np.int64), np.zeros(0, np.int64), Runs()

    def learn(self, words: list[str]) -> None:
        kept, (a_ids, a_counts, b_ids, b_counts) = self.vocabularies.encode(words)
        self.known.update(dict.fromkeys(words, CHANGED))
        self.known.update(zip(kept, range(len(self.n_a), len(self.n_a) + len(kept))))
        self.n_a, self.n_b = np.concatenate([self.n_a, a_counts]), np.concatenate([self.n_b, b_counts])
        if kept:
            self.places.append(*self.windows.of_words(a_ids, b_ids, a_counts))

    def of_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The words of each text behind a space; none if a tokenizer changes its bytes."""
        words = [WORD_ENDS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > CACHED:
            self.clear()
        if fresh := list(set().union(*words) - self.known.keys()):
            self.learn(fresh)
        for each in words:
            found = np.fromiter(map(self.known.__getitem__, each), np.int64, len(each))
            yield found if CHANGED not in found else found[:0]


def align_texts(texts: list[str], words: Words) -> Iterator[tuple]:
    """One row of ``ALIGNED`` for each text."""
    windows = words.windows
    for part in slices(texts):
        for found in words.of_texts(part):
            places = words.places.read(found)
            links = np.sort(windows.links.read(places))
            firsts = np.flatnonzero(np.diff(links, prepend=-1))
            yield (int(words.n_a[found].sum()), int(words.n_b[found].sum()), int(windows.group_counts[places].sum()),
                   len(links), "".join(map(windows.groups.__getitem__, places.tolist()))[:-1], links[firsts],
                   np.diff(firsts, append=len(links)).astype(np.int32))


def aligned(docs: DataFrame, byte_path: str, piece_path: str, digest_groups: bool = False) -> DataFrame:
    """``docs`` with a struct ``alignment`` (see ``ALIGNED``) for the column ``text``.

    ``groups`` lists the shortest runs of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2``; ``digest_groups`` asks for its SHA-256 instead, empty for
    a text without tokens.  ``pairs`` are the linked ids, the first one times
    2^32 plus the second, and ``counts`` how often the text links them.  Texts
    that are null or empty, or that one tokenizer changes, have no tokens.
    """
    @F.pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = Words(Vocabularies(byte_path, piece_path))
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for texts in batches:
            found = pd.DataFrame(align_texts(texts.fillna("").tolist(), words), columns=names)
            if digest_groups:
                found["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in found["groups"]]
            yield found

    return docs.withColumn("alignment", align("text"))


def pair_counts(found: DataFrame) -> DataFrame:
    """``(pair, n, best)``: each pair's links in all texts, and whether no other pair of its second id has more."""
    each = found.select(F.explode(F.arrays_zip("alignment.pairs", "alignment.counts")).alias("link"))
    counts = store(each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.counts").alias("n")), "pair-counts")
    second = F.col("pair").bitwiseAND(2 ** 32 - 1)
    most = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", second).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_totals(found: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` over each text's links to aligned texts.

    Pairs that make up at least ``common_share`` of all links are looked up in a
    table that every task gets; it has at most ``1 / common_share`` rows.  The
    links of rarer pairs are joined with their counts; none of these pairs has
    more than that share of the rows, so none can fill a task.
    """
    spark = found.sparkSession
    found = store(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = store(pair_counts(found), "pair-table")
    least = (counts.agg(F.sum("n")).first()[0] or 0) * common_share
    common = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, totals, best = shared.value
        for batch in batches:
            links = batch.column("pairs")
            sizes = links.value_lengths().to_numpy(zero_copy_only=False)
            pairs, n = links.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], text[known], n[known] * best[at[known]])
            np.add.at(sums[1], text[known], n[known] * totals[at[known]])
            starts = np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=len(sizes)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(starts, pa.array(pairs[~known])),
                 pa.ListArray.from_arrays(starts, pa.array(n[~known]))],
                names=["row", "n_best", "count_sum", "rare", "rare_counts"])

    sums = store(found.select("row", "alignment.pairs", "alignment.counts").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rare array<long>, rare_counts array<long>"), "link-sums")
    rare = (sums.select("row", F.explode(F.arrays_zip("rare", "rare_counts")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_counts").alias("times"))
            .join(counts.where(F.col("n") < least), "pair")
            .select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    totals = sums.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(totals, "row").drop("row")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens of every document match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    found = aligned(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE), digest_groups=True)
    return with_link_totals(found.drop("text")).select(
        "doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")], "n_best", "count_sum",
        F.col("alignment.groups").alias("groups_sha256"))
