"""SentencePiece encoding with the N best segmentations, and decoding.

The pieces of a text form a lattice.  A forward Viterbi pass finds the best
score up to every position; a backward A* search then takes these scores as its
heuristic.  They are exact, so the search completes segmentations in order of
score and never follows a worse one first.

A word's pieces hold one space at most, at its start, and runs of spaces have
pieces of their own, so the lattice falls into words.  Words recur, which lets a
task keep their best segmentation and the loss of their second best; the N best segmentations of a text differ from its best only in
the N - 1 words that lose least, and only those are searched.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import free_name
from firesieve.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Stands for a space sign that the text itself holds; no valid text holds a lone surrogate.
LITERAL_SPACE = "\udc81"
UNUSED_SCORE = -1e8
BYTE_SCORE = -14.0
SCORE_UNITS = 2 ** 32
CACHED_WORDS = 400_000
LONGEST_BATCHED = 40
FEWEST_BATCHED = 30
BATCH_CHARS = 1_000_000
# Marked spaces in a row, without the one that the next word starts with.
SPACE_RUN = re.compile(f"{SPACE}(?: {SPACE})+(?= {SPACE}|\n|$)")

ENCODED = ("ids array<int>, score double, "
           "alternatives array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>, "
           "round_trip boolean")


@dataclass
class PieceModel:
    """Pieces with their ids and log probabilities, the ids of the 256 byte pieces, and each id's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    table: list[bytes]
    longest: int


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a model file; by default the piece model in the folder that ``TOKENIZER_DIR`` names.

    Models made by merging have the merge order for scores.  Frequencies fall
    with that order roughly as Zipf's law says, which gives log probabilities.
    """
    processor = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = len(processor)
    names = [processor.id_to_piece(i) for i in range(size)]
    byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    special = {i for i in range(size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
    raw = {i: processor.get_score(i) for i in range(size) if i not in special}
    lowest = min(s for s in raw.values() if s > UNUSED_SCORE)
    # Space signs, alone and in runs, count as the rarest pieces in models that give them no score.
    raw = {i: s if names[i].strip(SPACE) else max(s, lowest - 1) for i, s in raw.items()
           if s > UNUSED_SCORE or not names[i].strip(SPACE)}
    if all(s == int(s) for s in raw.values()):
        total = math.log(sum(1 / (2.7 - s) for s in raw.values()))
        raw = {i: -math.log(2.7 - s) - total for i, s in raw.items()}
    table = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    for b, i in enumerate(byte_ids):
        table[i] = bytes([b])
    return PieceModel({names[i]: i for i in raw}, {names[i]: s for i, s in raw.items()}, byte_ids, table,
                      max(len(names[i]) for i in raw))


class PieceHashes:
    """Looks up many substrings at once by a 64-bit rolling hash."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, model: PieceModel):
        self.powers = np.cumprod(np.full(model.longest + 1, self.BASE, np.uint64)) * pow(int(self.BASE), -1, 2 ** 64)
        pieces = list(model.ids)
        keys = np.array([self.of(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([model.ids[p] for p in pieces], np.int32)[order]
        self.scores = np.array([model.scores[p] for p in pieces])[order]
        self.some = np.zeros(1 << 20, bool)
        self.some[self.slot(self.keys)] = True

    @classmethod
    def of(cls, piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * int(cls.BASE) + ord(char) + 1) % 2 ** 64
        return value

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(44)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that are pieces, and where in the table they are."""
        rows = np.flatnonzero(self.some[self.slot(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
        real = self.keys[at] == keys[rows]
        return rows[real], at[real]


@dataclass(frozen=True, eq=False)
class Words:
    """Segmented words side by side: the ids of all in one array, and by word their number, score and margin.

    The margin is what the second-best segmentation of a word loses.
    """

    ids: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    margins: np.ndarray

    @classmethod
    def join(cls, parts: list[Words]) -> Words:
        return cls(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "counts", "scores", "margins")))


NO_WORDS = Words(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))


@dataclass
class Segmenter:
    """Segments words by Viterbi and keeps what it found for the words seen last."""

    model: PieceModel
    hashes: PieceHashes
    places: dict[str, int] = field(default_factory=dict)
    words: Words = NO_WORDS
    ranked: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = field(default_factory=dict)
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def prepare(self, texts: list[list[str]]) -> None:
        """Segment the words of some texts that are not known yet; forget the others when there are too many."""
        words = set(chain.from_iterable(texts))
        new = words.difference(self.places)
        if len(self.places) + len(new) > CACHED_WORDS:
            self.places, self.words, self.ranked, new = {}, NO_WORDS, {}, words
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        parts = [self.words]
        for n, group in by_length.items():
            together = n <= LONGEST_BATCHED and len(group) >= FEWEST_BATCHED
            known, alone = self.learn_many(n, group, parts) if together else ([], group)
            parts += [self.learn(word) for word in alone]
            for word in chain(known, alone):
                self.places[word] = len(self.places)
        self.words = Words.join(parts)
        self.starts = np.cumsum(self.words.counts) - self.words.counts

    def learn_many(self, n: int, words: list[str], parts: list[Words]) -> tuple[list[str], list[str]]:
        """The forward pass of ``learn`` for words of one length side by side, added to ``parts``.

        Returns the words done, and those with a character that has no piece, which are left to ``learn``.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, n)
        prefix = np.zeros((n + 1, len(words)), np.uint64)
        for k in range(n):
            prefix[k + 1] = prefix[k] * self.hashes.BASE + codes[:, k] + np.uint64(1)
        best, second = np.full((2, n + 1, len(words)), -np.inf)
        back, piece = np.zeros((2, n + 1, len(words)), np.int32)
        best[0] = 0
        whole = np.ones(len(words), bool)
        for j in range(1, n + 1):
            for i in range(max(0, j - self.model.longest), j):
                rows, at = self.hashes.find(prefix[j] - prefix[i] * self.hashes.powers[j - i])
                if i == j - 1:
                    known = np.zeros(len(words), bool)
                    known[rows] = True
                    whole &= known
                p = self.hashes.scores[at]
                new, runner, old = best[i, rows] + p, second[i, rows] + p, best[j, rows]
                better = new > old
                second[j, rows] = np.where(better, np.maximum(old, runner), np.maximum(second[j, rows], new))
                rows, at, new = rows[better], at[better], new[better]
                best[j, rows], back[j, rows], piece[j, rows] = new, i, self.hashes.ids[at]
        each, at, steps = np.arange(len(words)), np.full(len(words), n), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, each], -1))
            at = back[at, each]
        rows = np.stack(steps[::-1], 1)[whole]
        used = rows >= 0
        parts.append(Words(rows[used], used.sum(1), best[n, whole], best[n, whole] - second[n, whole]))
        whole = whole.tolist()
        return [w for w, ok in zip(words, whole) if ok], [w for w, ok in zip(words, whole) if not ok]

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """A piece's id, or the ids of its bytes for a character without a piece."""
        known = self.model.ids.get(piece)
        if known is not None:
            return (known,)
        raw = (SPACE if piece == LITERAL_SPACE else piece).encode("utf-8", "surrogatepass")
        return tuple(self.model.byte_ids[b] for b in raw)

    def char_score(self, char: str) -> float:
        return BYTE_SCORE * len((SPACE if char == LITERAL_SPACE else char).encode("utf-8", "surrogatepass"))

    def learn(self, word: str) -> Words:
        """Forward pass over one word: best and second-best score at every position."""
        n, longest, scores = len(word), self.model.longest, self.model.scores
        low = -math.inf
        best, second, back = [low] * (n + 1), [low] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            b, s = best[i], second[i]
            for j in range(i + 1, min(n, i + longest) + 1):
                p = scores.get(word[i:j])
                if p is None:
                    if j > i + 1:
                        continue
                    p = self.char_score(word[i])
                if b + p > best[j]:
                    second[j] = best[j] if best[j] > s + p else s + p
                    best[j], back[j] = b + p, i
                elif b + p > second[j]:
                    second[j] = b + p
        cuts, j = [], n
        while j:
            cuts.append(word[back[j]:j])
            j = back[j]
        ids = list(chain.from_iterable(map(self.piece_ids, reversed(cuts))))
        return Words(np.array(ids, np.int32), np.array([len(ids)]), np.array([best[n]]), np.array([best[n] - second[n]]))

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, each as its score and ids.

        A* runs backward from the end; what is left to the start costs exactly
        what the forward pass found.
        """
        # Whole numbers keep equal scores equal; of these, the search follows the one nearest the start.
        whole = lambda p: round(p * SCORE_UNITS)
        ends: list[list[tuple[int, str, int]]] = [[]]
        best = [0]
        for j in range(1, len(word) + 1):
            arcs = [(i, word[i:j], whole(p)) for i in range(max(0, j - self.model.longest), j)
                    if (p := self.model.scores.get(word[i:j])) is not None]
            if not arcs or arcs[-1][0] < j - 1:
                arcs.append((j - 1, word[j - 1], whole(self.char_score(word[j - 1]))))
            ends.append(arcs)
            best.append(max(best[i] + p for i, _, p in arcs))
        out, order = [], 0
        queue = [(-best[-1], len(word), 0, 0, None)]
        while queue and len(out) < n:
            total, at, _, after, path = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids += self.piece_ids(path[0])
                    path = path[1]
                out.append((-total / SCORE_UNITS, tuple(ids)))
                continue
            for i, piece, p in ends[at]:
                order += 1
                heapq.heappush(queue, (-(best[i] + p + after), i, order, p + after, (piece, path)))
        return out

    def n_best_row(self, words: list[str], n: int) -> list[tuple[float, tuple[tuple[int, ...], ...]]]:
        """The ``n`` best segmentations of several words together: the best sums of one choice for each."""
        row: list[tuple[float, tuple[tuple[int, ...], ...]]] = [(0.0, ())]
        for word in words:
            if (word, n) not in self.ranked:
                self.ranked[word, n] = self.n_best(word, n)
            row = heapq.nlargest(n, ((s + p, (*done, ids)) for s, done in row for p, ids in self.ranked[word, n]),
                                 key=lambda x: x[0])
        return row

    def encode(self, words: list[str], n: int) -> tuple[np.ndarray, float, list[dict]]:
        """Ids and score of the best segmentation of prepared words, and the next ``n - 1`` as changes to it."""
        if not words:
            return NO_WORDS.ids, 0.0, []
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        counts = self.words.counts[at]
        begin = np.cumsum(counts) - counts
        ids = self.words.ids[np.repeat(self.starts[at] - begin, counts) + np.arange(counts.sum())]
        score, margins = float(self.words.scores[at].sum()), self.words.margins[at]
        take = min(n - 1, len(words))
        closest = np.sort(np.argpartition(margins, take - 1)[:take]) if take else []
        closest = [int(k) for k in closest if margins[k] < math.inf]
        if not closest:
            return ids, score, []
        ranked = self.n_best_row([words[k] for k in closest], n)
        same = tuple(tuple(ids[begin[k]:begin[k] + counts[k]].tolist()) for k in closest)
        alternatives = []
        # Of equal scores, the forward pass may have chosen another than the search found first.
        for total, by_word in [r for r in ranked if r[1] != same][:n - 1]:
            changes = [{"at": int(begin[k]), "length": len(old), "ids": list(new)}
                       for k, old, new in zip(closest, same, by_word) if old != new]
            alternatives.append({"score": score + total - ranked[0][0], "changes": changes})
        return ids, score, alternatives


def split_words(text: str) -> list[str]:
    """Cut a text before the space sign of each word, before the other space signs of a run, and around line ends."""
    if not text:
        return []
    marked = SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", " " + SPACE)
    if f"{SPACE} {SPACE}" in marked:
        marked = SPACE_RUN.sub(lambda run: run[0].replace(" ", ""), marked)
    marked = marked.replace("\n", " \n ")
    return [w for w in marked.split(" ") if w]


def by_size(texts: pd.Series) -> Iterator[list[str | None]]:
    """Runs of texts with about ``BATCH_CHARS`` characters together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def decode_ids(ids: Iterator[int], model: PieceModel) -> str:
    """The text of a segmentation.  The space that encoding puts in front is taken off."""
    return b"".join(map(model.table.__getitem__, ids)).decode("utf-8", "replace")[1:]


def with_segmentation(docs: DataFrame, model: PieceModel, n: int = 4, column: str = "pieces") -> DataFrame:
    """Add ``column``: the ids of the best segmentation of ``text`` and the next ``n - 1`` as changes to it.

    An alternative replaces ``length`` ids from ``at`` on by its own ids.
    ``round_trip`` tells whether the ids decode to the text.  Empty texts have
    no ids; null texts get nulls.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the vocabulary

    @F.pandas_udf(ENCODED)
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(shared.value, PieceHashes(shared.value))
        # Results leave in the same small runs in which texts are worked on.
        for some in (run for batch in texts for run in by_size(batch)):
            rows, split = [], [split_words(t or "") for t in some]
            segmenter.prepare(split)
            for text, words in zip(some, split):
                if text is None:
                    rows.append((None, None, None, None))
                    continue
                ids, score, others = segmenter.encode(words, n)
                rows.append((ids, score, others, decode_ids(ids.tolist(), shared.value) == text))
            yield pd.DataFrame(rows, columns=["ids", "score", "alternatives", "round_trip"])

    return docs.withColumn(column, encode("text"))


def with_text(encoded: DataFrame, model: PieceModel, ids: str = "ids", column: str = "text") -> DataFrame:
    """Decode the array column ``ids`` into ``column``; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if x is None else decode_ids(x.tolist(), shared.value) for x in batch], dtype=object)

    return encoded.withColumn(column, decode(ids))


def segment_table(docs: DataFrame, model: PieceModel, n: int = 4) -> DataFrame:
    """``docs`` without its text, with the text's ids, score, alternatives and round trip instead."""
    name = free_name(docs, "pieces")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "ids", "score", "alternatives", "round_trip")]
    return with_segmentation(docs, model, n, name).select(*kept, f"{name}.*")


def segment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document."""
    return segment_table(read_table(spark, data_dir, "documents").select("doc_id", "text"), load_pieces())
