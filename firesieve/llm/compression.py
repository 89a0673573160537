"""Quality rules from compression: text that zstandard packs too well repeats
itself, text that it cannot pack is not prose.

Each document is compressed as a whole and again in fixed chunks, so that a
long text with one repetitive stretch is told from one that repeats
throughout.  Short texts never compress as well as long ones; the limits
therefore depend on the number of bytes compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.sources.tables import read_table

# (bytes below, lowest ratio, highest ratio) of compressed to plain size.
BANDS = (
    (128, 0.00, 9.00),
    (256, 0.30, 1.00),
    (1024, 0.32, 0.90),
    (8192, 0.30, 0.80),
    (float("inf"), 0.25, 0.72),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.5
LEVEL = 3
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "ratio double, bad_chunks double, verdict string")


def band_verdict(n_bytes: int, ratio: float) -> str:
    """``repetitive``, ``incompressible`` or ``ok`` for one piece of text."""
    for below, low, high in BANDS:
        if n_bytes < below:
            return "repetitive" if ratio < low else "incompressible" if ratio > high else "ok"
    return "ok"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first occurrence included."""
    n = len(words)
    if n <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    starts = n - window + 1
    keys = ids[:starts].copy()
    for k in range(1, window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + starts]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return int((np.cumsum(edges[:n]) > 0).sum())


def text_stats(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    if not raw:
        return 0, 0, 0, 0, 0, 0.0, 0.0, "empty"
    ratio = len(packer.compress(raw)) / len(raw)
    chunks = [raw[k:k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)] if len(raw) > CHUNK_BYTES else []
    bad = sum(band_verdict(len(x), len(packer.compress(x)) / len(x)) != "ok" for x in chunks)
    share = bad / len(chunks) if chunks else 0.0
    verdict = band_verdict(len(raw), ratio)
    if verdict == "ok" and share > MAX_BAD_CHUNKS:
        verdict = "chunks"
    blanks = len(raw) - len(raw.translate(None, BLANKS))
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), ratio, share, verdict)


def compression_stats(text: Column) -> Column:
    """A struct of word, symbol and repetition counts, compression ratios and the verdict of the bands.

    Null and empty texts have zero counts and the verdict ``empty``.
    """
    names = [x.split()[0] for x in STATS.split(", ")]

    @F.pandas_udf(STATS)
    def stats(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for batch in texts:
            yield pd.DataFrame([text_stats(t, packer) for t in batch], columns=names)

    return stats(text)


def compression_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Judge every ``(doc_id, text)`` row; repeated rows are judged each on its own.

    ``base_failed`` marks texts that are too short or made of repeated
    phrases; ``kept`` is true for the others whose compression ratios lie
    within the limits for their length.  Other columns of ``docs`` are ignored.
    """
    s = docs.select("doc_id", compression_stats(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return s.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("verdict") == "ok")).alias("kept"),
                    "ratio", "bad_chunks", "verdict")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression and repetition verdicts of every document."""
    return compression_rules(read_table(spark, data_dir, "documents"))
