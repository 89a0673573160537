"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of two to four bytes slide
over each window; the strongest response of every filter feeds a softmax over
the languages.  The network is trained in numpy on labelled text and is small
enough to travel with the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import fold, free_name
from firesieve.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 512
EMBEDDING = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH_WINDOWS = 16
TRAIN_ROWS = 4000
WINDOWS_PER_TEXT = 3
EPOCHS = 6
LEARNING_RATE = 0.01
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class ByteNetwork:
    """Byte embeddings, one kernel for all filter widths (narrow filters end in zeros), and the softmax layer."""

    labels: list[str]
    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def columns(self, windows: np.ndarray) -> np.ndarray:
        """Every run of four embedded bytes as one row: ``(windows, positions, 4 * EMBEDDING)``."""
        wide = np.lib.stride_tricks.sliding_window_view(self.embed[windows], max(WIDTHS), axis=1)
        return np.ascontiguousarray(wide.transpose(0, 1, 3, 2)).reshape(len(windows), -1, max(WIDTHS) * EMBEDDING)

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        cols = self.columns(windows)
        return np.maximum((cols.reshape(-1, cols.shape[2]) @ self.kernel).reshape(*cols.shape[:2], -1).max(1)
                          + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [softmax(self.pooled(windows[k:k + BATCH_WINDOWS]) @ self.dense + self.offset)
                 for k in range(0, len(windows), BATCH_WINDOWS)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.labels)), np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut_windows(text: str) -> np.ndarray:
    """The text's UTF-8 bytes as rows of ``WINDOW`` bytes, the last one filled with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    rows = -(-len(raw) // WINDOW)
    out = np.zeros(rows * WINDOW, np.uint8)
    out[:len(raw)] = raw
    return out.reshape(rows, WINDOW)


def filter_mask() -> np.ndarray:
    """Ones where a filter of its width has weights, by byte position and filter."""
    reach = np.repeat(WIDTHS, FILTERS)
    return np.repeat(np.arange(max(WIDTHS))[:, None] < reach, EMBEDDING, axis=0).astype(np.float32)


def train_network(texts: list[str], langs: list[str], seed: int = 11) -> ByteNetwork:
    """Fit the network with Adam on up to ``WINDOWS_PER_TEXT`` windows spread over each text."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    mask = filter_mask()
    width = mask.shape[1]
    net = ByteNetwork(labels, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                      (rng.normal(0, 0.3, mask.shape) * mask).astype(np.float32), np.zeros(width, np.float32),
                      rng.normal(0, 0.3, (width, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32))
    picked = [(w[i], labels.index(lang)) for w, lang in zip(map(cut_windows, texts), langs)
              for i in sorted({round(x) for x in np.linspace(0, len(w) - 1, WINDOWS_PER_TEXT)} if len(w) else ())]
    if not picked or len(labels) < 2:
        return net
    x, y = np.stack([p[0] for p in picked]), np.array([p[1] for p in picked])
    params = [net.embed, net.kernel, net.bias, net.dense, net.offset]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for k in range(0, len(order), 32):
            step += 1
            grads = gradients(net, x[order[k:k + 32]], y[order[k:k + 32]])
            grads[1] *= mask
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients of all parameters; only each filter's strongest position passes any back."""
    n = len(windows)
    cols = net.columns(windows)
    z = (cols.reshape(-1, cols.shape[2]) @ net.kernel).reshape(*cols.shape[:2], -1)
    at = z.argmax(1)
    hidden = np.maximum(np.take_along_axis(z, at[:, None, :], 1)[:, 0] + net.bias, 0)
    error = softmax(hidden @ net.dense + net.offset)
    error[np.arange(n), truth] -= 1
    error /= n
    back = (error @ net.dense.T) * (hidden > 0)
    best = cols[np.arange(n)[:, None], at]
    embed = np.zeros_like(net.embed)
    to_bytes = (back[:, :, None] * net.kernel.T[None]).reshape(n, back.shape[1], max(WIDTHS), EMBEDDING)
    for k in range(max(WIDTHS)):
        np.add.at(embed, windows[np.arange(n)[:, None], at + k], to_bytes[:, :, k])
    return [embed, np.einsum("nfc,nf->cf", best, back), back.sum(0), hidden.T @ error, error.sum(0)]


def fit_languages(docs: DataFrame, rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Train on at most ``rows`` labelled rows ``(doc_id, text, lang)``, about equally many of each language.

    Rows without text or language are left out.  The rows are picked by a hash,
    so a rerun trains the same network; ``rows`` bounds what the driver holds.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train_network([], [])
    each = rows / len(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    # A text lends three windows to the training, so only those bytes travel.
    spread = F.concat(*[F.expr(f"substr(text, 1 + cast((length(text) - {WINDOW}) * {k} / 2 as int), {WINDOW})")
                        for k in range(3)])
    sample = (known.where(draw < share[F.col("lang")])
              .select("lang", F.when(F.length("text") <= 3 * WINDOW, F.col("text")).otherwise(spread).alias("text"),
                      F.xxhash64("doc_id", "text").alias("h"))
              .orderBy("h", "lang", "text").limit(rows).collect())
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample])


def guess(texts: list[str | None], net: ByteNetwork) -> tuple[list[str], list[float]]:
    """Language and score of each whole text: the mean probability over its windows, weighted by their bytes."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not net.labels:
        return langs, scores
    pending: list[tuple[int, np.ndarray]] = []

    def flush() -> None:
        if not pending:
            return
        p = net.probabilities(np.concatenate([w for _, w in pending]))
        at = 0
        for i, w in pending:
            weight = np.full(len(w), float(WINDOW))
            weight[-1] = max(1, np.count_nonzero(w[-1]))
            mean = weight @ p[at:at + len(w)] / weight.sum()
            at += len(w)
            langs[i], scores[i] = net.labels[int(mean.argmax())], float(min(1.0, mean.max()))
        pending.clear()

    held = 0
    for i, text in enumerate(texts):
        if text and LETTER.search(text):
            pending.append((i, cut_windows(text)))
            held += len(pending[-1][1])
            if held >= 8 * BATCH_WINDOWS:
                flush()
                held = 0
    flush()
    return langs, scores


def with_language(docs: DataFrame, net: ByteNetwork, column: str = "language") -> DataFrame:
    """Add ``column``, a struct ``(lang, score)``, predicted from the column ``text`` alone.

    Null, empty and letterless texts get ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            langs, scores = guess(list(batch), net)
            yield pd.DataFrame({"lang": langs, "score": scores})

    return docs.withColumn(column, predict("text"))


def keep_known_languages(docs: DataFrame, net: ByteNetwork, min_score: float = 0.4) -> DataFrame:
    """``docs`` without the rows whose text has no letters or fits no learnt language well."""
    name = free_name(docs, "language")
    known = (F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= min_score)
    return with_language(docs, net, name).where(known).drop(name)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    net = fit_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), net).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
