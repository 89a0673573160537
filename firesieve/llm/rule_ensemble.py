"""Quality scores from a sparse ensemble of rules over text statistics.

Small regression trees are grown on labelled rows; every path from a root is a
rule, a conjunction of limits on statistics.  A logistic regression with an L1
penalty keeps the few rules that matter.  The kept rules are compiled into one
Spark column, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import fold
from firesieve.sources.tables import read_table

TRAIN_ROWS = 20_000
TREES = 24
DEPTH = 3
CUTS = 24
PENALTY = 0.002
STEPS = 600

# Statistics by name: SQL over `text`, `chars` and `words`.
STATISTICS = {
    "log_words": "ln(1 + words)",
    "mean_word": "(chars - regexp_count(text, '\\\\s')) / words",
    "upper_share": "regexp_count(text, '\\\\p{Lu}') / chars",
    "digit_share": "regexp_count(text, '[0-9]') / chars",
    "symbol_share": "regexp_count(text, '[#*$%&|<>{}~^]') / words",
    "exclaim_share": "regexp_count(text, '!') / words",
    "echo_share": "regexp_count(text, '(?<!\\\\S)(\\\\S++)(?=\\\\s++\\\\1(?!\\\\S))') / words",
    "line_share": "regexp_count(text, '\\n') / words",
}

Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """``bias`` plus the weight of each rule that holds, on the logistic scale."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def column(self) -> Column:
        """The score between 0 and 1 as an expression over the statistics' columns."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, side, limit in rule:
                holds = holds & ((F.col(name) <= limit) if side == "<=" else (F.col(name) > limit))
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; zeros where the text is null or has no words."""
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.length("text").alias("chars"), F.expr("regexp_count(text, '\\\\S+')").alias("words"))
    return base.select("doc_id", *[F.when(F.col("words") > 0, F.expr(sql)).otherwise(0.0).cast("double").alias(name)
                                   for name, sql in STATISTICS.items()])


def grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, depth: int, path: Rule, names: list[str],
         rules: dict[Rule, None], fitted: np.ndarray) -> None:
    """Split ``rows`` where the squared error falls most; record each path and the leaves' means."""
    if path:
        rules[path] = None
    best = None
    y = target[rows]
    if depth and len(rows) >= 10:
        for j in range(x.shape[1]):
            v = x[rows, j]
            for cut in np.unique(np.quantile(v, np.linspace(0, 1, CUTS + 2)[1:-1])):
                left = v <= cut
                n = left.sum()
                if 3 <= n <= len(rows) - 3:
                    gain = y[left].sum() ** 2 / n + y[~left].sum() ** 2 / (len(rows) - n)
                    if best is None or gain > best[0] + 1e-12:
                        best = gain, j, float(cut), left
    if best is None or best[0] <= y.sum() ** 2 / max(len(rows), 1) + 1e-9:
        fitted[rows] = y.mean() if len(rows) else 0.0
        return
    _, j, cut, left = best
    for side, part in (("<=", left), (">", ~left)):
        grow(x, target, rows[part], depth - 1, (*path, (names[j], side, cut)), names, rules, fitted)


def holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, side, limit in rule:
        v = x[:, names.index(name)]
        out &= v <= limit if side == "<=" else v > limit
    return out


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 5) -> RuleModel:
    """Trees boosted on random halves of the rows give the rules; proximal gradient steps weigh them."""
    prior = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    bias = float(np.log(prior / (1 - prior)))
    if len(set(y.tolist())) < 2:
        return RuleModel(bias, ())
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    score = np.full(len(y), prior)
    for _ in range(TREES):
        fitted = np.zeros(len(y))
        half = np.sort(rng.permutation(len(y))[:max(10, len(y) // 2)])
        grow(x, y - score, half, DEPTH, (), names, rules, fitted)
        score = score + 0.3 * fitted
    table = np.stack([holds(r, x, names) for r in rules], 1).astype(np.float64)
    weights, ahead, pace = np.zeros(table.shape[1]), np.zeros(table.shape[1]), 1.0
    step = 4 * len(y) / np.linalg.norm(table, 2) ** 2
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(table @ ahead + bias))) - y
        moved = ahead - step * (table.T @ error) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        weights, pace = new, faster
        bias -= float(error.mean())
    return RuleModel(bias, tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-3))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> RuleModel:
    """Learn from at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``(doc_id, quality)`` with quality 0 or 1; nulls are left
    out.  A document labelled twice counts once, with the higher label.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    share = rows / max(known.count(), rows)
    picked = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")).limit(rows))
    # At most `rows` pairs of numbers, so every task may hold them.
    sample = with_statistics(docs.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi"))
    found = sample.join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id")).limit(2 * rows).drop("doc_id")
    data = np.array([tuple(r) for r in found.collect()], np.float64).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(data[:, :-1], data[:, -1], list(STATISTICS))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts are scored by their zero statistics."""
    return with_statistics(docs).select("doc_id", model.column().alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four of five folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
