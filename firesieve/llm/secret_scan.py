"""Secrets in text: credential patterns, and tokens that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, give each long token a log-likelihood ratio.  A token counts as a
secret when the ratio outweighs the odds against one: most tokens are ordinary.
The models are counts of character pairs in labelled samples.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
WORD = re.compile(r"[A-Za-z0-9]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

MIN_RANDOM_LENGTH = 20
ODDS_AGAINST = 1e6
SAMPLE_DOCUMENTS = 2000
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
# Identifiers as programmers write them: joined in several styles they make the
# ordinary sample that prose alone lacks.
IDENTIFIER_WORDS = (
    "access account active address application array background buffer button cache category channel check "
    "client column config connection container content controller count create current customer data database "
    "date default delete description device document download editor element email enable error event export "
    "factory field file filter format function group handler header history identifier image import index "
    "input instance interface invoice item language length level library list local location manager maximum "
    "member message method minimum model module name network number object option order output package page "
    "parameter parent password path payment permission picture position product profile project property "
    "provider query record region release remote report request resource response result schedule screen search "
    "section security selected server service session setting source status storage string system table target "
    "template thread timeout token total transaction type update upload user utility value version view window"
).split()


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratio of random to ordinary for each pair of ASCII characters."""

    table: np.ndarray

    def score(self, token: str) -> float:
        codes = np.frombuffer(token.encode("ascii"), np.uint8)
        return float(self.table[codes[:-1], codes[1:]].sum())

    def random_parts(self, token: str, least: float) -> list[tuple[int, int]]:
        """Where ``token`` looks random: all of it, or the stretches that score more than ``least`` by themselves.

        A stretch reaches to the nearest signs that are no letters or digits, so a
        key in a path is found without the path.
        """
        codes = np.frombuffer(token.encode("ascii"), np.uint8)
        sums = np.concatenate([[0], np.cumsum(self.table[codes[:-1], codes[1:]], dtype=np.float64)])
        if sums[-1] > least:
            return [(0, len(token))]
        gain = sums - np.minimum.accumulate(sums)
        if gain.max() <= least:
            return []
        starts = np.flatnonzero(gain == 0)
        ends, parts = [*starts[1:], len(gain)], []
        for k in np.flatnonzero(np.maximum.reduceat(gain, starts) > least):
            start, end = int(starts[k]), int(starts[k] + gain[starts[k]:ends[k]].argmax()) + 1
            while start > 0 and token[start - 1].isalnum():
                start -= 1
            while end < len(token) and token[end].isalnum():
                end += 1
            # Ordinary words at the ends of the stretch are not part of the key.
            random_words = [m for m in WORD.finditer(token, start, end) if self.score(m[0]) > 0]
            if random_words:
                start, end = random_words[0].start(), random_words[-1].end()
            if end - start >= MIN_RANDOM_LENGTH and (not parts or start >= parts[-1][1]):
                parts.append((start, end))
        return parts


def random_samples(per_alphabet: int = 1500, seed: int = 7) -> list[str]:
    """Strings labelled random: drawn from the alphabets that keys and digests use."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(20, 64)))
            for letters in ALPHABETS.values() for _ in range(per_alphabet)]


def identifier_samples(count: int = 3000, seed: int = 7) -> list[str]:
    """Strings labelled ordinary: words joined in the usual naming styles, some with a number."""
    rng = random.Random(seed)
    styles = ("_".join, "-".join, "/".join, "".join, lambda w: "_".join(w).upper(),
              lambda w: w[0] + "".join(x.title() for x in w[1:]), lambda w: "".join(x.title() for x in w))
    return [rng.choice(styles)(rng.choices(IDENTIFIER_WORDS, k=rng.randint(2, 4)))
            + rng.choice(("", "", "", str(rng.randint(1, 99)))) for _ in range(count)]


def pair_counts(samples: DataFrame) -> np.ndarray:
    """Character pairs of labelled samples ``(token, is_random)`` as a table by label, counted by Spark.

    Only the counts come to the driver: at most two for each pair of ASCII
    characters.  Characters outside ASCII, nulls and single characters are left out.
    """
    token = F.regexp_replace("token", r"[^\x21-\x7E]", "")
    pairs = (samples.select("is_random", token.alias("t")).where((F.length("t") > 1) & F.col("is_random").isNotNull())
             .select("is_random", F.explode(F.expr(
                 "transform(sequence(1, length(t) - 1), i -> ascii(substr(t, i, 1)) * 128 + ascii(substr(t, i + 1, 1)))"
             )).alias("pair")))
    counts = np.zeros((2, 128, 128))
    for r in pairs.groupBy("is_random", "pair").count().collect():
        counts[int(r["is_random"]), r["pair"] // 128, r["pair"] % 128] = r["count"]
    return counts


def fit_markov(samples: DataFrame) -> MarkovRatio:
    """Train both models on ``(token, is_random)`` rows.  Unseen pairs get a small equal share."""
    seen = pair_counts(samples) + 0.5
    seen = seen[:, 33:127, 33:127]
    logp = np.log(seen / seen.sum(axis=2, keepdims=True))
    table = np.zeros((128, 128), np.float32)
    table[33:127, 33:127] = logp[1] - logp[0]
    return MarkovRatio(table)


def labelled_tokens(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled samples: made-up random strings and identifiers, and the words of some documents as ordinary.

    ``documents`` is the expected number of documents read for words; words
    that hold digits are left out, since the text's own secrets are among them.
    """
    spark = docs.sparkSession
    share = documents / max(docs.count(), documents)
    made = spark.createDataFrame([(t, True) for t in random_samples()] + [(t, False) for t in identifier_samples()],
                                 "token string, is_random boolean")
    words = (docs.where(F.abs(F.xxhash64("doc_id", "text") % 1_000_000) < int(share * 1_000_000))
             .select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{4,}(?![A-Za-z0-9])"), 0))
                     .alias("token")).distinct().withColumn("is_random", F.lit(False)))
    return made.unionByName(words)


def find_secrets(text: str | None, ratio: MarkovRatio) -> list[tuple[int, str, int]]:
    """Spans ``(start, kind, end)`` in code points, ordered by start and then by kind."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    base = None
    least = math.log(ODDS_AGAINST)
    for m in TOKEN.finditer(text):
        found = [(m.start() + h.start(), 2, m.start() + h.end()) for h in HEX.finditer(m[0])]
        spans += found
        if len(m[0]) < MIN_RANDOM_LENGTH or found:
            continue
        for start, end in ratio.random_parts(m[0], least):
            start, end = m.start() + start, m.start() + end
            base = base if base is not None else [(s, e) for s, k, e in spans if k < 2]
            if not any(s < end and start < e for s, e in base):
                spans.append((start, 3, end))
    return [(s, KINDS[k], e) for s, k, e in sorted(spans)]


def scan_secrets(docs: DataFrame, ratio: MarkovRatio) -> DataFrame:
    """Every ``(doc_id, text)`` row with its secrets as an array of ``(start, kind, end)``.

    Null and empty texts have none; repeated rows are scanned each on its own;
    other columns of ``docs`` are ignored.
    """
    @F.pandas_udf("array<struct<start:int,kind:string,end:int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t, ratio)] for t in batch])

    return docs.select("doc_id", scan("text").alias("secrets"))


def redact(text: str | None, ratio: MarkovRatio, mask: str = "[SECRET]") -> str | None:
    """``text`` with each secret replaced by ``mask``; overlapping spans are replaced once."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, ratio):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, ratio: MarkovRatio) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and columns stay, null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([redact(t, ratio) for t in batch], dtype=object)

    return docs.withColumn("text", masked("text"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, all spans, and a digest of the pattern spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fit_markov(labelled_tokens(docs)))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) as bigint)"
    return found.select(
        "doc_id", F.expr(count.format("assign")).alias("n_assign"), F.expr(count.format("access")).alias("n_access"),
        F.expr(count.format("hex")).alias("n_hex"),
        F.sha2(F.expr(joined.format("filter(secrets, s -> s.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"), F.expr(count.format("random")).alias("n_random"))

