"""Token counts and alignments against the tokenizers themselves and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firesieve.llm import token_alignment, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PARTS = ["the", "ing", " ", "  ", "\n", "x", "é", "中", "梦", "\U0001f600", "<s>", "<0x0A>", "<|endoftext|>", "\t", "12",
         ".", "nell", "geometry", " norm", "\x00"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, among them a null, empty ones, long runs and the tokenizers' own signs."""
    rng = random.Random(4)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 50))) for _ in range(400)]
    runs = ["x" * 3000, " " * 700 + "end", "ab" * 900, "".join(rng.choice("aeilnrst") for _ in range(2000))]
    return [None, "", " ", "▁", "a▁b", "twice", "twice"] + mixed + runs


def test_counts_equal_the_models(spark, texts):
    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("own"))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r for r in token_counts.with_token_count(docs, path).collect()}
    assert [found[k]["n_tokens_"] for k in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
    assert all(r["n_tokens"] == "own" for r in found.values())


def spans(ids, table):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(table[i]), i))
        at += len(table[i])
    return found


@pytest.mark.parametrize("common_share", [0.0, 0.002, 2.0])
def test_alignments_equal_plain_loops(spark, texts, common_share):
    paths = [os.path.join(FOLDER, f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in token_alignment.with_link_totals(token_alignment.aligned(docs, *paths), common_share).collect()}
    tables = token_alignment.Vocabularies(*paths)
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    links, want = Counter(), {}
    for k, text in enumerate(texts):
        a = spans(first.encode(" " + text, add_special_tokens=False).ids, tables.a) if text else []
        b = spans(second.encode(text), tables.b) if text else []
        if "▁" in (text or ""):
            a = b = []
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [[",".join(str(i) for s, e, i in side if start <= s < end) for side in (a, b)]
                  for start, end in zip([0] + ends, ends)]
        linked = [(i, j) for s, e, i in a for t, u, j in b if s < u and t < e]
        links.update(linked)
        want[k] = (len(a), len(b), len(groups), ";".join("|".join(g) for g in groups), linked)
    most = Counter()
    for (_, j), n in links.items():
        most[j] = max(most[j], n)
    for k, (n_a, n_b, n_groups, groups, linked) in want.items():
        row, best = found[k], sum(links[i, j] == most[j] for i, j in linked)
        got = row["alignment"]
        assert (got["n_a"], got["n_b"], got["n_groups"], got["groups"]) == (n_a, n_b, n_groups, groups), texts[k]
        assert (got["n_links"], row["n_best"], row["count_sum"]) == (len(linked), best, sum(links[p] for p in linked))


def test_documents_get_counts_and_alignments(spark, scratch):
    spark.createDataFrame([(1, "ein Wort ü"), (2, None), (3, "word " * 5000)], "doc_id long, text string") \
        .write.parquet(f"{scratch}/documents.parquet")
    counted = {r["doc_id"]: tuple(r)[1:] for r in token_counts.document_token_counts(spark, scratch).collect()}
    assert counted[2] == (0, 0, False) and counted[1][0] == 11 and counted[3][2]
    matched = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.document_alignments(spark, scratch).collect()}
    assert matched[2] == (0, 0, 0, 0, 0, 0, "") and len(matched[1][-1]) == 64
    assert matched[3][1] == counted[3][1]
