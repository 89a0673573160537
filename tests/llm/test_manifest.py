"""Merkle proofs against a tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from firesieve.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def prove(nodes):
    """The root over ``nodes`` and each node's siblings on the way, built level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            path += [nodes[k] for k in (at[i] ^ 1,) if k < len(nodes)]
            at[i] //= 2
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [1, 1, 2], [5, 1024, 1025, 3000]])
def test_proofs_equal_those_of_one_tree(spark, sizes):
    rows = [(f"t{t}", k * 3, digest(f"{t} {k}")) for t, n in enumerate(sizes) for k in range(n)]
    table = spark.createDataFrame(rows, "tree string, key long, node string")
    table = table.withColumn("claimed", F.when(F.col("key") == 3, F.sha2("node", 256)).otherwise(F.col("node")))
    found = {(r["leaf"]): r for r in manifest.merkle_proofs(table).collect()}
    assert len(found) == len(rows)
    trees = [prove([n for g, _, n in rows if g == f"t{t}"]) for t in range(len(sizes))]
    root, outer = prove([subroot for subroot, _ in trees])
    for t, (subroot, paths) in enumerate(trees):
        for (_, key, leaf), path in zip([r for r in rows if r[0] == f"t{t}"], paths):
            got = found[leaf]
            assert (got["key"], got["subroot"], got["root"]) == (key, subroot, root)
            assert [step[1:] for step in got["proof"] if step] == path + outer[t]
            assert (got["folded_root"] == root) == (key != 3)
            assert manifest.fold(leaf, got["proof"]) == root


def test_documents_are_sealed_by_language(spark, scratch):
    rows = [(14, "web", None, 3, "abc"), (9, "web", "en", 4, "çab"), (2, None, "en", None, ""), (None, "w", "en", 1, None),
            (9, "web", "en", 4, "çab"), (7, "a", "de", 2, "hi")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string") \
        .write.parquet(f"{scratch}/documents.parquet")
    found = manifest.document_manifest(spark, scratch).collect()

    def leaf(row):
        doc_id, source, lang, n_chars, text = row
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    order = [[rows[0]], [rows[5]], [rows[3], rows[2], rows[1], rows[4]]]
    trees = [prove([leaf(r) for r in tree]) for tree in order]
    root, outer = prove([t[0] for t in trees])
    want = sorted((str(r[0]), leaf(r), tree[0], root, digest("".join(path + outer[t])))
                  for t, tree in enumerate(trees) for r, path in zip(order[t], tree[1]))
    assert sorted((str(r["doc_id"]), *r[1:5]) for r in found) == want
    import zlib
    for r in found:
        raised = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and r["doc_id"] != 2
        assert r["verified"] == (not raised) == (r["folded_root"] == root)


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "tree string, key long, node string, claimed string")
    assert manifest.merkle_proofs(table).count() == 0
