"""Reports over whole tables, compared with short loops over the same rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from firesieve.llm import compression, language_id, licenses, rule_ensemble, secret_scan, warc
from firesieve.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "odd")


def table(spark, folder, name, *columns):
    return [tuple(r) for r in read_table(spark, folder, name).select(*columns).collect()]


def by_id(found, size):
    """The first ``size`` columns of all rows; ids may repeat."""
    return Counter(tuple(r)[:size] for r in found.collect())


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_all_documents(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    found = language_id.predict_languages(spark, folder).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in found) == Counter((i, fold(i, 4) == 2) for i, _, _ in docs)
    assert all(0 <= r["score"] <= 1 for r in found)
    text, lang = {i: t for i, t, _ in docs}, {i: g for i, _, g in docs}
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in text[r["doc_id"]] or "")) for r in found)
    unseen = [r["lang_pred"] == lang[r["doc_id"]] for r in found if r["held_out"] and lang[r["doc_id"]] and text[r["doc_id"]]]
    assert sum(unseen) > 0.9 * len(unseen)


PATTERNS = {
    "assign": re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def test_secrets_of_all_documents(spark, folder):
    want = Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        spans, counts = [], Counter()
        for order, (kind, pattern) in enumerate(PATTERNS.items()):
            for m in pattern.finditer(text or ""):
                if len(m.group(m.lastindex or 0)) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
                    counts[kind] += 1
        digest = hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()
        want[i, counts["assign"], counts["access"], counts["hex"], digest] += 1
    assert by_id(secret_scan.scan_documents(spark, folder), 5) == want


def test_archived_pages_point_to_the_newest_copy(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in table(spark, folder, "pages", "page_id", "html")]
    newest = {}
    for i, payload in pages:
        newest[payload] = max(newest.get(payload, i), i)
    want = Counter((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                    "response" if newest[p] == i else "revisit", None if newest[p] == i else newest[p]) for i, p in pages)
    assert by_id(warc.archive_pages(spark, folder), 5) == want


def test_quality_of_all_documents(spark, folder):
    found = rule_ensemble.score_documents(spark, folder).collect()
    ids = Counter(i for i, in table(spark, folder, "documents", "doc_id"))
    assert Counter((r["doc_id"], r["held_out"]) for r in found) == Counter({(i, fold(i, 5) == 0): n for i, n in ids.items()})
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    quality = dict(table(spark, folder, "labels", "doc_id", "quality"))
    held = [(r["score"], quality[r["doc_id"]]) for r in found if r["held_out"] and quality.get(r["doc_id"]) is not None]
    good, bad = [s for s, q in held if q == 1], [s for s, q in held if q == 0]
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.9 * len(good) * len(bad)


def test_word_statistics_of_all_documents(spark, folder):
    want = Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        word = re.compile(r"[^\x20\x09-\x0D]+")
        words, text = word.findall(text or ""), text or ""
        lines = [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(repeated), failed] += 1
    found = compression.judge_documents(spark, folder)
    assert by_id(found, 7) == want
    assert found.where("base_failed and kept").count() == 0 < found.where("kept").count()


PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_license_phrases_of_all_documents(spark, folder):
    want = Counter()
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items()
                  if tuple(words[k:k + len(phrase)]) == phrase]
        want[i, len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
             ",".join(sorted({label for _, label in places}))] += 1
    found = licenses.license_documents(spark, folder)
    assert by_id(found, 6) == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in found.collect())


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_one_clean_copy_of_each_text(spark, folder):
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    text = dict(docs)
    kept = [text[i] for i in found]
    assert len(found) == len(set(found)) and None not in kept
    assert len(set(kept)) == len(kept) > len({t for _, t in docs}) / 2
