"""The text operators on small rows made up for the tests, odd ones among them.

All secrets, names, addresses and numbers below are invented.
"""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firesieve.llm import (compression, contamination, language_id, licenses, near_duplicates, rule_ensemble,
                           secret_scan, segmentation, surrogates, warc)

DOCS = "doc_id long, text string"
WORDS = "river stone cloud paper green window silver garden market yellow winter bridge candle forest engine".split()


def prose(seed: int, n: int, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randint(0, 400)) * (rng.random() < 0.5) for _ in range(n))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def odd_rows(spark):
    """Null and empty texts, a null id, a repeated row, one very long text, and columns that operators also use."""
    rows = [(1, None), (2, ""), (None, "some words here"), (3, "twice the same"), (3, "twice the same"),
            (4, prose(1, 30_000)), (5, " \n\t"), (6, "x" * 50_000)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("own")).withColumn("text_key", F.lit(1))


def test_language_is_learnt_from_labelled_text(spark):
    dutch, welsh = "een het van zijn niet voor met worden deze".split(), "yn mae ydd bod wedi gan ei fod llyfr".split()
    rows = [(k, prose(k, 60, (dutch, welsh)[k % 2]), ("nl", "cy")[k % 2]) for k in range(80)]
    net = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = spark.createDataFrame([(k, prose(1000 + k, 40, (dutch, welsh)[k % 2])) for k in range(20)], DOCS)
    found = by_id(language_id.with_language(fresh, net))
    assert [found[k]["language"]["lang"] for k in range(20)] == ["nl", "cy"] * 10
    odd = language_id.with_language(odd_rows(spark), net).collect()
    assert len(odd) == 8 and all(r["language"]["lang"] == "und" for r in odd if r["doc_id"] in (1, 2, 5))
    assert language_id.keep_known_languages(odd_rows(spark), net, 0).count() == 5


def test_network_without_labels_answers_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.with_language(spark.createDataFrame([(1, "abc")], DOCS), language_id.fit_languages(empty)) \
        .first()["language"]["lang"] == "und"


@pytest.fixture(scope="module")
def ratio(spark):
    return secret_scan.fit_markov(secret_scan.labelled_tokens(spark.createDataFrame([(1, prose(5, 50))], DOCS)))


def test_secrets_by_pattern_and_by_randomness(spark, ratio):
    key = "AKIA" + "Q7" * 8
    text = f'Password: "abcdefghijkl", secret=short é {key} 0123456789abcdef0 and Zq8Lw2Xv9Tb4Rk7Yp3Nd6Hs1 in customerAddressLineNumberTwo'
    spans = secret_scan.find_secrets(text, ratio)
    assert [(k, text[s:e]) for s, k, e in spans] == [
        ("assign", 'Password: "abcdefghijkl'), ("access", key), ("hex", "0123456789abcdef0"),
        ("random", "Zq8Lw2Xv9Tb4Rk7Yp3Nd6Hs1")]
    assert "Zq8L" not in secret_scan.redact(text, ratio) and secret_scan.redact(None, ratio) is None
    # A short value is passed over whole: what follows it is no value of a key inside it.
    assert secret_scan.find_secrets("secret=token= abcdefghijklmnop", ratio) == []
    path = "/account/settings/password/reset/document/template/"
    text = f"see {path}Zq8Lw2Xv9Tb4Rk7Yp3Nd6Hs1/{path}"
    assert [text[s:e] for s, _, e in secret_scan.find_secrets(text, ratio)] == ["Zq8Lw2Xv9Tb4Rk7Yp3Nd6Hs1"]
    assert secret_scan.scan_secrets(odd_rows(spark), ratio).count() == 8
    assert secret_scan.redact_secrets(odd_rows(spark), ratio).columns == odd_rows(spark).columns


def test_model_holds_up_on_unseen_strings(ratio):
    strings, names = secret_scan.random_samples(200, seed=99), secret_scan.identifier_samples(400, seed=99)
    least = math.log(secret_scan.ODDS_AGAINST)
    assert np.mean([ratio.score(s) > least for s in strings if len(s) > 24]) > 0.9
    assert not any(ratio.random_parts(s, least) for s in names)


def test_compression_rules(spark):
    rows = [(1, prose(3, 200)), (2, "spam and eggs " * 80), (3, "few words"), (4, "a b\na b\n\nc#")]
    found = by_id(compression.compression_rules(spark.createDataFrame(rows, DOCS)))
    assert found[1]["kept"] and found[2]["base_failed"] and found[2]["verdict"] == "repetitive" and found[3]["base_failed"]
    assert (found[4]["n_words"], found[4]["word_chars"], found[4]["n_dup_lines"], found[4]["n_symbols"]) == (5, 6, 1, 1)
    assert compression.compression_rules(odd_rows(spark)).where("n_words = 0 and not kept").count() == 3


def test_repeated_words_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert compression.repeated_words(words) == len(covered)


def test_quality_rules_learn_and_score_held_out_rows(spark):
    rows = [(k, prose(k, 40).upper() + "!" if k % 3 == 0 else prose(k, 40)) for k in range(240)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(160)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = rule_ensemble.fit_quality(docs, labels)
    scores = by_id(rule_ensemble.score_quality(docs, model))
    assert all((scores[k]["score"] >= 0.5) == (k % 3 != 0) for k in range(160, 240))
    assert rule_ensemble.score_quality(odd_rows(spark), model).where("score between 0 and 1").count() == 8
    empty = rule_ensemble.fit_quality(docs, labels.limit(0))
    assert rule_ensemble.score_quality(docs, empty).where("score between 0 and 1").count() == 240


def test_near_duplicates_equal_exact_components(spark):
    rng, texts = random.Random(8), [None, "", "short one", "short one"]
    for g in range(6):
        base = prose(g, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(2, len(texts)), 2):
        if near_duplicates.jaccard(texts[a], texts[b]) >= 0.8:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    found = by_id(near_duplicates.near_duplicates(docs))
    assert [found[k]["class_id"] for k in range(len(texts))] == root
    kept = near_duplicates.keep_one_each(docs)
    assert kept.count() == len(set(root)) and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(odd_rows(spark)).count() == 8
    assert near_duplicates.keep_one_each(odd_rows(spark)).count() == 7
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_links_of_a_large_family_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    rng, base = random.Random(12), prose(90, 150).split()
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
        texts.append(" ".join(copy))
    texts = sorted(set(texts))
    links = [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if near_duplicates.jaccard(texts[a], texts[b]) >= 0.8:
            links[a] += 1
            links[b] += 1
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    assert max(links) > 50 and [found[k]["n_links"] for k in range(len(texts))] == links


def test_edited_benchmark_passages_are_found(spark):
    item = prose(50, 40).split()
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    rows = [(1, prose(60, 80) + " " + " ".join(edited) + " " + prose(61, 80)), (2, prose(62, 200)), (3, " ".join(item)), (4, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = by_id(contamination.find_leaks(docs, items))
    assert set(found) == {1, 3} and found[3]["score"] == 1 and 0.6 < found[1]["score"] < 1
    assert abs(found[1]["start_word"] - 80) <= 2
    assert sorted(r["doc_id"] for r in contamination.drop_leaks(docs, items).collect()) == [2, 4]
    assert contamination.drop_leaks(odd_rows(spark), items).count() == 8
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_widely_copied_leak_does_not_hide_itself(spark):
    item = prose(70, 40).split()
    edited = " ".join(w if k % 6 else "changed" for k, w in enumerate(item))
    docs = spark.createDataFrame([(k, f"{edited} copy{k} {prose(k, 5)}") for k in range(400)] + [(400, " ".join(item))], DOCS)
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert set(by_id(contamination.find_leaks(docs, items))) == set(range(401))


def test_every_edit_within_the_score_limit_is_found():
    rng = random.Random(6)
    for n in (4, 6, 7, 12, 16, 20, 40):
        for _ in range(40):
            item = [f"w{rng.randrange(1000)}" for _ in range(n)]
            step, kind = rng.randint(1, 5), rng.choice(["change", "drop", "add", "mixed"])
            edited = []
            for k, word in enumerate(item):
                how = rng.choice(["change", "drop", "add"]) if kind == "mixed" else kind
                edit = (k + 1) % step == 0 if kind != "mixed" else rng.random() < 0.3
                edited += [word] if not edit else {"change": ["x"], "drop": [], "add": [word, "x"]}[how]
            text = ["before"] * 70 + edited + ["after"] * 70
            score = contamination.align(item, text)[0]
            found = list(contamination.ItemIndex([(1, item)], 0.5).leaks(" ".join(text)))
            assert [f[1] for f in found] == ([score] if score >= 0.5 else [])


def test_alignment_scores_match_brute_force():
    rng = random.Random(3)
    for _ in range(40):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(1, 9))] for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert contamination.align(a, b)[0] == h.max() / (2 * len(a))


@pytest.fixture(scope="module")
def pieces():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentation.load_pieces()


def test_n_best_segmentations_match_brute_force(pieces):
    segmenter = segmentation.Segmenter(pieces, segmentation.PieceHashes(pieces))

    def every(word):
        if not word:
            yield 0.0
        for j in range(1, len(word) + 1):
            p = pieces.scores.get(word[:j], segmenter.char_score(word) if len(word[:j]) == 1 and j == 1 else None)
            if p is not None:
                yield from (p + rest for rest in every(word[j:]))

    segmenter.char_score = lambda c, old=segmenter.char_score: old(c[0])
    rng = random.Random(1)
    for _ in range(40):
        text = "".join(rng.choice("the anwö ▁\n☃") for _ in range(rng.randint(1, 9)))
        words = segmentation.split_words(text)
        best = sorted((math.fsum(c) for c in itertools.product(*[list(every(w)) for w in words])), reverse=True)[:5]
        segmenter.prepare([words])
        ids, score, others = segmenter.encode(words, 5)
        assert segmentation.decode_ids(ids.tolist(), pieces) == text
        assert np.allclose([score, *(o["score"] for o in others)], best)


def test_runs_of_spaces_are_cut_as_the_model_does(pieces):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    segmenter = segmentation.Segmenter(pieces, segmentation.PieceHashes(pieces))
    for text in ("a    b", "  a  b c", "the       end", "a "):
        words = segmentation.split_words(text)
        segmenter.prepare([words])
        assert segmenter.encode(words, 1)[0].tolist() == model.encode(text)


def test_segmentation_round_trip(spark, pieces):
    encoded = segmentation.segment_table(odd_rows(spark), pieces)
    assert encoded.where("round_trip").count() == 7 and encoded.where("ids is null").count() == 1
    back = segmentation.with_text(encoded.select("doc_id", "ids"), pieces)
    assert sorted(map(repr, (tuple(r) for r in back.select("doc_id", "text").collect()))) == sorted(
        map(repr, (tuple(r) for r in odd_rows(spark).select("doc_id", "text").collect())))


def test_archives_round_trip_through_the_index(spark, scratch):
    rows = [(k, f"https://Host{k % 3}.example.org/p/{k % 5}", f"<p>page {k % 7}</p>") for k in range(60)]
    rows += [(100, None, None), (101, "no url", ""), (102, "http://a.example/ü x", "<b>ü</b>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.build_index(warc.write_archives(pages, scratch), scratch, block_lines=4)
    found = by_id(warc.look_up(pages, index), "capture_id")
    latest = {html or "": k for k, _, html in rows}
    assert set(found) == {r[0] for r in rows}
    for k, _, html in rows:
        last = latest[html or ""]
        assert found[k]["record_type"] == ("response" if k == last else "revisit")
        assert found[k]["refers_to"] == (None if k == last else last)
        assert found[k]["payload_bytes"] == len((html or "").encode())
        assert found[k]["payload"] == ((html or "") if k == last else None)
    one = spark.createDataFrame([("https://host1.example.org/p/1",), ("http://unknown.example/",)], "url string")
    assert {r["capture_id"] for r in warc.look_up(one, index).collect()} == {k for k in range(60) if k % 15 == 1}
    none = warc.build_index(warc.write_archives(pages.limit(0), scratch), scratch)
    assert warc.look_up(pages, none).count() == 0


def test_license_notices(spark):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, "SPDX-License-Identifier: MIT-licensed"),
            (3, "CC\nBY and all rights reserved"), (4, "the license of birds"), (5, None), (6, "GNU General Public License v3")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, DOCS)))
    assert {k: sorted(n["label"] for n in r["notices"]) for k, r in found.items()} == {
        1: ["apache-2.0"], 2: ["mit"], 3: ["cc-by", "reserved"], 4: [], 5: [], 6: ["gpl-3.0"]}
    assert licenses.scan_licenses(odd_rows(spark)).count() == 8


def test_license_notices_across_lines_and_without_a_name(spark):
    cases = [("Mozilla\nPublic  License", "mpl"), ("under the Expat License", "mit"), ("GNU Lesser\n * General Public License", "lgpl"),
             ("# GNU General Public License as published by\n# the Free Software Foundation, either version 3", "gpl-3.0"),
             ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted", "bsd"),
             ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee", "isc")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], DOCS)))
    assert [[n["label"] for n in found[k]["notices"]] for k in range(len(cases))] == [[label] for _, label in cases]


def test_many_notices_in_one_text(spark):
    notice = "Licensed under the Apache License, Version 2.0. See the MIT License. "
    quoted = "> under the Mozilla\n> Public License; the intent of this document is to state the conditions under which a Package may be copied"
    found = by_id(licenses.scan_licenses(spark.createDataFrame([(1, notice * 2000), (2, quoted)], DOCS)))
    spans = sorted((n["start"], n["end"], n["label"]) for n in found[1]["notices"])
    first, one = [s for s in spans if s[0] < len(notice)], len(notice)
    assert [s[2] for s in first] == ["apache-2.0", "mit"]
    assert spans == [(a + k * one, b + k * one, label) for k in range(2000) for a, b, label in first]
    assert sorted(n["label"] for n in found[2]["notices"]) == ["artistic", "mpl"]


def test_no_real_name_is_left(spark):
    texts = ["Mr. John Smith came. Smith left with John.", "Mrs. Anna Maria Lopez", "Dr. J. Smith and J. Smith's car, SMITH",
             "Herr Ludwig van Winter-Stein\nand Stein", "Prof. Dr. O'Neill; O'Neill. We miss London.", "Plain Smith"]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key"))
    for name in ("John", "Smith", "SMITH", "Anna", "Maria", "Lopez", "Ludwig", "Winter", "Stein", "Neill"):
        assert not any(name in found[k]["text"] for k in range(5)), name
    one = found[0]["text"].replace(".", "").split()
    assert (one[1], one[2]) == (one[7], one[4]) and one[2] in found[2]["text"] and one[2].upper() in found[2]["text"]
    assert [found[k]["replaced"] for k in range(6)] == [4, 3, 5, 4, 2, 0]
    assert found[4]["text"].endswith("We miss London.") and found[5]["text"] == "Plain Smith"


def test_surrogates_keep_format_identity_and_distinctness(spark):
    rows = [(1, "Mail Ann.Lee7@mail.example.com or +1 (045) 555-3286. Mr. John Smith met Mrs. Jane Smith at 10.0.0.1."),
            (2, "ann.lee7@mail.example.com, +1 045 555 3286, card 4111 1111 1111 1111, Frau Jane Miller"), (3, "clean")]
    found = by_id(surrogates.replace_personal_data(spark.createDataFrame(rows, DOCS), "key"))
    one, two = found[1]["text"].split(), found[2]["text"].split()
    assert found[3]["text"] == "clean" and found[3]["replaced"] == 0
    assert one[1].lower() == two[0].rstrip(",") and one[1][0].isupper() and one[1].endswith(".com")
    assert "".join(filter(str.isdigit, "".join(one[3:6]))) == "".join(filter(str.isdigit, "".join(two[1:5])))
    john, smith, jane, again = one[7], one[8], one[11], one[12]
    assert smith == again and jane == two[-2] and jane.endswith("lina") and john.endswith("rick")
    card = [int(d) for d in "".join(two[6:10]) if d.isdigit()]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(card)) % 10 == 0
    for secret in ("555", "Smith", "Lee7", "4111", "10.0.0.1"):
        assert secret not in found[1]["text"] + found[2]["text"]
    assert surrogates.replace_personal_data(odd_rows(spark), "key").count() == 8


def test_colliding_surrogates_draw_again(spark):
    entities = spark.range(200).select(F.lit("card").alias("kind"), F.format_string("%03d", "id").alias("value"), F.lit("n").alias("gender"))
    new = surrogates.assign_surrogates(entities.where("value < '150'"), "key").collect()
    assert len({r["surrogate"] for r in new}) == 150
    assert not {r["surrogate"] for r in new} & {r["value"] for r in new}
