"""License notices in text, found by an ordered set of signature rules.

Each license has name patterns; each name is looked for in several forms, from
a machine-readable tag to a bare mention.  Sentences that only one license's
text has tell it where it does not name itself.  Words may be apart by any run of
white space and comment marks.  A rule runs only on texts that hold its keyword.  Where
detections overlap, the more trusted one wins, and a longer one hides those of
its own rank inside it.  Everything is a column expression, row by row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.sources.tables import read_table

# label, keyword (lower case), pattern of the name over lower-cased text.
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl", "agpl", r"agpl(?:[- ]?v?3(?:\.0)?)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: licen[sc]e)?,? (?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[sc]e)?,?[- ](?:version |v)?2(?:\.0)?"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e(?: 2\.0)?"),
    ("beerware", "beer-ware", r"beer-ware licen[sc]e"),
    ("blue-oak", "oak", r"blue oak model licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:bsd[- ]2[- ]clause|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:new |modified )?bsd[- ]3[- ]clause|new bsd|modified bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd[- ](?:style )?licen[sc]e"),
    ("cc-by", "cc", r"cc[- ]by(?:[- ][1-4]\.0)?(?![- ](?:nc|nd|sa))"),
    ("cc-by-nc", "cc", r"cc[- ]by[- ]nc(?:[- ][1-4]\.0)?(?![- ](?:nd|sa))"),
    ("cc-by-nc-nd", "cc", r"cc[- ]by[- ]nc[- ]nd(?:[- ][1-4]\.0)?"),
    ("cc-by-nc-sa", "cc", r"cc[- ]by[- ]nc[- ]sa(?:[- ][1-4]\.0)?"),
    ("cc-by-nd", "cc", r"cc[- ]by[- ]nd(?:[- ][1-4]\.0)?"),
    ("cc-by-sa", "cc", r"cc[- ]by[- ]sa(?:[- ][1-4]\.0)?"),
    ("cc-by-nc", "creative", r"creative commons attribution[- ]non-?commercial"),
    ("cc-by-sa", "creative", r"creative commons attribution[- ]share-?alike"),
    ("cc-by-nd", "creative", r"creative commons attribution[- ]no-?deriv(?:ative)?s?"),
    ("cc-by", "creative", r"creative commons attribution(?![- ](?:non|share|no))"),
    ("cc0", "cc0", r"cc0(?:[- ]1\.0)?(?: universal)?"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e"),
    ("cecill", "cecill", r"cecill(?:-[bc])?"),
    ("cpl", "common", r"common public licen[sc]e"),
    ("ecl", "educational", r"educational community licen[sc]e"),
    ("epl", "eclipse", r"eclipse public licen[sc]e(?:,? (?:version |v)?[12]\.0)?"),
    ("eupl", "european", r"european union public licen[sc]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gpl-2.0", "gpl", r"gpl[- ]?v?2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"gpl[- ]?v?3(?:\.0)?"),
    ("gpl-2.0", "general",
     r"(?<!lesser )(?<!affero )(?:gnu )?general public licen[sc]e,? (?:as published [a-z ,]{1,120} )?(?:version |v)2"),
    ("gpl-3.0", "general",
     r"(?<!lesser )(?<!affero )(?:gnu )?general public licen[sc]e,? (?:as published [a-z ,]{1,120} )?(?:version |v)3"),
    ("gpl", "general", r"(?<!lesser )(?<!affero )(?:gnu )?general public licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("ipl", "ibm", r"ibm public licen[sc]e"),
    ("lgpl-2.1", "lgpl", r"lgpl[- ]?v?2\.1"),
    ("lgpl-3.0", "lgpl", r"lgpl[- ]?v?3(?:\.0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?:,? (?:version |v)?[23](?:\.[01])?)?"),
    ("lppl", "latex", r"latex project public licen[sc]e"),
    ("mit", "mit", r"mit(?: licen[sc]e|-licen[sc]ed)"),
    ("mit", "expat", r"expat(?: licen[sc]e|-licen[sc]ed)"),
    ("mit", "charge", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?2\.0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("odbl", "database", r"open database licen[sc]e"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e"),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e(?:,? (?:version |v)?1\.1)?"),
    ("ogl", "government", r"open government licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("php", "php", r"php licen[sc]e"),
    ("psf", "python", r"python software foundation licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("public-domain", "domain", r"public domain"),
    ("reserved", "reserved", r"all rights reserved"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "want", r"do what the f[a-z*]+ you want to public licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl", "zope", r"zope public licen[sc]e"),
)

# label, keyword, pattern of a sentence from the license's own text or file header.
SENTENCES = (
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("artistic", "package", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "stuff", r"you can do whatever you want with this stuff"),
    ("boost", "organization", r"free of charge, to any person or organization obtaining a copy of the software and accompanying"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms,? with or without modification"),
    ("bsd-3-clause", "endorse", r"nor the names of (?:its|any|other) contributors may be used to endorse or promote products"),
    ("cc0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("gpl", "verbatim", r"everyone is permitted to copy and distribute verbatim copies of this licen[sc]e document"),
    ("isc", "purpose", r"permission to use, copy, modify,? and (?:or )?distribute this software for any purpose with or without fee"),
    ("mit", "notice", r"the above copyright notice and this permission notice (?:\(including the next paragraph\) )?shall be included in all"),
    ("mpl-2.0", "covered", r"covered software is provided under this licen[sc]e on an"),
    ("ofl", "font", r"the font software, modified or unmodified, in part or in whole, must be distributed entirely under this licen[sc]e"),
    ("postgresql", "agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("unlicense", "compile", r"anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
)
SENTENCE_SCORE = 0.9

# Forms of a notice, most trusted first: pattern around the name, and its score.
FORMS = (
    (r"spdx-license-identifier:\s*{0}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the |a )?{0}", 0.95),
    (r"(?:licen[sc]e|copying|copyright)\s*[:=]\s*(?:the )?{0}", 0.9),
    (r"(?:subject to|governed by|see) the (?:terms of the )?{0}", 0.8),
    (r"{0}", 0.6),
)

# Read as spaces, one for one, so that places in the text stay.
MARKS = "\n\r\t\f\u00a0*#/;%>"

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]++"
PHRASES = (("cc-by", ("cc", "by")), ("gpl", ("general", "public", "license")), ("reserved", ("all", "rights", "reserved")))
PHRASE = rf"(?i)(?<!{WORD})(?:" + "|".join(GAP.join(words) for _, words in PHRASES) + rf")(?!{WORD})"


def spaced(pattern: str) -> str:
    """``pattern`` with every space as a run of spaces; those in other character classes stay."""
    def widen(part: re.Match) -> str:
        text = part[0]
        if text == "[- ]":
            return "(?:-| +)"
        # What looks behind must have a greatest length.
        return text if text[0] == "[" else text.replace(" ", " {1,99}" if text[0] == "(" else " +")

    return re.sub(r"\[[^]]*\]|\(\?<![^)]*\)| ", widen, pattern)


def signature_rules() -> list[tuple[str, str, str, list[tuple[int, float, str]]]]:
    """``(keyword, label, bare pattern, forms)`` of every name and sentence; a form is its rank, best first, score and pattern."""
    def whole(pattern: str) -> str:
        return rf"(?<![a-z0-9]){spaced(pattern)}(?![a-z0-9])"

    names = [(keyword, label, whole(name), [(rank, score, whole(form.format(name))) for rank, (form, score) in enumerate(FORMS)])
             for label, keyword, name in LICENSES]
    return names + [(keyword, label, whole(sentence), [(0, SENTENCE_SCORE, whole(sentence))])
                    for label, keyword, sentence in SENTENCES]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in as many passes as its size has binary digits."""
    def combined(v: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(v) - 1)).cast("int"))
        return F.when(F.size(v) < 2, v).otherwise(F.aggregate(steps, v, lambda done, k: bound(
            F.pow(F.lit(2), k).cast("int"), lambda back: F.transform(done, lambda x, i: F.when(
                i >= back, combine(F.get(done, i - back), x)).otherwise(x)))))

    return bound(values, combined)


def detections(low: Column) -> Column:
    """All rule matches in a lower-cased text as structs ``(start, end, rank, score, label)``."""
    rules = F.array(*[F.struct(
        F.lit(keyword).alias("keyword"), F.lit(label).alias("label"), F.lit(bare).alias("bare"),
        F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(score).alias("score"), F.lit(pattern).alias("pattern"))
                  for rank, score, pattern in forms]).alias("forms")) for keyword, label, bare, forms in signature_rules()])

    def spans(label: Column, form: Column) -> Column:
        # The lengths of the text between matches and of the matches give their places.
        lengths = F.zip_with(
            F.split(low, form["pattern"], -1), F.regexp_extract_all(low, form["pattern"], F.lit(0)),
            lambda b, m: F.struct((F.length(b) + F.coalesce(F.length(m), F.lit(0))).alias("end"), F.length(m).alias("length")))
        places = running(lengths, lambda x, y: F.struct((x["end"] + y["end"]).alias("end"), y["length"].alias("length")))
        return F.transform(F.filter(places, lambda p: p["length"].isNotNull()), lambda p: F.struct(
            (p["end"] - p["length"]).alias("start"), p["end"].alias("end"), form["rank"].alias("rank"),
            form["score"].alias("score"), label.alias("label")))

    # Every form holds the bare name, so most texts are searched for few forms.
    held = F.filter(F.filter(rules, lambda r: F.contains(low, r["keyword"])), lambda r: F.regexp_like(low, r["bare"]))
    return F.flatten(F.flatten(F.transform(held, lambda r: F.transform(r["forms"], lambda f: spans(r["label"], f)))))


def unsuppressed(spans: Column) -> Column:
    """Drop each span that overlaps a better-ranked one, or lies inside a longer one of its own rank.

    Sorted by start, the spans fall into runs that don't touch each other; only those of one run are compared.
    """
    def beaten(s: Column, t: Column) -> Column:
        overlap = (t["start"] < s["end"]) & (s["start"] < t["end"])
        inside = (t["start"] <= s["start"]) & (s["end"] <= t["end"]) & (
            t["end"] - t["start"] > s["end"] - s["start"])
        return overlap & ((t["rank"] < s["rank"]) | ((t["rank"] == s["rank"]) & inside))

    def runs(ordered: Column) -> Column:
        def firsts(reach: Column) -> Column:
            return F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (
                F.get(ordered, i)["start"] >= F.get(reach, i - 1)))

        first = bound(running(F.transform(ordered, lambda s: s["end"]), F.greatest), firsts)
        return bound(first, lambda at: F.transform(at, lambda i, k: F.slice(
            ordered, i + 1, F.coalesce(F.get(at, k + 1), F.size(ordered)) - i)))

    return F.flatten(F.transform(bound(F.array_sort(spans), runs), lambda run: F.filter(
        run, lambda s: ~F.exists(run, lambda t: beaten(s, t)))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``notices``: the license notices of each row's text that no better one hides.

    Null and empty texts have none.  Repeated rows are scanned each on its own;
    other columns of ``docs`` are ignored.
    """
    low = F.translate(F.lower("text"), MARKS, " " * len(MARKS))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(low, F.lit("")).alias("low"))
    found = found.select("doc_id", "text", detections(F.col("low")).alias("spans"))
    return found.select("doc_id", "text", F.when(F.size("spans") > 1, unsuppressed(F.col("spans")))
                        .otherwise(F.col("spans")).alias("notices"))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD + "++")).cast("long")


def joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of three well-known phrases counted in words."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    text, low = F.col("text"), F.lower("text")
    # The phrase pattern runs only on texts that hold a word of each phrase.
    hint = (F.contains(low, F.lit("cc")) & F.contains(low, F.lit("by"))) | F.contains(low, F.lit("general")) | \
        F.contains(low, F.lit("reserved"))
    found = found.select(
        "doc_id", "notices", count_words(text).alias("n_words"), F.when(hint, text).alias("text")).select(
        "doc_id", "notices", "n_words",
        F.coalesce(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), F.array().cast("array<string>")).alias("hits"),
        F.split(text, PHRASE, -1).alias("between"))
    named = F.transform("hits", lambda h: F.when(F.lower(h).startswith("cc"), "cc-by")
                        .when(F.lower(h).startswith("general"), "gpl").otherwise("reserved"))
    best = F.array_max(F.transform("notices", lambda s: s["score"]))
    some = F.size("hits") > 0
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_base"),
        F.when(some, count_words(F.get("between", F.lit(0)))).alias("first_word"),
        F.when(some, F.col("n_words") - count_words(F.element_at("between", -1))
               - count_words(F.get("hits", F.size("hits") - 1))).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("notices", lambda s: s["label"]))).alias("labels"),
        F.coalesce(best, F.when(some, 0.5), F.lit(0.0)).alias("score"))
