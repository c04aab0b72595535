"""License scans: ordered signature rules over whole texts, in Spark's own functions only.

Each license has a few names.  Each name is sought in several forms, from the
plain name to "licensed under the ...", which sets its score.  Identifiers and
short names have rules of their own, and so have sentences of license texts and
notices.  A rule is tried only on
texts that hold its keyword.  Of overlapping detections, one that lies within
another is dropped; where two cover the same words, the rule of higher priority
stays.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# label, keyword, and the license's names as regular expressions over lower-case words.
LICENSES = (
    ("agpl", "affero", "gnu affero general public license|affero general public license"),
    ("agpl", "agpl", "gnu agpl"),
    ("lgpl", "lesser", "gnu lesser general public license|lesser general public license"),
    ("lgpl", "library general", "gnu library general public license"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl(?: v?[23](?: [01])?)?"),
    ("gpl", "general public", "gnu general public license|general public license"),
    ("gpl", " gpl", "gnu gpl|gpl(?: v?[23])?"),
    ("gfdl", "free documentation", "gnu free documentation license|free documentation license"),
    ("apache", "apache", "apache software license|apache license|apache 2 0(?: license)?"),
    ("mit", " mit ", "mit license|mit expat license"),
    ("mit", "expat", "expat license"),
    ("bsd-2-clause", "simplified bsd", "simplified bsd license"),
    ("bsd-2-clause", "bsd 2", "bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd 3", "bsd 3 clause(?: license)?"),
    ("bsd-3-clause", "new bsd", "new bsd license"),
    ("bsd", " bsd ", "bsd(?: style)? license"),
    ("isc", " isc ", "isc license"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl", "eclipse", "eclipse public license"),
    ("cddl", "common development", "common development and distribution license"),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("cpl", "common public", "common public license"),
    ("artistic", "artistic", "artistic license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("boost", "boost", "boost software license"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "do what the", "do what the fuck you want to public license"),
    ("ofl", "open font", "sil open font license|open font license"),
    ("psf", "python software", "python software foundation license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("php", " php ", "php license"),
    ("ruby", " ruby ", "ruby license"),
    ("openssl", "openssl", "openssl license"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("ncsa", " ncsa ", "(?:university of illinois )?ncsa open source license"),
    ("afl", "academic free", "academic free license"),
    ("osl", "open software", "open software license"),
    ("odbl", "open database", "open data commons open database license|open database license"),
    ("odc-by", "open data commons attribution", "open data commons attribution license"),
    ("pddl", "public domain dedication and license", "(?:open data commons )?public domain dedication and license"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: license)?"),
    ("cc-by-nc-nd", "nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "deriv", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nc-sa", "alike", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?(?: international)?"),
    ("cc-by-sa", "alike", "creative commons attribution share ?alike(?: [1-4] [05])?(?: international)?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?(?: international)?(?: license)?"),
)

# Forms in which a name is sought, each with its score.
FORMS = (
    ("spdx license identifier (?:{})(?: only| or later)?", 1.0),
    ("(?:licen[cs]ed|released|distributed|published|available) under (?:the |a )?(?:terms of (?:the )?)?(?:{})(?: version [0-9]+(?: [0-9]+)?)?", 0.95),
    ("(?:subject to|governed by|accordance with|compliance with) (?:the )?(?:terms of (?:the )?)?(?:{})(?: version [0-9]+(?: [0-9]+)?)?", 0.9),
    ("(?:{}) (?:version |v)[0-9]+(?: [0-9]+)?(?: or (?:any )?later(?: version)?)?", 0.8),
    ("(?:{})", 0.6),
)

# Identifiers and short names, which are words of their own only after "SPDX-License-Identifier" or "licensed under".
SHORT_NAMES = (
    ("agpl", "agpl", "agpl(?: ?v?[13](?: 0)?)?"),
    ("lgpl", "lgpl", "lgpl(?: ?v?[23](?: [01])?)?"),
    ("gpl", " gpl", "gpl(?: ?v?[123](?: 0)?)?"),
    ("gfdl", "gfdl", "gfdl(?: ?v?1(?: [123])?)?"),
    ("apache", "apache", "apache(?: ?v?[12](?: [01])?)?"),
    ("mit", " mit ", "mit(?: 0)?"),
    ("bsd-2-clause", "bsd 2", "bsd 2 clause(?: patent)?"),
    ("bsd-3-clause", "bsd 3", "bsd 3 clause(?: clear)?"),
    ("bsd", "bsd", "0bsd|bsd 4 clause|bsd"),
    ("isc", " isc ", "isc"),
    ("mpl", " mpl", "mpl(?: ?v?[12](?: [01])?)?"),
    ("epl", " epl", "epl(?: ?v?[12](?: 0)?)?"),
    ("cddl", " cddl", "cddl(?: ?v?1(?: [01])?)?"),
    ("eupl", " eupl", "eupl(?: ?v?1(?: [012])?)?"),
    ("cpl", " cpl", "cpl(?: ?v?1(?: 0)?)?"),
    ("artistic", " artistic ", "artistic [12] 0(?: perl)?"),
    ("zlib", " zlib ", "zlib"),
    ("boost", " bsl 1", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", " wtfpl ", "wtfpl"),
    ("ofl", " ofl", "ofl(?: ?v?1(?: [01])?)?"),
    ("psf", " 2 0 ", "psf 2 0|python 2 0"),
    ("postgresql", " postgresql ", "postgresql"),
    ("php", " php 3", "php 3 0|php 3 01"),
    ("ruby", " ruby ", "ruby"),
    ("openssl", " openssl ", "openssl"),
    ("ms-pl", " ms pl ", "ms pl"),
    ("ms-rl", " ms rl ", "ms rl"),
    ("ncsa", " ncsa ", "ncsa"),
    ("afl", " afl", "afl(?: ?v?[123](?: [012])?)?"),
    ("osl", " osl", "osl(?: ?v?[123](?: [01])?)?"),
    ("odbl", " odbl", "odbl(?: 1 0)?"),
    ("odc-by", " odc by ", "odc by 1 0"),
    ("pddl", " pddl", "pddl(?: 1 0)?"),
)
SHORT_FORMS = (
    ("spdx license identifier (?:{})(?: only| or later)?", 1.0),
    ("(?:licen[cs]ed|released|distributed|published|available) under (?:the |a )?(?:terms of (?:the )?)?(?:{})(?: only| or later)?", 0.95),
)

# Short names that tell a license by themselves once they have a version: label, keyword, expression.
VERSIONED = (
    ("agpl", "agpl", "agpl ?v?[13](?: 0)?"),
    ("lgpl", "lgpl", "lgpl ?v?[23](?: [01])?"),
    ("gpl", " gpl", "gpl ?v?[123](?: 0)?"),
    ("gfdl", "gfdl", "gfdl ?v?1(?: [123])?"),
    ("apache", "apache", "apachev?2(?: 0)?"),
    ("mpl", " mpl", "mpl ?v?[12] [01]|mplv?[12]"),
    ("cddl", " cddl", "cddl ?v?1(?: [01])?"),
    ("eupl", " eupl", "eupl ?v?1(?: [012])?"),
    ("mit", " or mit ", "(?:apache 2 0|gpl [23] 0 only|gpl [23] 0 or later|bsd [23] clause) or mit"),
    ("apache", " or apache 2 0 ", "(?:mit|isc|bsd [23] clause) or apache 2 0"),
)

# Sentences of license texts: label, keyword, expression.
SENTENCES = (
    ("mit", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache", "unless required", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("gpl", "free software", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "free software", "free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "free software", "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "permission is granted", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("bsd-3-clause", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("mpl", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "contents of this file", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("boost", "permission is hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("wtfpl", "you just do what", "you just do what the fuck you want to"),
    ("openssl", "openssl project", "this product includes software developed by the openssl project"),
    ("php", "includes php", "this product includes php software"),
    ("cc0", "neighboring rights", "waived all copyright and related or neighboring rights"),
    ("public-domain", "public domain", "(?:released into|dedicated to|placed in|in) the public domain"),
    ("all-rights-reserved", "all rights", "all rights reserved"),
)

# Whatever a rule matches holds one of these.
GATES = ("licen", " cc", "gpl", "apache", "bsd", "creative commons", "permission", "redistribut", "public domain", "free software", "all rights")
GATES += (" under ", " mpl", " gfdl", " cddl", " eupl", " or mit ", "held liable", "written agreement", "you just do what", "this product includes", "neighboring rights")

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, expression, score), highest priority first."""
    sentences = [(label, keyword, expression, 0.9) for label, keyword, expression in SENTENCES]
    versioned = [(label, keyword, expression, 0.8) for label, keyword, expression in VERSIONED]
    short = [(label, keyword, form.format(names), score) for form, score in SHORT_FORMS for label, keyword, names in SHORT_NAMES]
    return sentences + short + versioned + [
        (label, keyword, form.format(names), score) for form, score in FORMS for label, keyword, names in LICENSES
    ]


def _rules(phrases: dict[str, str]) -> Column:
    """All rules as one array; a phrase is matched by its first word, so that places may overlap."""
    rows = []
    for phrase, label in phrases.items():
        first, _, rest = phrase.partition(" ")
        rows.append((label, phrase, f" {first}(?= {rest + ' ' if rest else ''})", 0.7, len(phrase.split()), len(rows)))
    rows += [(la, k, f" {e}(?= )", s, None, len(phrases) + i) for i, (la, k, e, s) in enumerate(signature_rules())]
    names = ("label", "keyword", "expression", "score", "phrase_words", "priority")
    schema = "array<struct<label: string, keyword: string, expression: string, score: double, phrase_words: int, priority: int>>"
    return F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), schema)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: ``doc_id``, ``n_words`` and ``detections``.

    ``phrases`` maps further phrases of lower-case words to labels.  They are
    found at every place, and their detections are never dropped.  Detections are
    structs (start, words, label, score, phrase) with the number of the first
    word, in order of the text; ``phrase`` tells those of ``phrases``.  Null and
    empty texts have no words and no detections.  Repeated rows come out repeated.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(whole, BETWEEN_WORDS, " ")), F.lit(" "))
    spaced = docs.select(F.col(f"`{key}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"), spaced.alias("words"))
    # lower() also changes other letters, so it only serves to pick the texts worth a closer look
    lower = spaced.withColumn("lower", F.lower("words"))
    gate = reduce(or_, [F.contains(F.col("lower"), F.lit(word)) for word in (*GATES, *phrases)])
    n_words = F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("bigint")
    words = lower.select("doc_id", "row", n_words.alias("n_words"), F.when(gate, F.translate("words", UPPER, LOWER)).alias("words"))
    tried = F.filter(_rules(phrases), lambda r: F.contains(F.col("words"), r["keyword"]))
    rules = words.select("doc_id", "row", "n_words", "words", F.explode_outer(tried).alias("rule"))
    found = rules.withColumn("found", F.expr("regexp_extract_all(words, rule.expression, 0)"))
    between = F.when(F.size("found") > 0, F.expr("slice(split(words, rule.expression), 1, size(found))"))
    places = F.zip_with(between, "found", lambda b, m: F.struct(_spaces(b).alias("before"), _spaces(m).alias("words")))
    hits = found.select("doc_id", "row", "n_words", "rule", F.posexplode_outer(places).alias("i", "hit"))
    # all rows of a document come from one task, which alone numbers them
    hits = hits.repartition("doc_id")
    along = Window.partitionBy("doc_id", "row", "rule.priority").orderBy("i")
    start = F.sum(F.col("hit.before") + F.col("hit.words")).over(along) - F.col("hit.words")
    spans = hits.withColumn("start", start).withColumn("length", F.coalesce("rule.phrase_words", "hit.words"))
    earlier = (
        Window.partitionBy("doc_id", "row")
        .orderBy("start", F.desc("length"), "rule.priority")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    phrase = F.col("rule.phrase_words").isNotNull()
    reach = F.max(F.when(~phrase, F.col("start") + F.col("length"))).over(earlier)
    stays = F.col("hit").isNotNull() & (phrase | reach.isNull() | (reach < F.col("start") + F.col("length")))
    detection = F.struct(
        F.col("start").cast("bigint").alias("start"), F.col("length").alias("words"), "rule.label", "rule.score", phrase.alias("phrase")
    )
    return (
        spans.withColumn("detection", F.when(stays, detection))
        .groupBy("doc_id", "row", "n_words")
        .agg(F.array_sort(F.collect_list("detection")).alias("detections"))
        .drop("row")
    )
