import re

import pytest

from quiver.llm.licenses import GATES, LICENSES, SENTENCES, SHORT_NAMES, VERSIONED, scan_licenses, signature_rules
from quiver.llm.queries import LICENSE_PHRASES
from tests.llm.rows import ODD, by_id, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrase_places(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    found = [
        (i, label)
        for phrase, label in LICENSE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


TEXTS = ODD + [
    "Licensed under the Apache License, Version 2.0.",
    "cc by\ncc by-nc 4.0 and MIT\tLICENSE mit license",
    "GNU Lesser General Public License; GNU General Public License",
    "mit \u212aicense, mit licensed, xmit license, cc bye",
    "MIT license " * 5000,
    prose(500) + " released into the public domain. All rights reserved",
]


def test_phrases_are_found_at_every_place(spark):
    found = by_id(scan_licenses(documents(spark, TEXTS), LICENSE_PHRASES))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n_words, places = phrase_places(text)
        assert found[i]["n_words"] == n_words
        assert sorted((d["start"], d["label"]) for d in found[i]["detections"] if d["phrase"]) == places


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("SPDX-License-Identifier: BSD license", {"bsd"}),
        ("under the GNU Lesser General Public License v3", {"lgpl"}),  # not the shorter name within
        ("licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa"}),
        ("licensed under CC BY 4.0 or the Mozilla Public License", {"cc-by", "mpl"}),
        ("GNU AGPL", {"agpl"}),
        ("Creative Commons Attribution-NonCommercial-No Derivatives", {"cc-by-nc-nd"}),
        ("no permission", set()),
    ],
)
def test_detections_within_others_are_dropped(spark, text, labels):
    row = scan_licenses(documents(spark, [text]), {}).first()
    assert {d["label"] for d in row["detections"]} == labels


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["the MIT license"])
    twice = scan_licenses(docs.union(docs), LICENSE_PHRASES).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert scan_licenses(docs.limit(0), LICENSE_PHRASES).count() == 0


def examples(expression):
    """Texts that the expression matches, with each of its alternatives; one character stands for each character set."""
    if "(?:" not in expression:
        plain = re.sub(r"\[(.)[^]]*\]", r"\1", expression)
        texts = {plain.replace("?", ""), re.sub(r".\?", "", plain)}
        return texts if "|" not in plain else set().union(*map(examples, expression.split("|")))
    group = re.search(r"\(\?:([^()]*)\)(\??)", expression)
    inner, optional = group.groups()
    options = inner.split("|") + [""] * bool(optional)
    return set().union(*(examples(expression[: group.start()] + option + expression[group.end() :]) for option in options))


def test_every_text_that_a_rule_matches_holds_its_keyword_and_a_gate():
    for _, keyword, names in [*LICENSES, *SENTENCES, *VERSIONED]:
        for text in examples(names):
            assert re.fullmatch(names, text)
            assert keyword in f" {text} " and any(gate in f" {text} " for gate in GATES), text


def test_every_short_name_holds_its_keyword():
    for _, keyword, names in SHORT_NAMES:
        assert all(re.fullmatch(names, text) and keyword in f" {text} " for text in examples(names))


NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache,mit",
    "SPDX-License-Identifier: ISC": "isc",
    "MPL-2.0": "mpl",
    "GPLv3": "gpl",
    "LGPLv3": "lgpl",
    "AGPL-3.0": "agpl",
    "licensed under MIT": "mit",
    "Released under MIT.": "mit",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
    "She works at MIT under Professor Lee, and the EPL match ended 2-0.": "",
}


def test_identifiers_short_names_and_notices(spark):
    found = by_id(scan_licenses(documents(spark, list(NOTICES)), {}))
    assert [",".join(sorted({d["label"] for d in found[i]["detections"]})) for i in range(len(NOTICES))] == list(NOTICES.values())


def test_there_are_hundreds_of_rules_and_each_compiles():
    rules = signature_rules()
    assert len(rules) > 200
    for _, _, expression, _ in rules:
        re.compile(expression)
