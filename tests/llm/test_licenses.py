import re

import pytest
from hypothesis import given, settings, strategies

from cartlake.llm.license_templates import TEMPLATES
from cartlake.llm.licenses import TemplateAutomaton, license_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_fuzz_documents,
    reference_tokenize,
    generate_prose,
    read_corpus_rows,
)
from tests.support import assert_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# The tests deliberately modify this license text.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
// The above copyright notice and this permission notice shall be included in all copies or
// substantial portions of the Software."""
GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED AS IS."""
THIRD_CLAUSE = """3. The name of the author may not be used to endorse or promote products derived
from this software without specific prior written permission."""
ISC = f"""{GRANT}, provided that the above copyright notice and this permission notice appear in all
copies."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required. 2. Altered source versions must be plainly
marked as such, and must not be misrepresented as being the original software. 3. This notice may
not be removed or altered from any source distribution."""
DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
# The license variants built with this clause are synthetic test data.
CUSTOM_CLAUSE = "The Software shall be used for Good, not Evil."


def reference_license_scan(doc_id, text, *_):
    words = reference_tokenize(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def match_license_labels(text):
    words = [word.encode() for word in reference_tokenize(text)]
    return {
        label
        for label, template in TEMPLATES
        if any(TemplateAutomaton(label, template).matches(words))
    }


def test_phrase_detection_matches_brute_force(spark, corpus, sample_dir):
    fragments = [
        "CC ",
        "cc_",
        "by ",
        "BY-",
        "General Public ",
        "license",
        "s ",
        ". ",
        "é",
    ]
    fragments += ["all rights ", "reserved "]
    long_doc = (
        990,
        f"{generate_prose(1, 100_000)} {'cc by ' * 20_000} All Rights\nReserved",
    )
    rows = [
        *read_corpus_rows(sample_dir),
        *EDGE_CASE_DOCUMENTS,
        *generate_fuzz_documents(5, fragments, 500),
        long_doc,
    ]
    report = license_report(spark, corpus(documents=rows))
    assert_rows(
        report.drop("labels", "score"), [reference_license_scan(*row) for row in rows]
    )


def test_templates_add_labels_and_longer_matches_score_higher(spark, corpus):
    texts = [
        "nothing",
        "CC BY",
        "the GNU General Public License, version 3. All rights reserved",
    ]
    report = license_report(spark, corpus(documents=list(enumerate(texts))))
    expected = [("", 0.0), ("cc-by", 2 / 5), ("gpl,gpl-3.0,reserved", 6 / 9)]
    assert_rows(report.select("labels", "score"), expected)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (MIT, {"mit"}),
        (MIT.replace("Software", "Gadget").upper(), {"mit"}),
        (
            MIT.replace("notice shall", "notice (including the next paragraph) shall"),
            {"mit"},
        ),
        (MIT.replace("notice shall", "notice (including the next) shall"), set()),
        (MIT.replace("sublicense, ", ""), set()),
        (MIT.replace("is hereby", "is not hereby"), set()),
        (MIT.replace("this\nsoftware", "word " * 13), set()),
        (f"{GRANT}. THE SOFTWARE IS PROVIDED AS IS.", {"0bsd"}),
        (f"{GRANT}, except to you. THE SOFTWARE IS PROVIDED AS IS.", set()),
        (BSD.format(""), {"bsd-2-clause"}),
        (BSD.format(THIRD_CLAUSE), {"bsd-3-clause"}),
        (BSD.format(THIRD_CLAUSE.replace("may not", "may")), set()),
        ("Eclipse Public License - v 2.0", {"epl-2.0"}),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("Apache License, Version 1.1", set()),
        ("GNU Lesser General Public License (LGPL), version 2.1", {"gpl", "lgpl-2.1"}),
        ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
        ("CC BY-NC-SA 4.0", {"cc-by", "cc-by-nc-sa"}),
        ("Creative Commons Attribution-ShareAlike 3.0", {"cc-by-sa"}),
    ],
)
def test_mandatory_wording_must_match_exactly(text, labels):
    assert match_license_labels(text) == labels


@pytest.mark.parametrize(
    ("conditions", "label"),
    [
        (MIT, "mit"),
        (ISC, "isc"),
        (BSD.partition("{}")[0] + THIRD_CLAUSE, "bsd-3-clause"),
    ],
)
def test_custom_clause_before_disclaimer_prevents_match(conditions, label):
    holders_disclaimer = DISCLAIMER.replace(
        "PROVIDED", "PROVIDED BY THE HOLDERS AND CONTRIBUTORS"
    )
    assert match_license_labels(conditions) == {label}
    assert match_license_labels(f"{conditions} {DISCLAIMER}") == {label}
    assert match_license_labels(f"{conditions} {holders_disclaimer}") == {label}
    assert match_license_labels(f"{conditions} {CUSTOM_CLAUSE} {DISCLAIMER}") == set()
    assert match_license_labels(f"{conditions} {CUSTOM_CLAUSE}") == set()


@pytest.mark.parametrize(
    "wording", ["not required", "must be plainly", "not be removed"]
)
def test_every_zlib_clause_must_match(wording):
    assert match_license_labels(f"{ZLIB} Some code follows.") == {"zlib"}
    # The modified license text is synthetic test data.
    assert (
        match_license_labels(ZLIB.replace(wording, wording.partition(" ")[2])) == set()
    )


@settings(database=None, deadline=None)
@given(strategies.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    automaton = TemplateAutomaton("x", "[d] a [b [c]] <gap:2> c|d [a]")
    pattern = re.compile("d?a(bc?)?.{1,2}[cd]a?")
    expected = [(0, 0)]
    for start in range(len(letters)):
        ends = [
            end
            for end in range(len(letters) + 1)
            if pattern.fullmatch(letters[start:end])
        ]
        if ends and ends[-1] > expected[-1][1]:
            expected.append((start, ends[-1]))
    matches = automaton.matches([letter.encode() for letter in letters])
    assert [match[1:3] for match in matches] == expected[1:]


@pytest.mark.parametrize("template", ["", "[a]", "<name:3> a", "a [b", "a] b"])
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton("x", template)


def test_empty_table(spark, corpus):
    assert_rows(license_report(spark, corpus()), [])
