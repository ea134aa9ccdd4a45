"""The licence notices and SPDX tags below are synthetic test data and do not apply to this code."""

import re

import pytest

from hoistway.llm import licence_expressions as expressions
from hoistway.llm import licences, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_licence_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in licences.BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("infix", "postfix"),
    [
        ("A OR B AND C", "a b c and or"),
        ("(A OR B) AND C", "a b or c and"),
        ("A AND B with E OR C", "a b e with and c or"),
        ("((A))) and more", "a"),
        ("A. Then prose", "a"),
        ("A then or B", "a"),
    ],
)
def test_to_postfix_respects_operator_precedence(infix, postfix):
    assert expressions.to_postfix(expressions.tokens(infix.encode())) == postfix.split()


@pytest.mark.parametrize(
    ("expression", "labels", "score"),
    [
        ("MIT OR GPL-3.0-only */", "gpl-3,mit", 0.2),
        ("MIT AND GPL-2.0+", "gpl-2,mit", 0.6),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0", "gpl-2", 0.4),
        ("GPL-2.0 WITH Other-exception", "gpl-2", 0.6),
        ("CC0-1.0 OR MIT AND LGPL-2.1", "cc0,lgpl-2.1,mit", 0.0),
        ("(CC0-1.0 OR MIT) AND LGPL-2.1", "cc0,lgpl-2.1,mit", 0.4),
        ("Apache-2.0 OR CC-BY-NC-4.0", "apache-2,cc-by-nc", 0.2),
        ("MIT\nAll rights reserved.", "all-rights-reserved,mit", 1.0),
        ("MIT\n// é spdx-license-identifier : MPL-2.0", "mit,mpl-2", 0.4),
        ("LicenseRef-Own", "licenseref-own", 0.7),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.2),
        *(
            (malformed, "unknown", 0.7)
            for malformed in ("", "MIT OR", "(MIT", "AND MIT", "()", "MIT WITH (A)")
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_evaluates_spdx_expressions(expression, labels, score):
    result = licences.LicenceScanner().scan(
        f"Größe, x.\n/* SPDX-License-Identifier: {expression}".encode()
    )
    assert (result["labels"], result["score"]) == (labels, score)


def test_matches_base_phrases_in_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc_by_nc",
        "xcc by nc, écc by nc, cc by ncé",
        "UNDER\nthe (MIT) license",
    ]
    texts += [
        "Apache License, Version 20",
        "word " * 200_000 + "Apache License, Version 2.0",
        "the spdx license identifier",
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (4, "one")]
    actual = licences.scan_licences(
        with_conflicting_columns(documents(spark, rows), "labels", "score")
    ).collect()
    expected = [(doc_id, *brute_force_licence_matches(text)) for doc_id, text in rows]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    assert all(
        row.labels == row.base_labels and (row.score > 0) == (row.n_base > 0)
        for row in actual
    )


def test_empty_table(spark):
    assert licences.scan_licences(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark):
    actual = sorted(queries.licence_findings(spark, get_sample_dir()).collect())
    rows = sorted(read_sample_rows("documents", "doc_id", "text"))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force_licence_matches(text)) for doc_id, text in rows
    ]
    assert ["gpl-3" in row.labels for row in actual] == [
        "General Public License, version 3" in text for _, text in rows
    ]


@pytest.mark.parametrize(
    ("line", "labels"),
    [
        ("MIT and the rest is prose", "mit"),
        ("mit or isc or not.", "isc,mit"),
        ("MIT AND Beerware", "beerware,mit"),
    ],
)
def test_ignores_prose_after_spdx_tag(line, labels):
    assert (
        licences.LicenceScanner().scan(f"SPDX-License-Identifier: {line}".encode())[
            "labels"
        ]
        == labels
    )
