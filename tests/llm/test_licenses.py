import random

import pytest

from closebook.llm.license_templates import BASE_TEMPLATES, LicenseTemplate
from closebook.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    words_of,
)

MIT_LICENSE_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files"
)


def test_finds_all_base_phrase_occurrences(spark):
    parts = "CC cc-by by All rights reserved General Public License ébY K İ".split()
    parts += ["all rights reserved", "GENERAL_PUBLIC\nLICENSE"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(parts, k=n % 25)) for n in range(200)),
    ]
    texts += ["cc by " * 20_000] * 2 + [generate_text(1, 200_000) + " cc by"]
    phrases = [words_of(template.wording) for template in BASE_TEMPLATES]
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_licenses(make_documents_df(spark, texts))),
        strict=True,
    ):
        words = words_of(text)
        expected = [
            (start, template_index)
            for start in range(len(words))
            for template_index, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]
        assert [
            match[:2] for match in row.matches if match.template < len(phrases)
        ] == expected
        assert (row.n_words, row.score) == (len(words), float(bool(row.matches)))


def test_labels_license_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "under the GNU General Public License, version 3": ["gpl", "gpl-3.0"],
        "GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
        "Licensed under CC BY-NC 4.0. All rights reserved": [
            "cc-by",
            "cc-by-nc",
            "reserved",
        ],
        "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "Er kam mit dem Zug, ohne license": [],
    }
    rows = collect_sorted_by_id(find_licenses(make_documents_df(spark, list(notices))))
    assert [row.labels for row in rows] == list(notices.values())


def test_fuzzy_match_allows_small_edits_outside_key_phrases(spark):
    texts = [
        f"Note: {MIT_LICENSE_GRANT}",
        MIT_LICENSE_GRANT.replace("any person", "anyone"),
        MIT_LICENSE_GRANT.replace("a copy", "a single lawful copy"),
        MIT_LICENSE_GRANT.replace("free of charge", "for a charge"),
        MIT_LICENSE_GRANT.partition("obtaining")[0],
    ]
    rows = collect_sorted_by_id(find_licenses(make_documents_df(spark, texts)))
    assert [[match.label for match in row.matches] for row in rows] == [["mit"]] * 3 + [
        []
    ] * 2
    assert rows[0].matches[0].first_word == 1
    assert rows[0].score == 1 > rows[1].score > 0.8


def test_physical_plan_has_no_python_udfs_or_joins(spark):
    plan = (
        find_licenses(make_documents_df(spark, ["x"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Python", "MapInArrow", "Join"))


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        find_licenses(
            make_documents_df(spark, ["x"]),
            templates=[LicenseTemplate("own", "[Copyleft]")],
        )
