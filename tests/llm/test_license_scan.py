"""Test that license notices are detected in any layout, and that rewording is distinguished from changes in meaning.

The notices and their modifications are synthetic test data.
"""

import textwrap
from random import Random

from tests.llm.samples import edge_case_rows, generate_prose
from tests.support import get_physical_plan, values
from vetlake.llm.license_scan import scan_licenses
from vetlake.llm.license_templates import LicenseTemplate, default_templates

MIT = " ".join(default_templates()[0].wording.split())


def scan(corpus, *texts, **options):
    return (
        scan_licenses(corpus(list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_each_template_as_a_comment_embedded_in_prose(corpus):
    rng, templates = Random(1), default_templates()
    comments = (
        textwrap.indent(textwrap.fill(wording.strip().upper(), 50), "# ")
        for _, wording in templates
    )
    rows = scan(
        corpus,
        *(
            f"{generate_prose(rng, 40, 'south')}\n{comment}\n{generate_prose(rng, 40)}"
            for comment in comments
        ),
    )
    assert [row.licenses for row in rows] == [
        [template.license] for template in templates
    ]
    assert all(
        finding.saved_bytes > 0 and finding.missing == finding.added == []
        for row in rows
        for finding in row.findings
    )


def test_distinguishes_one_line_notices_by_version_and_terms(corpus):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Distributed under the terms of the GNU General Public Licence v2.0": [
            "GPL-2.0"
        ],
        "Available under LGPLv3.": ["LGPL-3.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
            "CC-BY-NC-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Licensed under the Apache License, Version 1.1.": [],
        "This is not released under the MIT License.": [],
        "He lost his driving license, and the rights were reserved for others.": [],
    }
    assert [row.licenses for row in scan(corpus, *notices)] == list(notices.values())


def test_reports_word_diffs_and_confirms_only_benign_changes(corpus):
    reworded = MIT.replace("any person", "anyone")
    negated_grant = MIT.replace("hereby granted", "hereby not granted")
    [benign], [negated] = (
        row.findings
        for row in scan(corpus, f"Ünïcode 😺. {reworded} Bye.", negated_grant)
    )
    assert (benign.confirmed, benign.missing, benign.added) == (
        True,
        ["any", "person"],
        ["anyone"],
    )
    assert (benign.start, benign.stop) == (
        len("Ünïcode 😺. "),
        len(f"Ünïcode 😺. {reworded}") - 1,
    )
    assert (negated.license, negated.confirmed, negated.added) == (
        "MIT",
        False,
        ["not"],
    )


def test_finds_all_consecutive_notices_at_end_of_long_text(corpus):
    [row] = scan(
        corpus,
        generate_prose(Random(2), 50_000) + f"\n{MIT}\nAll rights reserved." * 40,
    )
    assert [finding.license for finding in row.findings] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ] * 40


def test_supports_custom_templates_and_cues(corpus):
    options = {
        "templates": [
            LicenseTemplate("Friendly", "Share this freely with your friends")
        ],
        "cues": "freely",
    }
    assert scan(corpus, "Please share this freely with your friends!", MIT, **options)[
        0
    ].licenses == ["Friendly"]


def test_edge_cases_yield_one_row_each_without_shuffle(corpus):
    scanned = scan_licenses(corpus(edge_case_rows()))
    assert values(scanned, "licenses", "n_blocks", "findings") == [([], 0, [])] * len(
        edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(scanned)
