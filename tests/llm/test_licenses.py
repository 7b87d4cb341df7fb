"""Test the license classifier on held-out notices and sentences."""

import re

from bidwright.llm.licenses import classify_paragraphs, fit_license_model, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_query_plan, values

HELD_OUT = [
    ("MIT", "This plugin is released under the MIT license, see the file for details."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining\n"
        " * a copy of this software and associated documentation files (the Software)",
    ),
    ("Apache", "The code here is licensed under the Apache License 2.0."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    (
        "LGPL",
        "The library is licensed under the GNU Lesser General Public License v2.1.",
    ),
    ("AGPL", "Our server is released under the GNU Affero General Public License v3."),
    ("BSD", "# SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL", "These files are available under the Mozilla Public License 2.0."),
    ("CC-BY", "Photo by A. Person, licensed under CC BY 2.0."),
    ("CC-BY-SA", "Content is available under CC BY-SA 3.0 unless otherwise noted."),
    ("CC-BY-NC", "LICENSED UNDER CC BY-NC 3.0!"),
    ("public-domain", "These tables are dedicated to the public domain."),
    ("proprietary", "© 2031 Example Lamps Ltd. All Rights Reserved."),
    ("unknown", "My cousin teaches at MIT."),
    ("unknown", "Wir fahren mit dem Rad."),
    ("unknown", "An Apache helicopter flew over the base."),
    ("unknown", "His fishing license expired under the new rules."),
    ("unknown", "The table was reserved, and all was right."),
    ("unknown", "Version 2.0 was released to the general public."),
]


def test_classifies_held_out_paragraphs_in_longer_documents(any_spark):
    rows = enumerate(
        f"{make_text(0, 50)}.\n{text}\n\n{make_text(1, 50)}" for _, text in HELD_OUT
    )
    result = scan_licenses(documents(any_spark, rows))
    assert values(result, "license", by="doc_id") == [family for family, _ in HELD_OUT]
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", get_query_plan(result)
    )


def test_probabilities_are_calibrated_on_held_out_data(spark):
    predictions = collect_by_id(
        classify_paragraphs(documents(spark, enumerate(text for _, text in HELD_OUT)))
    )
    accuracy = sum(
        row.family == HELD_OUT[n][0] for n, row in predictions.items()
    ) / len(predictions)
    confidence = sum(row.probability for row in predictions.values()) / len(predictions)
    assert accuracy >= 0.9 and abs(confidence - accuracy) < 0.15


def test_handles_edge_case_rows_and_multiple_notices(spark):
    notices = (
        "Released under the MIT License.\nAll rights reserved.\r\nAll rights reserved."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notices),
        *[(50, f"{make_text(0, 100_000)}.\n{notices}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "word", "license", "paragraph_no"
    )
    actual = collect_by_id(scan_licenses(docs))
    assert (actual[50].families, actual.pop(50).n_notices) == (
        ["MIT", "proprietary"],
        3,
    )
    assert [row[1:] for row in actual.values()] == [
        ("unknown", None, None, [], 0)
    ] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_model_can_be_trained_on_custom_license_family(spark):
    # A fictional license.
    verbs = ("Shared", "Offered", "Lent")
    examples = [
        ("LCC", f"{verb} under the Lampshade Community Charter.") for verb in verbs
    ]
    train_df = make_df(spark, "family string, text string", [(None, "x"), *examples])
    docs = documents(
        spark, [(1, "Given to you under the Lampshade Community Charter.")]
    )
    assert values(scan_licenses(docs, fit_license_model(train_df)), "license") == [
        "LCC"
    ]
