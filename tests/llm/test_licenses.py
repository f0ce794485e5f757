"""Tests for license detection. Notices and copyright holders are synthetic, and no notice matches the training wording."""

import pytest

from evenbooks.llm.licenses import fit_license_model, scan_licenses
from evenbooks.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import rows

HELD_OUT_TEXTS = {
    "Widget is made available under the MIT License, see the file for details.": "MIT",
    "Our code is licensed under the Apache License, Version 2.0, by Example Corp.": "Apache",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
    "General\nPublic License as published by the Free Software Foundation.": "LGPL",
    "The tool was released under the GNU General Public License, version 2, in 1999.": "GPL",
    "Photo by A. Person, licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA",
    "These pages are licensed under CC BY 4.0, unless noted.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2021 Example Corp. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Frobnitz Community License.": "unknown",
    "Released under the Quux Public License, version 7.": "unknown",
    "She renewed her fishing license in the general store.": None,
    "Wir fahren mit dem Zug, und die Apache kommen mit.": None,
    "The public has rights, and all seats are reserved for the work of the foundation.": None,
    "The prisoner was released under the terms of an old treaty.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    noise_rows = [(50, "Released under the MIT License."), (None, None)]
    return fit_license_model(
        documents(
            spark,
            [(n, f"the {prose(n, 30)} of a.\nit is.") for n in range(50)] + noise_rows,
        )
    )


def test_classifies_holdout_texts_as_license_family_unknown_or_null(spark, model):
    actual = sorted(
        rows(scan_licenses(documents(spark, enumerate(HELD_OUT_TEXTS)), model))
    )
    assert dict(zip(HELD_OUT_TEXTS, (row.license for row in actual))) == HELD_OUT_TEXTS
    assert all(0.5 <= row.probability <= 1 for row in actual if row.license)


def test_scans_all_paragraphs_of_long_text_and_reports_offsets(spark, model):
    notices = ["All rights reserved.\r\n", "Released under the MIT License."]
    text = f"é😀.\n{notices[0]}" + f"{prose(1, 20)}.\n" * 20_000 + notices[1]
    _, actual = rows(
        scan_licenses(documents(spark, [(0, "ñ\nñ"), (1, text)]).coalesce(1), model)
    )
    assert actual.licenses == ["MIT", "proprietary"]
    assert [
        text[finding["start"] : finding["start"] + finding["length"]]
        for finding in actual.findings
    ] == notices


def test_edge_case_and_duplicate_rows_have_no_license(spark, model):
    actual = rows(
        scan_licenses(
            documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), model
        )
    )
    assert actual == [(None, None, None, [], [])] * 2 * len(EDGE_CASE_TEXTS)


def test_handles_empty_input(spark):
    assert not rows(
        scan_licenses(documents(spark, []), fit_license_model(documents(spark, [])))
    )


def test_detects_license_notices_in_corpus(spark, data_dirs, small_documents):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    expected = [
        [family for family, marker in markers.items() if marker in doc.text]
        for doc in small_documents
    ]
    assert any(expected)
    assert [
        row.licenses
        for row in sorted(rows(document_licenses(spark, data_dirs["small"])))
    ] == expected
