import pytest

from stockflow.llm import license_catalog, queries
from stockflow.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    uses_python_worker,
    read_sample_rows,
)

# The notices and copyright holders are synthetic test data based on public license wording.
BSD_PREAMBLE = """/* Copyright (c) 2001 Example Co. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""
CASES = [
    (
        BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE, ["All-Rights-Reserved"], "reserved"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (f"{MIT}\n\n{GPL}\n\n{MIT}", ["GPL-2.0-or-later", "MIT"], "copyleft"),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1",
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    (
        "Released under the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint main", ["MIT"], "permissive"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "x\n# SPDX-License-Identifier: (GPL-2.0+ OR ISC)\ny",
        ["GPL-2.0-or-later", "ISC"],
        "copyleft",
    ),
    (
        "/* SPDX-License-Identifier: Zlib AND MPL-2.0 */",
        ["MPL-2.0", "Zlib"],
        "weak_copyleft",
    ),
    (
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (
        "No full stop\nLicensed under CC BY-NC-SA 4.0",
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    (
        "Available under a Creative Commons Attribution 3.0 licence.",
        ["CC-BY-3.0"],
        "permissive",
    ),
    (
        "This file is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (f"{LONG_TEXT} released under GPLv3.", ["GPL-3.0"], "copyleft"),
    (
        "Licensed under the MIT License or the GPL, version 2.",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["GPL", "MIT"], "copyleft"),
    (
        "Licensed under either of Apache 2.0 or MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "X licenses this file to you under the Apache License 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Licensed under version 3 of the GNU General Public License.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("This project is MIT-licensed.", ["MIT"], "permissive"),
    (
        "See https://creativecommons.org/licenses/by-nc/4.0/",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("Photo: A. Person, CC BY-SA 4.0", ["CC-BY-SA-4.0"], "copyleft"),
    ("This work is in the public domain.", ["Public-Domain"], "public_domain"),
    ("Tous droits réservés.", ["All-Rights-Reserved"], "reserved"),
    ("Alle Rechte vorbehalten.", ["All-Rights-Reserved"], "reserved"),
    ("The study was published by MIT.", [], "none"),
    (
        "It is not licensed under CC BY 4.0 or the GPL, and she is a licensed nurse.",
        [],
        "none",
    ),
    ("Licensed under the Example Community License.", [], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "They compared the MIT License with a driving licence, sooner or later.",
        [],
        "none",
    ),
]
SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}


@pytest.fixture(scope="module")
def verdicts(spark):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    )
    return {row.doc_id: row for row in scan_licenses(docs_df).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_from_sentence_sequence(verdicts, number):
    assert (verdicts[number].licenses, verdicts[number].terms) == CASES[number][1:]


def test_reports_matched_sentences_in_order(verdicts):
    assert verdicts[2].sentences == [
        "rights-reserved",
        "bsd-grant",
        "bsd-binary",
        "bsd-source",
    ]


def test_detects_creative_commons_license_with_any_separator(spark):
    separators = [
        " ",
        "-",
        "\n",
        "\N{NO-BREAK SPACE}",
        "_",
        "  ",
        "\N{EN DASH}",
        "\r\n * ",
    ]
    docs_df = documents(
        spark, enumerate(f"Photo: A. Person, CC{sep}BY-SA 4.0" for sep in separators)
    )
    actual = [(row.licenses, row.terms) for row in scan_licenses(docs_df).collect()]
    assert actual.count((["CC-BY-SA-4.0"], "copyleft")) == len(separators)


def test_rules_use_only_known_sentences():
    used_sentences = {
        name.rstrip("?")
        for rule in license_catalog.RULES
        for name in rule.sentences.split()
    }
    assert used_sentences | {license_catalog.FALLBACK_RULE.sentences} == set(
        license_catalog.SENTENCE_PATTERNS
    )


def test_detects_sample_notices_and_ignores_plain_prose(spark, sample_dir):
    licenses_df = queries.find_licenses(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in licenses_df.collect()}
    for doc in read_sample_rows(sample_dir):
        row, lower_text = rows_by_id[doc["doc_id"]], doc["text"].lower()
        expected_licenses = {
            name for notice, name in SAMPLE_NOTICES.items() if notice in doc["text"]
        }
        assert expected_licenses <= set(row.licenses.split(","))
        assert row.terms == "none" or "licen" in lower_text or "reserved" in lower_text
    assert {"All-Rights-Reserved", "MIT"} <= {
        row.licenses for row in rows_by_id.values()
    }
    assert not uses_python_worker(licenses_df)


def test_edge_case_rows_and_empty_input_return_no_licenses(odd_docs, no_docs):
    assert_rows_equal(
        scan_licenses(odd_docs), [(row[0], [], "none", []) for row in EDGE_CASE_ROWS]
    )
    assert scan_licenses(no_docs).collect() == []
