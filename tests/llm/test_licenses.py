"""Test licence detection on short notices and on line-wrapped licence texts in code comments."""

from collections import Counter

import pytest

from cardscreen.llm.license_rules import PERMISSIVE, LicenseRule
from cardscreen.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

BSD_GRANT = """ * Copyright (c) 2020 Somebody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
NO_ENDORSEMENT_CLAUSE = " * No name may be used to endorse or promote products\n * derived from this software.\n"
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".\n'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU {} Public
# License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""

CASES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        "CC-BY-SA",
        "copyleft",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Distributed under GPLv2 or later.": ("GPL-2.0-or-later", "copyleft"),
    "// SPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", "permissive"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "All rights reserved.": ("All-Rights-Reserved", "restricted"),
    GPL.format("General", 3): ("GPL-3.0-or-later", "copyleft"),
    GPL.format("Lesser General", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    MIT: ("MIT", "permissive"),
    BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: ("BSD-2-Clause", "permissive"),
    BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + NO_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ("BSD-3-Clause", "permissive"),
    BSD_GRANT
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ADVERTISING_CLAUSE
    + NO_ENDORSEMENT_CLAUSE: ("BSD-4-Clause", "permissive"),
    f"{generate_text(0, 100_000)}\nReleased under CC0.": ("CC0-1.0", "public_domain"),
    "\n\n".join(reversed(MIT.split("\n\n"))): (None, "unknown"),
    MIT.replace("\n\n", ". Other things. " * 9): (None, "unknown"),
    "This is not licensed under the MIT License.": (None, "none"),
    "Mit dem Recht. She studied at MIT and has a driving licence.": (None, "none"),
}


def test_detects_licenses_by_ordered_sentence_matches(spark):
    results = scan_licenses(documents(spark, CASES)).orderBy("doc_id").collect()
    assert [(row.license, row.category) for row in results] == list(CASES.values())
    assert all(
        row.licenses == ([row.license] if row.license else []) for row in results
    )


def test_most_restrictive_license_takes_precedence(spark):
    text = f"{MIT} {generate_text(0, 20)}. Licensed under CC BY-NC 4.0. Released under the MIT License."
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert (row.license, row.licenses) == ("CC-BY-NC-4.0", ["CC-BY-NC-4.0", "MIT"])
    assert row.sentence_ids == [
        "MitGrant",
        "MitNotice",
        "CcByNc",
        "CcVersion4",
        "MitName",
    ]


def test_edge_case_rows_have_no_license(spark):
    results = (
        scan_licenses(make_edge_case_documents(spark))
        .select("doc_id", "category")
        .collect()
    )
    assert Counter(map(tuple, results)) == Counter(
        (row[0], "none") for row in EDGE_CASE_ROWS
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, small_folder):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{small_folder}/documents.parquet"))
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("split(") == 1


def test_rejects_rules_with_unknown_sentence_ids():
    with pytest.raises(ValueError, match="Missing"):
        LicenseScanConfig(rules=[LicenseRule("X", PERMISSIVE, "MitName Missing?")])
