from collections import Counter

from hearthmap.llm.jobs import licence_scan, read_table
from hearthmap.llm.licences import scan_licences
from tests.llm.support import collect_row_counts, make_edge_case_rows, table
from tests.support import get_physical_plan

# Abridged notices in each licence's standard wording, with fictitious copyright holders.
BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_NO_ENDORSEMENT_CLAUSE = " * 3. No names may be used to endorse or promote products derived from this\n *    software.\n"
NO_SALE_CLAUSE = " * 3. This software must not be sold.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED\n * WARRANTIES ARE DISCLAIMED.'
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to deal in it.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all\ncopies.\n"
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
LGPL_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either version 2.1 of the License, or
# (at your option) any later version."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ("BSD-2-Clause",),
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NO_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ("BSD-3-Clause",),
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + NO_SALE_CLAUSE
        + BSD_DISCLAIMER,
        ("LicenseRef-All-Rights-Reserved",),
        "proprietary",
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        ("LicenseRef-All-Rights-Reserved",),
        "proprietary",
    ),
    (
        MIT + "Thanks for reading. " + MIT_NOTICE + MIT_DISCLAIMER,
        ("MIT",),
        "permissive",
    ),
    (MIT + MIT_DISCLAIMER, ("MIT-0",), "permissive"),
    (LGPL_HEADER, ("LGPL-2.1-or-later",), "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0+", ("GPL-2.0-or-later",), "copyleft"),
    ("Released under the GPLv3!", ("GPL-3.0-only",), "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicence, v. 2.0. Enjoy.",
        ("MPL-2.0",),
        "copyleft",
    ),
    (
        "menu | home\nLicensed under the Apache License, Version 2.0.",
        ("Apache-2.0",),
        "permissive",
    ),
    (
        "Released under the MIT License. Art licensed under CC BY-NC 4.0.",
        ("MIT", "CC-BY-NC-4.0"),
        "non_commercial",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 3.0",
        ("CC-BY-SA-3.0",),
        "copyleft",
    ),
    ("Released under the MIT License.\n" * 3, ("MIT",), "permissive"),
    (
        "This work is in the public domain.",
        ("LicenseRef-Public-Domain",),
        "public_domain",
    ),
    ("This is not licensed under the MIT License.", (), "unknown"),
    ("A driving licence <MIT> [0 MIT] $1 is needed.", (), "unknown"),
    ("We studied at MIT and use Apache 2.0 daily.", (), "none"),
]


def test_rules_distinguish_licences_by_sentence_order(spark):
    result_df = scan_licences(
        table(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    ).orderBy("doc_id")
    rows = result_df.collect()
    assert [(tuple(row.licences), row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert tuple(rows[2].evidence[-2]) == (
        "this software must not be sold",
        ["UNKNOWN"],
    )


def test_handles_edge_case_documents_and_empty_input(spark):
    rows = make_edge_case_rows("Released under the MIT License.")
    expected = [
        (
            (doc_id, ("MIT",), "permissive")
            if "MIT" in (text or "")
            else (doc_id, (), "none")
        )
        for doc_id, text in rows
    ]
    assert collect_row_counts(
        scan_licences(table(spark, rows)).drop("evidence")
    ) == Counter(expected)
    assert scan_licences(table(spark, [])).count() == 0


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        scan_licences(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_detects_all_notices_in_sample_dataset(spark, folders):
    licence_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    joined_df = licence_scan(spark, folders["sf0.01"]).join(
        read_table(spark, folders["sf0.01"], "documents"), "doc_id"
    )
    for row in joined_df.collect():
        assert set(row.licences) == {
            licence
            for notice, licence in licence_by_notice.items()
            if notice in row.text
        }
