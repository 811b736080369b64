"""Tests for license detection. The notices are synthetic, based on standard license wording."""

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tripclock.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ENDORSEMENT = """ * 3. No name may be used to endorse or promote products derived from this software
 * without specific prior written permission."""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it. "
)

EXPECTED = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "no stop\nLICENCED UNDER THE APACHE LICENCE,\n# VERSION 2.0\nmore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1 of the License, or "
    "(at your option) any later version.": (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "All rights reserved. Released under the MIT License.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD + ENDORSEMENT + "\n\n" + BSD: (["BSD-3-Clause", "BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "They lost their driving licence.": ([], "unknown"),
    f"{prose(0, 100_000)}. {'Released under the MIT License. ' * 200}": (
        ["MIT"],
        "permissive",
    ),
} | dict.fromkeys(EDGE_CASE_TEXTS, ([], "none"))


def test_classifies_license_notices_and_edge_case_texts(spark):
    texts = list(EXPECTED) * 2
    df = with_conflicting_columns(documents(spark, texts), "licenses", "ids", "row")
    rows_by_id = collect_by_doc_id(scan_licenses(df))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (row.licenses, row.license_category) == EXPECTED[text], row.sentence_ids[
            :9
        ]
        assert row.ids == row.row == "mine"
    expected_sentence_ids = [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]
    assert rows_by_id[texts.index(BSD)].sentence_ids == expected_sentence_ids


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
