"""Test license detection on excerpts of public license texts with fictitious copyright holders."""

import pytest

from shopsignal.llm.licenses import scan_licenses
from tests.llm.corpora import collect_by_doc_id, make_corpus, generate_text

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Inc. nor any other may be used to endorse
 * or promote products derived from this software."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to use it."""
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'


def make_block_comment(*sentences):
    return "/*\n * " + "\n *\n * ".join(sentences) + "\n */"


CASES = [
    ("Released under the MIT License.", ["MIT"]),
    (
        "a | b |\nLicensed under the Apache Licence, Version 2.0 (the “License”).",
        ["Apache-2.0"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    (
        "You can redistribute it and/or modify\n// it under the terms of the GNU Lesser General Public License"
        " as published by\n// the Free Software Foundation; either version 2.1 of the License,"
        " or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
    ),
    ("Distributed under GPLv2.", ["GPL-2.0-only"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.",
        ["MPL-2.0"],
    ),
    ("LICENSED UNDER CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 license.",
        ["CC-BY-SA-3.0"],
    ),
    ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", ["MIT OR Apache-2.0"]),
    (
        f"All rights reserved. {generate_text(0, 30)}. Released under the MIT License.",
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    ),
    (
        make_block_comment(
            "Copyright (c) 2020 Example.",
            "All rights reserved.",
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_NO_ENDORSEMENT_CLAUSE,
        ),
        ["BSD-3-Clause"],
    ),
    (
        make_block_comment(
            BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, WARRANTY_DISCLAIMER
        ),
        ["BSD-2-Clause"],
    ),
    (make_block_comment(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE), []),
    (make_block_comment(MIT_GRANT, MIT_CONDITION, WARRANTY_DISCLAIMER), ["MIT"]),
    (make_block_comment(MIT_GRANT, WARRANTY_DISCLAIMER), ["MIT-0"]),
    ("This file is not licensed under the MIT License.", []),
    ("We compared the Apache License with others.", []),
    (generate_text(1, 100), []),
    ("", []),
    (None, []),
]


def test_detects_licenses_by_sentence_sequence(spark):
    rows = collect_by_doc_id(
        scan_licenses(make_corpus(spark, [text for text, _ in CASES]))
    )
    assert [rows[doc_id].licenses for doc_id in range(len(CASES))] == [
        licenses for _, licenses in CASES
    ]
    assert rows[13].sentence_ids == ["MitGrant", "MitCondition", "AsIs"]
    assert (rows[13].n_unknown_sentences, rows[16].n_unknown_sentences) == (0, 1)


def make_full_license_text(title, *sentences):
    verbatim_notice = "Everyone is permitted to copy and distribute verbatim copies\nof this license document."
    return "\n\n".join(
        [
            title,
            "Copyright (C) 1991 Example, Inc.",
            verbatim_notice,
            *["The terms follow."] * 900,
            *sentences,
        ]
    )


def test_detects_metadata_fields_dual_licenses_and_full_license_texts(spark):
    license_mentions = [
        "(Some other software is covered by the GNU Lesser General Public License instead.)",
        "You can modify it under the terms of the GNU General Public License, version 2 or any later version.",
        "If this is what you want to do, use the GNU Lesser General Public License instead of this License.",
    ]
    gpl_text = make_full_license_text(
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", *license_mentions
    )
    lgpl_text = make_full_license_text(
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"
    )
    cases = [
        ("License: MIT", ["MIT"]),
        ("Author: Someone\nLicence: GPL-3\nStatus: stable", ["GPL-3.0-only"]),
        ("This is MIT licensed.", ["MIT"]),
        ("This is not MIT licensed.", []),
        ("Dual licensed under the MIT or Apache 2.0 license", ["MIT", "Apache-2.0"]),
        ("We like MIT and Apache.", []),
        (
            f"{gpl_text} The icons are available under CC BY 4.0.",
            ["GPL-2.0-only", "CC-BY-4.0"],
        ),
        (f"{lgpl_text}\n\n{gpl_text}", ["LGPL-3.0-only", "GPL-2.0-only"]),
        (
            make_full_license_text(
                "GNU Free Documentation License\n Version 1.3, 3 November 2008"
            ),
            ["GFDL-1.3-only"],
        ),
    ]
    rows = collect_by_doc_id(
        scan_licenses(make_corpus(spark, [text for text, _ in cases]))
    )
    assert [rows[doc_id].licenses for doc_id in range(len(cases))] == [
        licenses for _, licenses in cases
    ]


def test_accepts_custom_sentence_patterns_and_rules(spark):
    custom_config = (
        [("Share", "share freely"), ("Credit", "give credit")],
        [("House", "Share Credit")],
        ["share"],
    )
    rows = collect_by_doc_id(
        scan_licenses(
            make_corpus(
                spark, ["Share freely. Give credit!", "Give credit. Share freely."]
            ),
            *custom_config,
        )
    )
    assert (rows[0].licenses, rows[1].licenses) == (["House"], [])


def test_builtin_patterns_match_without_legal_keywords(spark):
    cases = [
        ("Distributed under Apache 2.0.", ["Apache-2.0"], ["Notice:Apache-2.0"]),
        ("Available under MIT.", ["MIT"], ["Notice:MIT"]),
        ("Published under the MPL 2.0.", ["MPL-2.0"], ["Notice:MPL-2.0"]),
        (
            f"{generate_text(2, 50)}. GOVERNED\n * BY the EPL v2.",
            ["EPL-2.0"],
            ["Notice:EPL-2.0"],
        ),
        ("Covered by CC Zero.", ["CC0-1.0"], ["Notice:CC0-1.0"]),
        ("It is provided as is.", [], ["AsIs"]),
        ("In no event shall we pay.", [], ["NoLiability"]),
        (BSD_NO_ENDORSEMENT_CLAUSE, [], ["BsdEndorsement"]),
    ]
    rows = collect_by_doc_id(
        scan_licenses(make_corpus(spark, [text for text, *_ in cases]))
    )
    assert [
        (row.text, row.licenses, row.sentence_ids) for _, row in sorted(rows.items())
    ] == cases


@pytest.mark.parametrize("regex", ["free to use", r"\p{L}+ to use", "use nc", "nc$"])
def test_custom_patterns_and_spdx_tags_match_without_legal_keywords(spark, regex):
    documents = make_corpus(
        spark, ["Free to use, non-commercial.", "SPDX-License-Identifier: MIT"]
    )
    rows = collect_by_doc_id(
        scan_licenses(
            documents,
            [("Free", regex)],
            [("House", "Free"), ("$1", r"Tag:(\S+)")],
            ["lawyer"],
        )
    )
    assert (rows[0].licenses, rows[1].licenses) == (["House"], ["MIT"])
