"""Tests for license detection on complete, comment-wrapped, mixed and reordered notices."""

import random

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_extra_columns
from touchline.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULES,
    NAME_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
)
from touchline.llm.licenses import with_licenses

# Sentences from public license notices. The copyright holders are fictitious.
BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
)
MIT_BLOCK_COMMENT = """/*
 * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, to deal in the Software without restriction.
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
 */"""
GNU_HEADER = """# This program is free software: you can redistribute it and/or modify it
# under the terms of the GNU {}General Public License as published by the
# Free Software Foundation, either version {} of the License, or (at your
# option) any later version."""

EXPECTED_LICENSES = {
    "\n".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join(reversed(BSD_CLAUSES)): (["Unknown"], "unknown"),
    MIT_BLOCK_COMMENT: (["MIT"], "permissive"),
    GNU_HEADER.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_HEADER.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    GNU_HEADER.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    "It is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "A line\nRELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "// SPDX-License-Identifier: GPL-3.0-or-later": (["GPL-3.0-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "Available under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA"], "restricted"),
    "Licensed under a Creative Commons Attribution 4.0 licence.": (
        ["CC-BY"],
        "permissive",
    ),
    "Released under CC0.": (["CC0-1.0"], "public_domain"),
    "Licensed under GPLv2. Also licensed under the MIT License.": (
        ["MIT", "GPL-2.0"],
        "copyleft",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under the Example Terms. All rights reserved.": (["Unknown"], "unknown"),
    "She has a driving licence. The MIT License is short. All rights matter.": (
        [],
        "none",
    ),
    "Some words. " * 50_000
    + "Released under the MIT License.": (["MIT"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_licenses_and_ignores_other_text(spark):
    docs = documents(
        spark, [(None, text) for text in [*EXPECTED_LICENSES, *EXPECTED_LICENSES]]
    )

    rows = with_licenses(with_extra_columns(docs, "licenses", "_record")).collect()

    assert len(rows) == 2 * len(EXPECTED_LICENSES)
    for row in rows:
        assert (row.licenses, row.license_category) == EXPECTED_LICENSES[
            row.text
        ], row.sentence_ids
        assert row["_record"] == "_record"
    sentence_ids = next(
        row.sentence_ids for row in rows if row.text == MIT_BLOCK_COMMENT
    )
    assert sentence_ids == [
        "Copyright",
        "AllRightsReserved",
        "MitGrant",
        "MitKeepNotice",
        "AsIs",
    ]


def scan_licenses(spark, texts) -> dict:
    rows = with_licenses(documents(spark, [(None, text) for text in texts])).collect()
    return {row.text: row for row in rows}


def test_reports_unknown_license_alongside_known_licenses(spark):
    # These notices are synthetic.
    mit = "Released under the MIT License"
    sspl = "under the Server Side Public License."
    mit_and_unknown = (["MIT", "Unknown"], "unknown")
    only_mit = (["MIT"], "permissive")
    expected = {
        f"{mit}. Parts are licensed {sspl}": mit_and_unknown,
        f"{mit}. Parts are distributed {sspl}": mit_and_unknown,
        f"Licensed under the MIT License, but parts are licensed {sspl}": mit_and_unknown,
        f"{mit}. Parts are subject to the terms of the Example License.": mit_and_unknown,
        f"{mit}. {BSD_CLAUSES[0]}": mit_and_unknown,
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: SSPL-1.0": mit_and_unknown,
        f"Released {sspl}": (["Unknown"], "unknown"),
        f"Licensed under CC BY-NC 4.0. Licensed {sspl}": (
            ["CC-BY-NC", "Unknown"],
            "restricted",
        ),
        "Licensed under the terms of the MIT License. All rights reserved.": only_mit,
        f"{mit}. Software distributed under the License is distributed as is.": only_mit,
        f"{mit}. Tickets are available under the counter without a licence.": only_mit,
    }

    rows = scan_licenses(spark, expected)

    assert {
        text: (row.licenses, row.license_category) for text, row in rows.items()
    } == expected


def test_handles_license_lists_tags_and_negations(spark):
    # These notices are synthetic.
    dual_license = (["MIT", "GPL-3.0"], "copyleft")
    no_license = ([], "none")
    expected = {
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": dual_license,
        "Dual licensed under the MIT License and the GNU GPL version 3.": dual_license,
        "This file is not licensed under the MIT License.": no_license,
        "License: MIT": (["MIT"], "permissive"),
        '  "license": "MIT",\n  "about": "reads and writes"': (["MIT"], "permissive"),
        "SPDX-License-Identifier: MIT-0": (["MIT-0"], "permissive"),
        "Licensed under GPLv3+.": (["GPL-3.0-or-later"], "copyleft"),
        "SPDX-License-Identifier: (ISC OR MIT) AND Foo-1": (
            ["MIT", "ISC", "Unknown"],
            "unknown",
        ),
        "Released under the MIT and GPL licenses.": (["MIT", "Unknown"], "unknown"),
        "It isn't released under MIT but under GPLv3.": (["GPL-3.0"], "copyleft"),
        "Licensed under GPLv3, not the MIT License.": (["GPL-3.0"], "copyleft"),
        "Not only licensed under MIT but also GPLv3.": dual_license,
        "No part of it is available under the terms of the MIT License.": no_license,
        "Licensed under the CC BY-SA 4.0 International License.": (
            ["CC-BY-SA"],
            "copyleft",
        ),
        "Licensed under CC BY. The CC BY-NC licence differs.": (
            ["CC-BY"],
            "permissive",
        ),
        "Her driver's license: B 1234": no_license,
    }

    rows = scan_licenses(spark, expected)

    assert {
        text: (row.licenses, row.license_category) for text, row in rows.items()
    } == expected


def test_generated_notices_match_reference_substring_search(spark):
    aliases_by_license = {
        "MIT": ["the MIT License", "the MIT licence"],
        "Apache-2.0": ["Apache-2.0", "the Apache License, Version 2.0"],
        "GPL-2.0": ["GPLv2", "the GNU General Public License version 2"],
        "GPL-3.0-or-later": ["GPLv3+", "GPL-3.0-or-later"],
        "BSD-3-Clause": ["BSD-3-Clause", "the new BSD license"],
        "CC-BY-NC": ["CC BY-NC 4.0"],
        "Unknown": ["the Example Public License", "the SSPL"],
    }
    grant_prefixes = [
        "This is licensed under",
        "Dual-licensed under",
        "Available under the terms of",
    ]
    non_grant_prefixes = [
        "This is not licensed under",
        "It can't be released under",
        "We have read about",
    ]
    rng = random.Random(1)

    def generate_sentence() -> str:
        alias_groups = rng.sample(list(aliases_by_license.values()), rng.randint(1, 3))
        license_list = rng.choice([" and ", " or ", ", "]).join(
            map(rng.choice, alias_groups)
        )
        return f"{rng.choice(grant_prefixes + non_grant_prefixes)} {license_list}."

    def find_expected_licenses(text: str) -> set[str]:
        grants = " ".join(
            line for line in text.split("\n") if line.startswith(tuple(grant_prefixes))
        )
        return {
            name
            for name, aliases in aliases_by_license.items()
            if any(alias in grants for alias in aliases)
        }

    texts = [
        "\n".join(generate_sentence() for _ in range(rng.randint(1, 3)))
        for _ in range(400)
    ]

    for text, row in scan_licenses(spark, texts).items():
        assert set(row.licenses) == find_expected_licenses(text), text


def test_every_sentence_pattern_passes_keyword_prefilter(spark):
    # These notices are synthetic. Qualifiers appear in the same sentence as the grant they modify.
    mpl = "This file is subject to the terms of the MPL 2.0."
    expected = {
        mpl: "Mpl2Name",
        "# This file is subject\n# to the terms of the MPL v2.0": "Mpl2Name",
        "Provided under MPL 2.0": "Mpl2Name",
        MIT_BLOCK_COMMENT: "Copyright AllRightsReserved MitGrant MitKeepNotice AsIs",
        "\n\n".join(BSD_CLAUSES): "BsdGrant BsdSource BsdBinary BsdEndorsement",
        "All advertising materials mentioning features": "BsdAdvertising",
        "Provided as is and the author disclaims all warranties": "AsIs",
        "Permission to use, copy, modify, and distribute this software for any purpose with or "
        "without fee": "IscGrant",
        "License-Identifier: MIT. License-Identifier: ISC": "MitName IscName",
        "Released under BSD 2-Clause. Available under the new BSD": "Bsd2Name Bsd3Name",
        "Released under Apache 2.0": "Apache2Name",
        "You may not use this file except in compliance with the License": "ApacheCompliance",
        "It is free software; you can redistribute it": "FreeSoftware",
        "Under the terms of GPLv2. Released under GPLv3 or later": "Gpl2Name Gpl3Name OrLater",
        "Released under LGPL 2.1. Released under LGPLv3": "Lgpl21Name Lgpl3Name",
        "Released under AGPLv3": "Agpl3Name",
        "Released under CC BY-NC-ND": "CcByName CcNonCommercial CcNoDerivatives",
        "Released under CC BY-SA. Released under CC0": "CcByName CcShareAlike Cc0Name",
        "Free and unencumbered software released into the public domain": "Unencumbered",
        "Licensed under the Example Terms": "OtherGrant",
        "Released under MIT-0 and the Example License": "Mit0Name OtherName",
        "Not released under the MIT License": "Denial",
    }

    rows = scan_licenses(spark, expected)

    assert {text: " ".join(row.sentence_ids) for text, row in rows.items()} == expected
    assert set(" ".join(expected.values()).split()) == set(SENTENCE_PATTERNS) - {
        "Grant"
    }
    assert (rows[mpl].licenses, rows[mpl].license_category) == (["MPL-2.0"], "copyleft")


def test_rules_use_only_known_sentences_and_categories():
    for rule in (*RULES, *FALLBACK_RULES):
        assert set(rule.sentences.replace("?", "").replace("|", " ").split()) <= set(
            SENTENCE_PATTERNS
        )
        assert rule.category in CATEGORIES
    assert all(
        any(name in rule.sentences for rule in (*RULES, *FALLBACK_RULES))
        for name in NAME_PATTERNS
    )


def test_empty_input_returns_no_rows(spark):
    assert with_licenses(documents(spark, [])).collect() == []
