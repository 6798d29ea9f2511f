import re

from rosterlens.llm import queries
from rosterlens.llm.licenses.scan import scan_licenses
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_column, collect_by_key, load, get_query_plan, records

BSD = """/* Copyright (c) 2020 A. Person. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ADVERTISING_CLAUSE = " 3. All advertising materials mentioning features or use of this software say so.\n"
ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products derived from this software."
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# This is free software: you can redistribute it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version."""

# License notices present in the documents table, mapped to their SPDX identifiers.
INJECTED_LICENSES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    ENDORSEMENT_CLAUSE + "\n" + BSD: (["BSD-2-Clause"], "permissive"),
    MIT: (["MIT"], "permissive"),
    GPL.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "weak_copyleft"),
    GPL.format("Affero ", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0-only": (["GPL-2.0-only"], "copyleft"),
    "SPDX-License-Identifier: Apache-2.0 OR MIT": (["Apache-2.0", "MIT"], "permissive"),
    "Subject to the Mozilla Public License, v. 2.0. Enjoy.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Code: MIT licence. Art: GPLv3.": (["GPL-3.0-only", "MIT"], "copyleft"),
    "See creativecommons.org/licenses/by-nc-sa/3.0/": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "A Creative Commons Attribution-ShareAlike 4.0 work": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Photo: CC0": (["CC0-1.0"], "public_domain"),
    "TOUS DROITS RÉSERVÉS": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "It isn't licensed under the MIT License but under the GPLv3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Code is GPLv3+, and the logo is not released under CC0.": (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "This image was never placed in the public domain.": ([], "unknown"),
    "SPDX-License-Identifier: (GPL-2.0+ AND MIT)": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT-0 OR Zlib": (["MIT-0", "Zlib"], "permissive"),
    "Use needs a licence from the guild.": ([], "unknown"),
    "They studied at MIT, near an Apache 2 engine.": ([], "none"),
    "Die Lizenz kommt mit der Post.": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licenses_by_sentence_sequence(corpus):
    actual = records(scan_licenses(with_conflicting_columns(corpus(CASES))))
    assert (
        dict(zip(CASES, [(r["licenses"], r["category"]) for r in actual], strict=True))
        == CASES
    )
    assert (
        " ".join(actual[0]["sentence_ids"])
        == "Copyright Reserved BsdGrant BsdSource BsdBinary"
    )


def test_scans_long_texts_without_truncation(corpus):
    texts = [
        f"{generate_text(1, 200_000)}\n\n{MIT}",
        "MIT License. " * 5000,
        "\n " * 200_000 + "CC0",
    ]
    texts.append(
        f"Not released under CC0 {generate_text(2, 100_000)} but under the MIT License"
    )
    actual = collect_column(scan_licenses(corpus(texts)), "licenses", "doc_id")
    assert actual == [["MIT"], ["MIT"], ["CC0-1.0"], ["MIT"]]


def test_handles_duplicate_rows_and_empty_input(table, corpus):
    first, second = records(
        scan_licenses(table("doc_id long, text string", [(None, MIT)] * 2))
    )
    assert first == second
    assert scan_licenses(corpus([])).collect() == []


def test_query_finds_exactly_the_injected_licenses(spark, data_dir):
    result = queries.license_notices(spark, data_dir)
    actual = collect_by_key(result, "doc_id")
    documents = load(data_dir, "documents")
    assert len(actual) == len(documents)
    for doc_id, text in zip(documents.doc_id, documents.text, strict=True):
        assert actual[doc_id]["licenses"] == [
            spdx for line, spdx in INJECTED_LICENSES.items() if line in text
        ]
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result))
