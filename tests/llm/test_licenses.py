"""License detection tests. Notices use standard license wording with fictitious holders."""

import random
from itertools import product
from pathlib import Path

import pytest

from lumbung.llm.license_catalog import RULES
from lumbung.llm.licenses import scan_licenses
from lumbung.llm.queries import license_scan
from tests.llm.comparison import assert_rows_equal
from tests.llm.samples import edge_case_rows, random_text

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or\n"
    " * promote products derived from this software without specific prior written permission.",
]
MIT = """Copyright (c) 2020 Nobody. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction.

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
LGPL_TEXT = """GNU LESSER GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

You may convey a copy of the modified version under the GNU GPL. Under this License, that
statement is permanent authorization for you to choose that version for the Library."""
SPDX = "SPDX-License-Identifier:"

CASES = {
    "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n * ".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "\n * ".join(BSD[::-1]): ([], "unknown"),
    " ".join([*BSD[:2], "You need a licence for each use.", BSD[2]]): ([], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-3.0-or-later"], "copyleft"),
    f"{GPL}\n\n{MIT}\n{MIT}": (["GPL-3.0-or-later", "MIT"], "copyleft"),
    "Distributed under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1-only"],
        "weak_copyleft",
    ),
    "Released under the GPLv2": (["GPL-2.0-only"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT\nimport os": (["MIT"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "noncommercial",
    ),
    f"{random_text(1, 30_000)}\nLICENSED UNDER CC BY\n{random_text(2)}": (
        ["CC-BY"],
        "permissive",
    ),
    "© Nobody. All Rights Reserved": (["All-Rights-Reserved"], "reserved"),
    "The MIT License is shorter than the Apache License, Version 2.0.": ([], "unknown"),
    "This file is not licensed under the GPL.": ([], "unknown"),
    "Turn right under the bridge.": ([], "none"),
    f"{SPDX} Apache-2.0 AND GPL-2.0-only": (["Apache-2.0", "GPL-2.0-only"], "copyleft"),
    f"/* {SPDX} GPL-2.0+ */": (["GPL-2.0-or-later"], "copyleft"),
    f"{SPDX} ((GPL-2.0 WITH Linux-syscall-note) OR Zlib)": (
        ["GPL-2.0-only", "Zlib"],
        "copyleft",
    ),
    f"{SPDX} MIT AND LicenseRef-Private": (["MIT", "NOASSERTION"], "unknown"),
    f"{SPDX} MIT-0": (["MIT-0"], "permissive"),
    "Name: demo\nLicense: MIT\nAuthor: Nobody": (["MIT"], "permissive"),
    'name = "demo"\nlicense = "MIT/Apache-2.0"\nx = 1': (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    " * Name: demo\n * License: GPLv2 or later\n * Tags: x": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Dual licensed under the MIT and GPL licenses.": (["GPL", "MIT"], "copyleft"),
    "Available under MIT, GPLv3 or ISC": (["GPL-3.0-only", "ISC", "MIT"], "copyleft"),
    "This code may not be distributed under the MIT License.": ([], "unknown"),
    "It isn't licensed under the MIT License or the ISC License.": ([], "unknown"),
    "It is no longer released under the MIT License.": ([], "unknown"),
    "This work is not dedicated to the public domain.": ([], "unknown"),
    "It is not under the MIT License, but under the GPL.": (["GPL"], "copyleft"),
    "Files not listed here are licensed under the GPL.": (["GPL"], "copyleft"),
    LGPL_TEXT.replace("Under", "See the licence. " * 3_000): (
        ["GPL", "LGPL-3.0"],
        "copyleft",
    ),
    f"{LGPL_TEXT}\n\n{MIT}": (["LGPL-3.0", "MIT"], "weak_copyleft"),
}


def test_detects_licenses_and_categories_in_notices(documents):
    actual = scan_licenses(documents(enumerate(CASES))).collect()
    assert {row.doc_id: (row.licenses, row.category) for row in actual} == dict(
        enumerate(CASES.values())
    )


def test_full_license_texts_match_only_their_own_license(documents):
    files = {f"{n}-{v}": f"{n}-{v}.0" for n, v in product(("GPL", "LGPL"), (2, 3))}
    files |= {
        name: name
        for name in "LGPL-2.1 GFDL-1.3 MPL-1.1 MPL-2.0 Apache-2.0 CC0-1.0".split()
    }
    paths = {
        Path("/usr/share/common-licenses", file): name for file, name in files.items()
    }
    if not (
        texts := [(0, p.read_text(), name) for p, name in paths.items() if p.exists()]
    ):
        pytest.skip("this system has no copies of the common licences")
    actual = scan_licenses(documents(texts), keep=["source"]).collect()
    assert {row.source: row.licenses for row in actual} == {
        name: [name] for *_, name in texts
    }


def find_match_end(steps, ids, pos):
    if not steps:
        return pos
    step, rest, ends = steps[0], steps[1:], []
    if step == "...":
        stop = next(
            (i for i in range(pos, len(ids)) if ids[i].endswith("Title")), len(ids)
        )
        ends = range(pos, stop + 1)
    elif ids[pos : pos + 1] == [step.removesuffix("?")]:
        ends = [pos + 1]
    candidates = (
        find_match_end(rest, ids, end) for end in [*ends, *[pos] * step.endswith("?")]
    )
    return next((end for end in candidates if end is not None), None)


def reference_match_licenses(ids):
    ids, licenses = list(ids), set()
    for rule in (rule for rule in RULES if not (rule.fallback and licenses)):
        for pos in range(len(ids)):
            if (end := find_match_end(rule.sentences.split(), ids, pos)) is not None:
                ids[pos:end] = [""] * (end - pos)
                licenses.add(rule.license)
    return sorted(licenses)


def test_rules_match_reference_on_random_sequences(documents):
    names = (
        "BsdGrant BsdSource BsdBinary BsdEndorsement MitGrant MitNotice AsIs".split()
    )
    snippets = [
        (text, [name]) for text, name in zip([*BSD, *MIT.split("\n\n")[1:]], names)
    ]
    snippets += [
        ("In no event shall the authors be liable.", ["NoLiability"]),
        (LGPL_TEXT.split("\n\n")[0], ["LGPL-3.0Title", "Gnu3.0"]),
        (GPL, ["GPLNamed", "Gnu3.0", "OrLater"]),
        ("The licensee may choose that version for the Library.", ["LGPL-3.0Closing"]),
        ("All rights reserved.", ["AllRightsReserved"]),
        ("It is not licensed under the MIT License.", ["NotMitNamed"]),
        ("Ask us for a licence.", ["Unknown"]),
        ("Lunch is at noon.", []),
    ]
    rng, rows, expected = random.Random(1), [], {}
    for n in range(300):
        starts = rng.choices(range(len(snippets)), k=4)
        sampled = [
            entry
            for start in starts
            for entry in snippets[start : start + rng.randint(1, 4)]
        ]
        ids = [name for _, snippet_ids in sampled for name in snippet_ids]
        rows.append((n, "\n\n".join(text for text, _ in sampled)))
        expected[n] = reference_match_licenses(ids), ids
    actual = scan_licenses(documents(rows)).collect()
    assert {row.doc_id: (row.licenses, row.sentence_ids) for row in actual} == expected


def test_sentence_ids_are_in_document_order(documents):
    row = scan_licenses(documents([(1, f"{MIT} Ask us for a licence.")])).first()
    assert (
        row.sentence_ids
        == "Copyright AllRightsReserved MitGrant MitNotice AsIs Unknown".split()
    )
    assert row.n_unknown == 1


def test_edge_case_rows_have_no_license(scattered, corpus_folder):
    result = license_scan(scattered, corpus_folder(edge_case_rows()))
    assert_rows_equal(result, ((row[0], "", "none", "", 0) for row in edge_case_rows()))


def test_detects_licenses_in_sample_data(spark, sample_data, sample_rows):
    license_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0-only",
        "MIT License": "MIT",
    }

    def get_expected_licenses(text):
        names = ",".join(
            name for phrase, name in license_by_phrase.items() if phrase in text
        )
        return names or "All-Rights-Reserved" * ("All rights reserved" in text)

    expected = [(doc_id, get_expected_licenses(text)) for doc_id, text in sample_rows()]
    assert len({names for _, names in expected}) >= 6
    assert_rows_equal(license_scan(spark, sample_data()), expected)
