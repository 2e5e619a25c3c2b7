"""Test license detection. All copyright holders in this file are fictional."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from stayline.llm.known_licenses import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from stayline.llm.license_scan import scan_licenses
from stayline.llm.queries import licenses_report
from stayline.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
LONG_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "GPL-3": "GPL-3.0-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-2.0": "MPL-2.0",
}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


def run_license_scan(spark, rows, licenses_df=None):
    result = scan_licenses(documents(spark, rows), licenses_df).collect()
    return to_multiset(
        (row.doc_id, ",".join(row.licenses), row.is_license) for row in result
    )


def test_matches_equivalent_variants_but_not_modified_terms(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    british_mit = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace('"', "”"), 40
    ).replace("\n", "\r\n")
    bulleted_bsd = (
        bsd.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
        .replace(" AND ", " & ")
    )
    apache_header = textwrap.indent(
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "# ", lambda _: True
    )
    cases = [
        *((text, license_id, True) for license_id, text in LICENSE_TEXTS.items()),
        (
            f"The MIT Licence (MIT)\n\nCopyright © 2019 Ada Nobody\n\n{british_mit.upper()}",
            "MIT",
            True,
        ),
        (
            f"Copyright (c) 2001, Nowhere Ltd\nAll rights reserved.\n{bulleted_bsd}",
            "BSD-3-Clause",
            True,
        ),
        (
            f"#!/bin/sh\n# Copyright 2020 Nobody\n{apache_header}\nexit 0\n",
            "Apache-2.0",
            False,
        ),
        (
            f"/*{LICENSE_TEXTS['ISC']}*/\nint x;\n// SPDX-License-Identifier: MIT",
            "ISC,MIT",
            False,
        ),
        (
            f"{random_text(1, 30_000)}\n \n{LICENSE_TEXTS['MPL-2.0']}\nlast words",
            "MPL-2.0",
            False,
        ),
        (mit.replace("without restriction", "with restriction"), "", False),
        (f"{mit}\nThe Software shall not be used for profit.", "", False),
        ("This is not released under the MIT License.", "", False),
        ("Copyright 2020 Nobody", "", False),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    assert run_license_scan(spark, rows) == to_multiset(
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the operating system's licence texts"
)
def test_long_licenses_match_with_or_without_appendix(spark):
    cases = []
    for filename, license_id in LONG_LICENSES.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        filled_in = text.replace(
            "[yyyy] [name of copyright owner]", "2021 Nowhere Ltd"
        ).replace("License", "Licence")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (variant, license_id, True)
            for variant in (text, terms, filled_in.upper().replace("\n", "\r\n"))
        ]
        cases.append((text.replace(" not ", " ", 1), license_id, False))
    result = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    ).collect()
    for row, (_, license_id, is_unchanged) in zip(sorted(result), cases, strict=True):
        assert row.is_license == is_unchanged and (
            license_id in row.licenses or not is_unchanged
        )


def test_handles_edge_case_rows_with_custom_licenses(spark):
    custom_licenses = [
        ("Own", "Two words!"),
        ("Own", "two words"),
        ("Twin", "two-words"),
        ("Blank", " "),
        (None, "one"),
    ]
    licenses_df = create_local_df(
        spark, [*custom_licenses, ("Null", None)], "license string, text string"
    )
    rows = [
        *edge_case_rows(),
        (None, "two words"),
        (9006, "two words"),
        (9006, "two words"),
    ]
    expected = [
        (
            n,
            *(
                ("Own,Twin", True)
                if (text or "").lower() == "two words"
                else ("", False)
            ),
        )
        for n, text in rows
    ]
    assert run_license_scan(spark, rows, licenses_df) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert not run_license_scan(spark, [])


def test_licenses_report_matches_notices_in_text(spark, medium_dir):
    report = {row.doc_id: row for row in licenses_report(spark, medium_dir).collect()}
    for doc_id, text in read_rows(medium_dir):
        lines = {
            "".join(filter(str.isalnum, line.lower())) for line in text.split("\n")
        }
        expected = [
            name
            for notice, name in NOTICES.items()
            if "".join(filter(str.isalnum, notice.lower())) in lines
        ]
        assert (report[doc_id].n_licenses, report[doc_id].licenses) == (
            len(expected),
            ",".join(expected),
        )
    assert any(row.n_licenses for row in report.values())
