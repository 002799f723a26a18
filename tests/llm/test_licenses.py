"""Tests for license detection. All files and copyright holders are fictional."""

import math
import textwrap

import pytest
from pyspark.sql.functions import col

from holdfast.llm import licenses
from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.llm.licenses import UNRECOGNISED, scan_licenses
from holdfast.sources.tables import create_small_df
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_key, generate_text

FILES_SCHEMA = "doc_id bigint, path string, text string"
LICENSE_GRANTS = dict(reversed(TEMPLATES))
WRAPPED_HEADER = """# Copyright 2020 Example Corp. All rights reserved.
#
# This tool is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public Licence as published by
# the Free Software Foundation; either version 2 of the Licence, or
# (at your option) any later version.

print("hello")
"""


def scan_files(spark, files, **options):
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(files.items())]
    return collect_by_key(
        scan_licenses(create_small_df(spark, rows, FILES_SCHEMA), **options), key="path"
    )


def test_files_inherit_nearest_license_unless_they_have_a_notice(
    spark, as_if_large, without_python_workers
):
    cases = {
        "a/LICENSE": (
            f"Copyright (c) 2020 A. Person\n\n{LICENSE_GRANTS['MIT']}",
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        "a/b/c/deep.py": ("x = 1", "MIT", "inherited", "a/LICENSE"),
        "a/b/license.py": ("def license(): pass", "MIT", "inherited", "a/LICENSE"),
        "a/b/own.py": (WRAPPED_HEADER, "GPL-2.0", "notice", "a/b/own.py"),
        "a/v/copying.txt": (
            LICENSE_GRANTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            "a/v/copying.txt",
        ),
        "a/v/LICENSE-notes": (
            "Ask us.",
            UNRECOGNISED,
            "license_file",
            "a/v/LICENSE-notes",
        ),
        "a//v/x/lib.c": ("", "BSD-3-Clause", "inherited", "a/v/copying.txt"),
        "a/odd/LICENCE.md": (None, UNRECOGNISED, "license_file", "a/odd/LICENCE.md"),
        "a/odd/file": ("", UNRECOGNISED, "inherited", "a/odd/LICENCE.md"),
        "ab/file": ("She lost her driving licence under the sofa.", None, "none", None),
        "end": (
            f"{LONG_TEXT} Licensed under CC BY-NC 4.0. {generate_text(0, 9).title()}",
            "CC-BY-NC-4.0",
            "notice",
            "end",
        ),
        None: ("All rights reserved.", ALL_RIGHTS_RESERVED, "notice", None),
    }
    results = scan_files(spark, {path: case[0] for path, case in cases.items()})
    assert {path: row[2:5] for path, row in results.items()} == {
        path: case[1:] for path, case in cases.items()
    }
    assert results["a/b/own.py"].licenses_named == ["GPL-2.0", ALL_RIGHTS_RESERVED]


def test_identifies_every_template_embedded_in_prose(spark):
    results = scan_files(
        spark,
        {
            str(n): f"{generate_text(n, 20)}\n{text}\n{generate_text(-n, 20)}"
            for n, (_, text) in enumerate(TEMPLATES)
        },
    )
    assert [results[str(n)].license for n in range(len(TEMPLATES))] == [
        name for name, _ in TEMPLATES
    ]


def test_classifies_free_form_notices(spark):
    cases = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "(CC BY-SA 4.0)": "CC-BY-SA-4.0",
        "GPL-3.0": "GPL-3.0",
        "This project is licensed under the MIT License.": "MIT",
        "This code is available under the terms of the MIT licence.": "MIT",
        "license: mit": "MIT",
        "Sorts socks by colour.\n\n## License\n\nMIT": "MIT",
        "The library is licensed under the Apache 2.0 license.": "Apache-2.0",
        "This program is released under the GPLv3.": "GPL-3.0",
        "This software is distributed under the 3-clause BSD license.": "BSD-3-Clause",
        "This project is licensed under the Frobnitz License.": None,
        "This program is made available under the license.": None,
        "See the LICENSE file in this repository.": None,
        "Mit oder ohne? Mit. MIT!!": None,
    }
    assert {
        text: row.license
        for text, row in scan_files(spark, {text: text for text in cases}).items()
    } == cases


def test_identifies_full_licenses_with_custom_formatting_and_copyright_holders(spark):
    full_texts = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    third_clause = "3. The name of the author may not be used to endorse or promote products derived from this software "
    third_clause += "without specific prior written permission.\n\nTHIS SOFTWARE IS"
    bsd2_text = (
        full_texts["BSD-2-Clause"]
        .replace("COPYRIGHT HOLDER", "AUTHOR")
        .replace("THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS")
    )
    texts = {
        "BSD-2-Clause": bsd2_text,
        "BSD-3-Clause": bsd2_text.replace("THIS SOFTWARE IS", third_clause),
    }
    for name in (
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "Apache-2.0",
    ):
        texts[name] = textwrap.fill(full_texts[name][:-200]).replace(". ", ".\n\n")
    files = {
        f"{name}/LICENSE": f"Copyright 2020 Example Corp.\n\n{text}"
        for name, text in texts.items()
    }
    files |= {f"{name}/src/main.py": "x = 1" for name in texts}
    files["BSD-3-Clause"] = (
        f"{textwrap.indent(texts['BSD-3-Clause'], '# ')}\n{generate_text(0, 900)}"
    )
    assert {path: row.license for path, row in scan_files(spark, files).items()} == {
        p: p.split("/")[0] for p in files
    }


def test_passage_filtering_preserves_all_matches(spark, monkeypatch):
    templates = [(str(n), generate_text(n, 8)) for n in range(20)]
    files = {
        str(n): " ".join(
            [*generate_text(n % 20, 8).split()[n % 7 :], generate_text(-n - 99, n % 3)]
        )
        for n in range(200)
    }
    filtered = scan_files(spark, files, templates=templates)
    monkeypatch.setattr(
        licenses, "_passages", lambda df, *_: df.selectExpr("doc_id", "text AS passage")
    )
    assert filtered == scan_files(spark, files, templates=templates)
    assert {row.basis for row in filtered.values()} == {"notice", "none"}


def test_root_license_is_inherited_with_expected_cosine_similarity(spark):
    templates = [("red", "license red"), ("blue", "license blue")]
    results = scan_files(
        spark,
        {"LICENSE": "License: red, red, green", "x/y": ""},
        templates=templates,
        min_cosine=0.5,
    )
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    repeated_tf = 1 + math.log(2)
    cosine = (
        (1 + repeated_tf * rare_idf**2)
        / math.hypot(1, rare_idf)
        / math.hypot(1, repeated_tf * rare_idf, unseen_idf)
    )
    assert (results["x/y"].license, results["x/y"].cosine) == (
        "red",
        pytest.approx(cosine),
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_by_key(
        scan_licenses(odd_docs.withColumn("path", col("source"))), "basis"
    )
    assert actual == dict.fromkeys(EDGE_CASE_TEXTS, "none")
    assert scan_licenses(no_docs.withColumn("path", col("source"))).isEmpty()
