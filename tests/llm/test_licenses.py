"""Test license matching against a dense reference implementation, and inheritance on a synthetic file tree."""

import math
import textwrap
from collections import Counter

import pytest

from tests.comparison import rows_of
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import UNRECOGNISED, match_templates, scan_licenses

SCHEMA = "doc_id long, path string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def make_license_notice(license_id: str, indent: str = "") -> str:
    notice = textwrap.fill(TEMPLATES[license_id][0], 72)
    return textwrap.indent(
        f"Copyright (c) 2024 Example Makers. All rights reserved.\n\n{notice}\n", indent
    )


# Maps each path to its text and its expected license, origin and declaring path.
FILES = {
    "one/LICENSE": (make_license_notice("MIT"), "MIT", "license_file", "one/LICENSE"),
    "one/a.txt": (prose(1), "MIT", "inherited", "one/LICENSE"),
    "./one//x/y/z/empty.txt": ("", "MIT", "inherited", "one/LICENSE"),
    "one/null.txt": (None, "MIT", "inherited", "one/LICENSE"),
    "one/driving.txt": (
        "She got her licence under the old rules.",
        "MIT",
        "inherited",
        "one/LICENSE",
    ),
    "one/tools/license_check.py": ("print(1)", "MIT", "inherited", "one/LICENSE"),
    "one/vendor/COPYING.md": (
        make_license_notice("BSD-3-Clause"),
        "BSD-3-Clause",
        "license_file",
        "one/vendor/COPYING.md",
    ),
    "one/vendor/LICENSE-OTHER": (
        "Ask us.",
        UNRECOGNISED,
        "license_file",
        "one/vendor/LICENSE-OTHER",
    ),
    "one/vendor/lib/b.c": (
        prose(2),
        "BSD-3-Clause",
        "inherited",
        "one/vendor/COPYING.md",
    ),
    "one/vendored/c.c": (prose(3), "MIT", "inherited", "one/LICENSE"),
    "one/private/Licence.txt": (
        None,
        UNRECOGNISED,
        "license_file",
        "one/private/Licence.txt",
    ),
    "one/private/d.txt": (
        prose(4),
        UNRECOGNISED,
        "inherited",
        "one/private/Licence.txt",
    ),
    "two/e.txt": (prose(5), None, "none", None),
    "three/COPYING": (
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3\n{prose(6)}",
        "GPL-3.0",
        "license_file",
        "three/COPYING",
    ),
    "tie/LICENSE": ("MIT License", "MIT", "license_file", "tie/LICENSE"),
    "tie/COPYING": ("MIT License", "MIT", "license_file", "tie/COPYING"),
    "tie/f.txt": (prose(7), "MIT", "inherited", "tie/COPYING"),
    None: (prose(8), None, "none", None),
}
HEADERS = {
    f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: MPL-2.0\nint x;": "MPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Copyright 2020 A. Maker. Released under the MIT licence.": "MIT",
    "Licensed under the GPLv2": "GPL-2.0",
    "Some text.\nAll rights reserved.": ALL_RIGHTS_RESERVED,
} | {make_license_notice(name, "# ") + prose(9): name for name in TEMPLATES}


@pytest.fixture(scope="module")
def scanned(spark) -> list[tuple]:
    rows = [(None, path, text) for path, (text, *_) in FILES.items()]
    rows += [
        (doc_id, f"one/headers/{doc_id}.py", text)
        for doc_id, text in enumerate(HEADERS)
    ]
    return rows_of(
        scan_licenses(
            with_conflicting_columns(spark.createDataFrame(rows + rows[:2], SCHEMA))
        )
    )


@pytest.mark.parametrize("path", FILES)
def test_file_inherits_license_from_nearest_ancestor(scanned, path):
    assert {(row[2], *row[4:]) for row in scanned if row[1] == path} == {
        FILES[path][1:]
    }


def test_header_anywhere_in_text_overrides_inherited_license(scanned):
    assert [(row[2], row[4]) for row in scanned[: len(HEADERS)]] == [
        (name, "header") for name in HEADERS.values()
    ]


def test_preserves_duplicate_rows(scanned):
    assert len(scanned) == len(FILES) + len(HEADERS) + 2


def test_root_license_file_applies_to_large_directory(spark, as_at_scale):
    files_df = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id = 0, 'LICENSE', 'hot/' || id) AS path"
    )
    result = scan_licenses(
        files_df.selectExpr("*", "if(doc_id = 0, 'Share it.', '') AS text"),
        {"Ours": ["share it"]},
    )
    counts_df = result.groupBy("license", "origin").count()
    assert rows_of(counts_df) == [
        ("Ours", "inherited", 1999),
        ("Ours", "license_file", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(scan_licenses(spark.createDataFrame([], SCHEMA))) == []


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    templates = {
        "A": ["red red green", "red blue"],
        "B": ["green yellow"],
        "C": ["green black black white"],
    }
    passages = ["red green green", "yellow pink pink", "black white green red", "blue"]

    def compute_tfidf(text: str) -> dict[str, float]:
        doc_freq = Counter(
            term
            for texts in templates.values()
            for term in set(" ".join(texts).split())
        )
        term_freq = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * compute_tfidf(right).get(term, 0)
            for term, weight in compute_tfidf(left).items()
        )

    best_matches = [
        max(
            (cosine_similarity(text, template), name)
            for name in templates
            for template in templates[name]
        )
        for text in passages
    ]
    passages_df = spark.createDataFrame(
        list(enumerate([*passages, "pink", ""])), "passage int, text string"
    )
    actual = rows_of(
        match_templates(passages_df, templates).select(
            "passage", "license", "similarity"
        )
    )
    assert actual == [
        (i, name, pytest.approx(similarity))
        for i, (similarity, name) in enumerate(best_matches)
    ]


def test_normalizes_paths_before_inheriting_license(spark):
    rows = [
        (0, "a/LICENSE", "MIT License"),
        (1, "a/../b/c.py", ""),
        (2, "../b/../a/./c.py", ""),
    ]
    result = scan_licenses(
        spark.createDataFrame(rows, "doc_id long, path string, text string")
    )
    assert rows_of(result.select("doc_id", "license")) == [
        (0, "MIT"),
        (1, None),
        (2, "MIT"),
    ]


def test_detects_embedded_notices_and_ignores_incidental_mentions(spark):
    real_world_cases = {
        "# Copyright (c) Meta Platforms, Inc. and affiliates.\n# All rights reserved.\n#\n"
        "# This source code is licensed under the MIT license found in the\n"
        "# LICENSE file in the root directory of this source tree.": "MIT",
        "# This module is part of SQLAlchemy and is released under\n"
        "# the MIT License: https://www.opensource.org/licenses/mit-license.php": "MIT",
        ":license: MIT, see LICENSE for more details.": "MIT",
    }
    # These texts were written for this test.
    synthetic_cases = {
        "Kettle and its plugins may be copied under the Apache 2.0 license kept beside this script.": "Apache-2.0",
        "Kettle ships to all our users under the GNU Lesser General Public License v3 since May.": "LGPL-3.0",
        f"{'word ' * 5000}licensed under CC BY-NC-SA 4.0 {'word ' * 5000}": "CC-BY-NC-SA-4.0",
        "Notes from the MIT distributed systems course, taken during last spring.": None,
        "We reserved all the seats near the stage before our guests arrived.": None,
        "Last week she finally renewed her driving license. MIT had offered her a job across town.": None,
    }
    cases = real_world_cases | synthetic_cases
    rows = [(doc_id, f"a/{doc_id}.py", text) for doc_id, text in enumerate(cases)]
    result = scan_licenses(
        spark.createDataFrame([*rows, (None, "a/LICENSE", "ISC License")], SCHEMA)
    )
    actual = rows_of(
        result.filter("doc_id IS NOT NULL").select("doc_id", "license", "origin")
    )
    assert [row[1:] for row in actual] == [
        (name, "header") if name else ("ISC", "inherited") for name in cases.values()
    ]
