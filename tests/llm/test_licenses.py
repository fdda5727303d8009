"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pytest

from marginloom.llm.license_templates import PROPRIETARY, TEMPLATES
from marginloom.llm.licenses import UNRECOGNIZED, scan_licenses
from marginloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_one

OWNER = "Copyright (c) 2021 Quilla Varnothy. All rights reserved.\n"
MIT_FILE = f"MIT License\n\n{OWNER}\n{TEMPLATES['MIT'][-1]}"

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Licensed under GPLv3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
    f"{generate_text(0, 30_000)}\nReleased under the MIT License.": "MIT",
    f"{generate_text(1)}. Licensed under the Apache License, Version 2.0. The {generate_text(2)}": "Apache-2.0",
    OWNER + TEMPLATES["Apache-2.0"][-1].replace("\n", "\n# "): "Apache-2.0",
    OWNER + TEMPLATES["BSD-2-Clause"][-1]: "BSD-2-Clause",
    OWNER: PROPRIETARY,
    "She lost her driving license and was not permitted to distribute the mail.": None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


def files(spark, *rows: tuple[str | None, str | None]):
    return create_local_dataframe(spark, rows, "path string, text string")


def test_detects_notices_at_any_position(spark):
    rows = [(f"src/{index}.py", text) for index, text in enumerate(NOTICES)]
    scanned_df = scan_licenses(add_conflicting_columns(files(spark, *rows)))
    rows_by_path = collect_by_key(scanned_df, "path")
    assert [rows_by_path[path]["license"] for path, _ in rows] == list(NOTICES.values())
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def detect_own_licenses(spark, texts: Iterable[str]) -> list[str | None]:
    rows = [(f"{index:03}.txt", text) for index, text in enumerate(texts)]
    return [
        row.own_license for row in sorted(scan_licenses(files(spark, *rows)).collect())
    ]


def test_detects_notices_among_unrelated_legal_keywords(spark):
    filler = "".join(
        f"The distribution of {generate_text(n, 15)}\n{generate_text(-n, 30)}\n"
        for n in range(60)
    )
    expected = {
        filler: None,
        f"{filler}Released under the MIT Licence.": "MIT",
        f"# Licensed under the Apache License, Version 2.0\n{filler}": "Apache-2.0",
        f"{filler}\n{TEMPLATES['LGPL-3.0'][-1]}\n\n{filler}": "LGPL-3.0",
        f"{OWNER}{TEMPLATES['BSD-3-Clause'][-1]}\n\n{filler}": "BSD-3-Clause",
    }
    assert detect_own_licenses(spark, expected) == list(expected.values())


def test_notice_matches_only_the_named_license(spark):
    expected = {
        "Released under the Elastic License.": UNRECOGNIZED,
        f"{OWNER}Licensed under the Eclipse Public License, version 2.0.": UNRECOGNIZED,
        "Licensed under the GNU Library General Public License, version 2.": UNRECOGNIZED,
        "Licensed under CC BY-NC 2.5.": UNRECOGNIZED,
        "SPDX-License-Identifier: EPL-2.0": UNRECOGNIZED,
        "SPDX-License-Identifier: Zlib": UNRECOGNIZED,
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Distributed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "Ein Bild mit Copyright.": None,
        "All rights matter.": None,
    }
    assert detect_own_licenses(spark, expected) == list(expected.values())


def test_every_template_is_recognized_as_a_license_file(spark):
    rows = [
        (f"{name}/LICENSE", template)
        for name in TEMPLATES
        for template in TEMPLATES[name]
    ]
    for row in scan_licenses(files(spark, *rows)).collect():
        assert (f"{row.license}/LICENSE", row.similarity) == (row.path, 1)


def test_similarity_matches_manually_computed_cosine(spark):
    templates = {"A": ["open license"], "B": ["shut license"]}
    scanned_df = scan_licenses(
        files(spark, ("a.py", "Open open license")), templates, 0.1
    )
    rare_idf = 1 + math.log(2 / 1)
    repeated_tf = 1 + math.log(2)
    # The terms are: open, license, "open license", and the out-of-vocabulary "open open".
    header = (repeated_tf * rare_idf, 1, rare_idf, 1)
    template = (rare_idf, 1, rare_idf, 0)
    cosine = (
        math.sumprod(header, template) / math.hypot(*header) / math.hypot(*template)
    )
    assert (
        collect_one(scanned_df)["license"],
        collect_one(scanned_df)["similarity"],
    ) == ("A", pytest.approx(cosine))


def test_files_inherit_from_the_nearest_licensed_directory(spark):
    cases = {
        ("app/LICENSE.md", MIT_FILE): ("MIT", None),
        ("app/main.py", "pass"): ("MIT", "/app/"),
        ("/app/a/b/c/deep.py", None): ("MIT", "/app/"),
        ("app/license.py", "pass"): ("MIT", "/app/"),
        ("app/license-checker.js", "pass"): ("MIT", "/app/"),
        ("app/own.py", "# Licensed under the Apache License, Version 2.0"): (
            "Apache-2.0",
            None,
        ),
        ("app/other.py", "# Released under the Elastic License."): (UNRECOGNIZED, None),
        ("app/vendor/COPYING", TEMPLATES["GPL-3.0"][0]): ("GPL-3.0", None),
        ("app/vendor/LICENSE-MIT", MIT_FILE): ("MIT", None),
        ("app/vendor/x/lib.c", ""): ("GPL-3.0 AND MIT", "/app/vendor/"),
        ("app/odd/LICENSE", "Ask us first."): (UNRECOGNIZED, None),
        ("app/odd/tool.py", "pass"): (UNRECOGNIZED, "/app/odd/"),
        ("application/main.py", "pass"): (None, None),
        ("loose.py", "pass"): (None, None),
        (None, "pass"): (None, None),
    }
    scanned_df = scan_licenses(files(spark, *cases, *cases))
    actual = scanned_df.groupBy("path", "license", "inherited_from").count().collect()
    assert set(actual) == {
        (path, *expected, 2) for (path, _), expected in cases.items()
    }


def test_root_license_applies_to_all_files(spark):
    scanned_df = scan_licenses(
        files(spark, ("LICENSE", MIT_FILE), ("a/b.py", ""), ("c.py", ""))
    )
    assert {row.license for row in scanned_df.collect()} == {"MIT"}
    assert scan_licenses(files(spark)).collect() == []
