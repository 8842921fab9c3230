from pathlib import Path

import pytest

from dossier.llm import licenses

SYSTEM_TEXTS = Path("/usr/share/common-licenses")


def scanned(spark, files):
    frame = spark.createDataFrame([(*file, "x") for file in files], "path string, text string, license string")
    return {row.path: (row.license, row.stated_in) for row in licenses.scan(frame, licenses.common_templates(spark)).collect()}


def test_statements_and_folders(spark):
    found = scanned(spark, [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/one.txt", "nothing here"),
        ("a/b/two.txt", None),
        ("a/b/three.txt", "prose\n# Licensed under the Apache License, Version 2.0.\nprose"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/d/four.txt", ""),
        ("ab/five.txt", "you need a licence to drive in this town, said the old man"),
        ("six.txt", "Licensed under CC BY-NC 4.0."),
        ("seven.txt", "All rights reserved."),
        ("seven.txt", "All rights reserved."),
        (None, "All rights reserved."),
    ])
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/one.txt": ("MIT", "a/LICENSE"),
        "a/b/two.txt": ("MIT", "a/LICENSE"),
        "a/b/three.txt": ("Apache-2.0", "a/b/three.txt"),
        "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "a/b/c/d/four.txt": ("GPL-3.0", "a/b/c/COPYING"),
        "ab/five.txt": (None, None),
        "six.txt": ("CC-BY-NC-4.0", "six.txt"),
        "seven.txt": ("proprietary", "seven.txt"),
    }


def test_empty_table(spark):
    assert scanned(spark, []) == {}


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="the system has no licence texts")
def test_whole_licence_files(spark):
    expected = {
        "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
        "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "Apache-2.0": "Apache-2.0",
    }
    files = [(f"{name}/LICENSE", (SYSTEM_TEXTS / name).read_text()) for name in expected]
    found = scanned(spark, files + [(f"{name}/src/code.py", "x = 1") for name in expected])
    assert {path: license for path, (license, _) in found.items()} == {
        f"{name}/{file}": license for name, license in expected.items() for file in ("LICENSE", "src/code.py")
    }


# The usual header of programs under version 2, wrapped as in source files; the author is made up.
GPL_HEADER = """\
# Copyright (C) 2009 Ann Example
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""


def test_headers_and_tags(spark):
    found = scanned(spark, [
        ("LICENSE", "Released under the MIT License."),
        ("a.py", GPL_HEADER + "import os\n"),
        ("b.c", "/*\n" + GPL_HEADER.replace("#", " *") + " */\nint x;\n"),
        ("c.c", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"),
        ("d.html", "<!-- SPDX-License-Identifier: Apache-2.0 -->"),
        ("e.py", "# SPDX-License-Identifier: MIT\r\nx = 1"),
        ("f.c", "/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause) */"),
    ])
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a.py": ("GPL-2.0", "a.py"),
        "b.c": ("GPL-2.0", "b.c"),
        "c.c": ("GPL-2.0", "c.c"),
        "d.html": ("Apache-2.0", "d.html"),
        "e.py": ("MIT", "e.py"),
        "f.c": ("GPL-2.0 OR BSD-2-Clause", "f.c"),
    }
