"""Licence detection tests using standard licence text with fictional files and owners."""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from itertools import pairwise
from math import hypot, log

import pytest

from cardwarden.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from cardwarden.llm.licenses import LICENSE_FILE_PATTERN, UNRECOGNISED, scan_licenses
from tests.llm.support import LONG_TEXT, create_documents_df
from tests.support import to_multiset


def with_license_header(text: str) -> str:
    paragraphs = re.split(r"(?=\d\. |This software is provided)", text)
    wrapped = "\n#\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), "# ") for paragraph in paragraphs
    )
    return f"# Copyright (c) 2020 Somebody. All rights reserved.\n#\n{wrapped}\n\nimport os\n"


PARAPHRASED_MIT_NOTICE = (
    "This small tool is released under the terms of the MIT licence."
)
GPL_2, GPL_3, LGPL = (TEMPLATES[name][2] for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0"))

# Each entry is (path, text, expected licence, path of the file it is inherited from).
REPO_FILES = [
    (
        "a/LICENSE",
        f"Copyright Somebody\n\n{textwrap.fill(TEMPLATES['MIT'][2])}",
        "MIT",
        None,
    ),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/x/y/z/deep.py", None, "MIT", "a/LICENSE"),
    ("/a//./x/untidy.py", "", "MIT", "a/LICENSE"),
    (
        "a/vendor/COPYING.txt",
        "Apache License\nVersion 2.0, January 2004",
        "Apache-2.0",
        None,
    ),
    ("a/vendor/lib/util.py", "x = 1", "Apache-2.0", "a/vendor/COPYING.txt"),
    ("a/vendor/lib/util.py", "x = 1", "Apache-2.0", "a/vendor/COPYING.txt"),
    ("a/vendor/two.py", with_license_header(GPL_2), "GPL-2.0", None),
    ("a/vendor/three.py", with_license_header(GPL_3), "GPL-3.0", None),
    ("a/vendor/lesser.py", with_license_header(LGPL), "LGPL-3.0", None),
    (
        "a/bsd2.py",
        with_license_header(TEMPLATES["BSD-2-Clause"][1]),
        "BSD-2-Clause",
        None,
    ),
    (
        "a/bsd3.py",
        with_license_header(TEMPLATES["BSD-3-Clause"][1]),
        "BSD-3-Clause",
        None,
    ),
    ("a/tag.c", "// SPDX-License-Identifier: MPL-2.0\r\nint x;", "MPL-2.0", None),
    ("a/closed/LICENSE.md", "Ask our lawyers first.", UNRECOGNISED, None),
    ("a/closed/secret.py", "y = 2", UNRECOGNISED, "a/closed/LICENSE.md"),
    ("a/src/license.py", "def check_license(key): return key", "MIT", "a/LICENSE"),
    (
        "ab/neighbour.txt",
        "My driving licence ran out, so I took the bus to work.",
        None,
        None,
    ),
    ("b/LICENSE-MIT", "MIT License", "MIT", None),
    ("b/LICENSE-ISC", "Released under the ISC License", "ISC", None),
    ("b/dual.rs", "fn main() {}", "ISC", "b/LICENSE-ISC"),
    (
        "c/long.txt",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.\nmore",
        "CC-BY-NC-4.0",
        None,
    ),
    ("c/closed.txt", "A poem.\nAll rights reserved.", ALL_RIGHTS_RESERVED, None),
    ("c/reworded.txt", PARAPHRASED_MIT_NOTICE, "MIT", None),
    (None, "Released under the MIT License.", "MIT", None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(len(path) if path else None, text, path) for path, text, *_ in REPO_FILES]
    return scan_licenses(create_documents_df(spark, rows, "path string"))


def test_resolves_license_from_inline_notice_or_nearest_license_file(scanned):
    result = scanned.select("path", "license", "inherited_from")
    assert to_multiset(result) == to_multiset(
        (path, *expected) for path, _, *expected in REPO_FILES
    )


def test_detects_notices_embedded_in_other_text(spark):
    prefix = "Our neighbours built a tiny widget parser"
    suffix = "since nobody wanted to sell it"
    expected_licenses = {
        "Lodash utility belt. Released under the MIT License.": "MIT",
        "Copyright (c) 2020 Acme Widgets Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Copyright 2018-2020 Acme Widgets and Gadgets all rights reserved": ALL_RIGHTS_RESERVED,
        "/*! widget.js v1.2 | (c) Acme Widgets | ISC License | acme.example */": "ISC",
        "Copyright 2020 Acme Widgets, Inc., MIT Licence": "MIT",
        f"{prefix}. {PARAPHRASED_MIT_NOTICE} Enjoy it!": "MIT",
        f"{prefix}. Licensed under the GNU General Public License v. 2. Enjoy it!": "GPL-2.0",
        f"{prefix} and put it under the terms of the MIT licence {suffix}": "MIT",
        f"# {prefix}, licensed under the Apache\n# License, Version 2.0 {suffix}": "Apache-2.0",
        f"{LONG_TEXT} licensed under CC BY-NC-SA 4.0 {suffix}": "CC-BY-NC-SA-4.0",
        f"{prefix} and argued about the MIT License {suffix}": None,
        f"{prefix}. This software is released under the terms of the Acme License.": None,
        "Copyright (c) 2020 Acme Widgets Inc. Ask for permission. Bring your licence.": None,
        f"{with_license_header(GPL_3)}{prefix}, released under the MIT License {suffix}": "GPL-3.0",
    }
    for name, texts in TEMPLATES.items():
        expected_licenses |= {
            f"{prefix} {text.rstrip('.')} {suffix}": name for text in texts
        }
    rows = [(doc_id, text, None) for doc_id, text in enumerate(expected_licenses)]
    result = (
        scan_licenses(create_documents_df(spark, rows, "path string"))
        .orderBy("doc_id")
        .collect()
    )
    mismatches = [
        (text[-120:], row.license)
        for (text, name), row in zip(expected_licenses.items(), result, strict=True)
        if row.license != name
    ]
    assert not mismatches, f"{len(mismatches)} of {len(rows)} verdicts are wrong"


def test_inline_notice_overrides_parent_license_file(spark):
    rows = [
        (1, "Released under the ISC License", "LICENSE"),
        (2, "Lodash utility belt. Released under the MIT License.", "vendor/belt.js"),
    ]
    result = (
        scan_licenses(create_documents_df(spark, rows, "path string"))
        .filter("doc_id = 2")
        .first()
    )
    assert (result.license, result.cosine, result.inherited_from) == ("MIT", 1.0, None)


def test_cosine_similarity_matches_reference_tf_idf(scanned):
    def count_terms(text: str) -> Counter:
        words = re.findall(
            r"\d+(?:\.\d+)?|[a-z]+", text.lower().replace("licence", "license")
        )
        return Counter([*words, *pairwise(words)])

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + log(count))
            * (1 + log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    doc_freq = Counter(
        term
        for texts in TEMPLATES.values()
        for term in set().union(*map(count_terms, texts))
    )
    max_similarity = max(
        sum(
            weight * vectorize(template).get(term, 0)
            for term, weight in vectorize(PARAPHRASED_MIT_NOTICE).items()
        )
        for template in TEMPLATES["MIT"]
    )
    assert scanned.filter("path = 'c/reworded.txt'").first().cosine == pytest.approx(
        max_similarity, abs=1e-6
    )


def test_inherits_root_license_with_custom_templates(spark):
    rows = [
        (1, "House rules apply to all who enter", "LICENCE"),
        (2, "text", "x/y.txt"),
    ]
    templates = {
        "House": ["House rules apply to all"],
        "Street": ["Street rules are different"],
    }
    result = scan_licenses(
        create_documents_df(spark, rows, "path string"),
        templates,
        legal_words=["rules"],
    )
    assert to_multiset(result.select("license", "inherited_from")) == to_multiset(
        [("House", None), ("House", "LICENCE")]
    )


def test_every_template_contains_a_license_keyword():
    texts = [text.lower() for texts in TEMPLATES.values() for text in texts]
    assert all(any(keyword in text for keyword in LICENSE_KEYWORDS) for text in texts)


@pytest.mark.parametrize(
    "name", ["UNLICENSE", "x/MIT-LICENSE.txt", "COPYING.LESSER", "LICENSE-2.0.txt"]
)
def test_pattern_matches_common_license_filenames(name):
    assert re.search(LICENSE_FILE_PATTERN, name)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [], "path string")).isEmpty()
