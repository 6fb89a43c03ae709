"""Test cosine similarity against a pure-Python reference, and license inheritance on a synthetic directory tree."""

import math
import random
import textwrap
from collections import Counter
from pathlib import Path

import pyspark
import pytest

from tests.llm import support
from tripledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tripledger.llm.licenses import UNKNOWN_LICENSE, scan_licenses

FILES_SCHEMA = "repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "SPDX-License-Identifier: Apache-2.0"


def scan_texts(spark, texts, **options):
    files_df = spark.createDataFrame(
        [("r", str(index), text) for index, text in enumerate(texts)], FILES_SCHEMA
    )
    return sorted(
        scan_licenses(files_df, **options).collect(), key=lambda row: int(row.path)
    )


def read_installed_license(name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip(f"This system has no {path}.")
    return path.read_text(encoding="utf-8")


def test_detects_every_template(spark):
    rows = scan_texts(spark, [template.text for template in TEMPLATES])
    assert [(row.license, row.cosine) for row in rows] == [
        (template.license, 1.0) for template in TEMPLATES
    ]


def test_cosine_similarity_matches_reference(spark):
    rng = random.Random(2)
    templates = [
        Template(f"L{index}", " ".join(rng.choices("abcdefgh", k=6)))
        for index in range(5)
    ]
    texts = [
        " ".join(rng.choices("abcdefghXY", k=rng.randint(1, 9))) for _ in range(80)
    ]

    def compute_tfidf(text):
        weights = {
            term: count
            * (
                1
                + math.log(
                    6
                    / (1 + sum(term in template.text.split() for template in templates))
                )
            )
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(weight * right.get(term, 0) for term, weight in left.items())

    for text, row in zip(
        texts,
        scan_texts(spark, texts, templates=templates, min_cosine=0.6),
        strict=True,
    ):
        similarities = {
            name: cosine_similarity(compute_tfidf(text), compute_tfidf(template_text))
            for name, template_text in templates
        }
        best_match = max(similarities, key=similarities.get)
        expected = (
            (best_match, pytest.approx(similarities[best_match]))
            if similarities[best_match] >= 0.6
            else (None, None)
        )
        assert (row.license, row.cosine) == expected


def test_detects_headers_in_comments_and_at_end_of_long_texts(spark):
    bsd_text = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    comment = "# All rights reserved.\n#\n# " + bsd_text.replace("\n", "\n# ").replace(
        ". ", ".\n#\n# "
    )
    body = support.generate_text(1, 100_000)
    texts = [
        f"{comment}\n\n{body}",
        f"{body}\n// {MIT}",
        "All rights reserved.",
        "We discussed the license at MIT.",
    ]
    rows = scan_texts(spark, [*texts, "", None])
    assert [row.license for row in rows] == [
        "BSD-3-Clause",
        "MIT",
        ALL_RIGHTS_RESERVED,
        None,
        None,
        None,
    ]


def test_detects_rewrapped_long_licenses_without_title_or_appendix(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
    }
    license_by_file |= {
        "LGPL-2.1": "LGPL-2.1",
        "LGPL-3": "LGPL-3.0",
        "MPL-2.0": "MPL-2.0",
        "CC0-1.0": "CC0-1.0",
    }
    license_by_file |= {"GPL-1": "GPL-1.0", "MPL-1.1": "MPL-1.1"}
    license_texts = [
        read_installed_license(name).split("END OF TERMS")[0].split("Exhibit A - ")[0]
        for name in license_by_file
    ]
    # The copyright line is synthetic test data.
    modified_texts = [
        "Copyright 2031 Example Ltd.\n\n" + textwrap.fill(" ".join(text.split()[30:]))
        for text in license_texts
    ]
    assert [
        row.license for row in scan_texts(spark, license_texts + modified_texts)
    ] == [*license_by_file.values()] * 2


def test_detects_apache_software_foundation_header(spark):
    (row,) = scan_texts(spark, [Path(pyspark.__file__).read_text(encoding="utf-8")])
    assert row.license == "Apache-2.0"


def test_unknown_long_licenses_are_not_misclassified(spark):
    texts = [
        read_installed_license(name) for name in ("Artistic", "GFDL-1.2", "GFDL-1.3")
    ]
    assert [
        row.license
        for row in scan_texts(spark, [" ".join(text.split()) for text in texts])
    ] == [None] * 3


def test_files_inherit_from_nearest_license_file(spark):
    expected_by_file = {
        ("r", "LICENSE", MIT): ("MIT", "own", "LICENSE"),
        ("r", "a.py", None): ("MIT", "inherited", "LICENSE"),
        ("r", "./lib//deep/er/b.py", ""): (
            "Apache-2.0",
            "inherited",
            "lib/COPYING.txt",
        ),
        ("r", "lib/COPYING.txt", APACHE): ("Apache-2.0", "own", "lib/COPYING.txt"),
        ("r", "lib/LICENSE-MIT", MIT): ("MIT", "own", "lib/LICENSE-MIT"),
        ("r", "lib/own.py", f"# {MIT}\nx = 1"): ("MIT", "own", "lib/own.py"),
        ("r", "library/license.py", "x = 1"): ("MIT", "inherited", "LICENSE"),
        ("r", "vendor/licence.md", "Ask us first."): (
            UNKNOWN_LICENSE,
            "own",
            "vendor/licence.md",
        ),
        ("r", "vendor/d.py", "x"): (UNKNOWN_LICENSE, "inherited", "vendor/licence.md"),
        ("r", None, "x"): (None, None, None),
        ("other", "lib/a.py", "x"): (None, None, None),
        (None, "LICENSE", MIT): ("MIT", "own", "LICENSE"),
        (None, "a.py", "x"): (None, None, None),
    }
    result_df = scan_licenses(
        support.with_colliding_columns(
            spark.createDataFrame([*expected_by_file] * 2, FILES_SCHEMA)
        )
    )
    assert Counter(
        map(
            tuple,
            result_df.select(
                "repo", "path", "license", "basis", "license_path"
            ).collect(),
        )
    ) == {(*file[:2], *expected): 2 for file, expected in expected_by_file.items()}
    support.assert_columns_preserved(result_df, [])


def test_empty_input(spark):
    assert scan_texts(spark, []) == []
