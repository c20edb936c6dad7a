import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from scenevault.llm.license_templates import (
    LICENSE_HEADERS,
    ALL_RIGHTS_RESERVED,
    read_templates,
)
from scenevault.llm.licenses import UNRECOGNISED, match_passages, scan_licenses
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import to_sorted_tuples, generate_text, with_conflicting_columns

# The copyright holder and the file trees below are fictional test data.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Widgets Ltd. All rights reserved."
CODE = "def main():\n    return 42\n"


def make_licensed_source(license_id):
    header = f"{COPYRIGHT_NOTICE}\n\n{textwrap.fill(LICENSE_HEADERS[license_id])}\n"
    return textwrap.indent(header, "# ", lambda line: True) + CODE * 200


def run_license_scan(spark, rows, **options):
    files_df = create_local_dataframe(
        spark, rows, "doc_id long, repo string, path string, text string"
    )
    return scan_licenses(with_conflicting_columns(files_df), **options)


def test_scores_match_tf_idf_cosine_similarity(spark):
    templates = {f"T{index}": generate_text(index, 30) for index in range(6)}
    passages = [
        f"{text[:100]} {generate_text(99, 10)}" for text in templates.values()
    ] + ["zzz", ""]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text):
        weights = {}
        for term, count in count_terms(text).items():
            doc_frequency = sum(
                term in count_terms(template) for template in templates.values()
            )
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(7 / (1 + doc_frequency))
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(weight * right.get(term, 0) for term, weight in left.items())

    matches = match_passages(
        create_local_dataframe(spark, enumerate(passages), "passage long, text string"),
        create_local_dataframe(spark, templates.items(), "license string, text string"),
    ).collect()
    assert len(matches) == len(templates)
    for row in matches:
        vector = compute_tf_idf(passages[row.passage])
        best_match = max(
            (cosine_similarity(vector, compute_tf_idf(text)), name)
            for name, text in templates.items()
        )
        assert (row.similarity, row.license) == (
            pytest.approx(best_match[0]),
            best_match[1],
        )


def test_detects_notices_and_headers_anywhere_in_text(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT Licence.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        COPYRIGHT_NOTICE: ALL_RIGHTS_RESERVED,
        "She lost her driving license under the sofa.": None,
    }
    cases = [
        (f"{generate_text(1, 5_000)}\n{line}", expected)
        for line, expected in notices.items()
    ]
    cases += [
        (make_licensed_source(license_id), license_id) for license_id in LICENSE_HEADERS
    ]
    rows = [
        (doc_id, "r", f"{doc_id}.py", text) for doc_id, (text, _) in enumerate(cases)
    ]
    result_df = run_license_scan(spark, rows)
    assert [row.license for row in sorted(result_df.collect())] == [
        name for _, name in cases
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_files_inherit_from_the_nearest_licensed_directory(spark):
    mit = f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{LICENSE_HEADERS['MIT']}"
    gpl = LICENSE_HEADERS["GPL-2.0"]
    file_tree = {
        ("a", "LICENSE"): (mit, "MIT", "license_file", "LICENSE"),
        ("a", "COPYRIGHT"): (
            COPYRIGHT_NOTICE,
            ALL_RIGHTS_RESERVED,
            "license_file",
            "COPYRIGHT",
        ),
        ("a", "license.py"): (CODE, "MIT", "inherited", "LICENSE"),
        ("a", "libs/deep/er/x.py"): (None, "MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING.txt"): (gpl, "GPL-2.0", "license_file", "lib/COPYING.txt"),
        ("a", "./lib//deep/x.py"): ("", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "lib/own.py"): (
            make_licensed_source("ISC"),
            "ISC",
            "header",
            "lib/own.py",
        ),
        ("a", "lib/odd/LICENSE"): (
            None,
            UNRECOGNISED,
            "license_file",
            "lib/odd/LICENSE",
        ),
        ("a", "lib/odd/x.py"): (CODE, UNRECOGNISED, "inherited", "lib/odd/LICENSE"),
        ("a", ""): (CODE, "MIT", "inherited", "LICENSE"),
        ("a", None): (CODE, None, "none", None),
        ("b", "lib/x.py"): (CODE, None, "none", None),
        (None, "LICENSE"): (mit, "MIT", "license_file", "LICENSE"),
        (None, "x.py"): (CODE, None, "none", None),
    }
    duplicated_files = list(file_tree.items()) * 2
    result_df = run_license_scan(
        spark, [(None, *file_key, text) for file_key, (text, *_) in duplicated_files]
    )
    assert to_sorted_tuples(
        result_df.drop("doc_id", "similarity").collect()
    ) == to_sorted_tuples(
        (*file_key, *expected) for file_key, (_, *expected) in duplicated_files
    )


def test_loads_templates_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(generate_text(1, 200))
    (tmp_path / "Other.txt").write_text(generate_text(2, 200))
    rows = [(1, "r", "LICENSE", generate_text(1, 190))]
    result_df = run_license_scan(
        spark, rows, templates=read_templates(spark, str(tmp_path))
    )
    assert result_df.first().license == "Own-1.0"


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).count() == 0
