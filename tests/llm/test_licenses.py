import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from lintel.llm import licenses
from lintel.llm.license_texts import LICENSE_TEXTS
from lintel.llm.queries import license_scan
from tests.llm.corpus import DOCS_SCHEMA, generate_text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

CATALOGUE_SCHEMA = "license string, text string"
# The license text directory on Debian-based systems, and the SPDX identifier for each file.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_IDS = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_license_matching_ignores_only_cosmetic_changes(table):
    # The copyright holders in these cases are fictional.
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    isc = LICENSE_TEXTS["ISC"]
    reformatted = mit.replace("above copyright", "above\ncopyright").replace(
        "sublicense", "sub-licence"
    )
    commented = textwrap.indent(f"© 2001 Example Ltd\n{textwrap.fill(isc, 40)}", " * ")
    reworded = bsd.replace("copyright holder", "copyright owner").replace("1. ", "a) ")
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Nobody\n\n{reformatted.upper()}",
            "MIT",
            [],
        ),
        (
            f"/*\n{commented}\n */".replace("\n", "\r\n").replace(" and ", " & "),
            "ISC",
            [],
        ),
        (
            f"Copyright Example Inc.\nAll rights reserved.\n{reworded}",
            "BSD-3-Clause",
            [all_rights_reserved],
        ),
        (mit.replace("free of charge", "for a charge"), None, []),
        (f"{mit} Do no evil.", None, []),
        (
            f"{generate_text(1, 100_000)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n \nLicenced under CC BY 4.0",
            None,
            ["CC-BY-4.0", "MPL-2.0"],
        ),
        ("It is not released under the MIT License.", None, []),
        *(
            (text, None, [])
            for text in (None, "", "?!\n\n", "Copyright 2020 A. Nobody")
        ),
    ]
    rows = [(i or None, text) for i, (text, _, _) in enumerate(cases)]
    docs_df = table(DOCS_SCHEMA, rows + rows[:2]).selectExpr(
        "*", "1 AS license", "2 AS digest", "3 AS part"
    )
    scanned_df = licenses.scan_licenses(docs_df)
    expected = [
        (i or None, license_id, sorted(filter(None, [license_id, *extra_ids])))
        for i, (_, license_id, extra_ids) in enumerate(cases)
    ]
    assert_rows_equal(scanned_df.drop("digest"), expected)
    assert not re.search("Python|Arrow|RDD", get_physical_plan(scanned_df))


def test_matches_custom_catalogue_above_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_DIGESTS", 0)
    catalogue_df = table(
        CATALOGUE_SCHEMA,
        [("b", "Do as you like."), ("a", "do as you LIKE"), ("c", None), (None, "x")],
    )
    scanned_df = licenses.scan_licenses(
        table(DOCS_SCHEMA, [(1, "Do as\nyou like!"), (2, None), (3, "x")]), catalogue_df
    )
    digests = [sha256(text).hexdigest() for text in (b"doasyoulike", b"", b"x")]
    assert_rows_equal(
        scanned_df,
        [
            (1, digests[0], "a", ["a"]),
            (2, digests[1], None, []),
            (3, digests[2], None, []),
        ],
    )
    assert (
        licenses.scan_licenses(
            table(DOCS_SCHEMA, []), table(CATALOGUE_SCHEMA, [])
        ).collect()
        == []
    )


def test_license_scan_finds_all_notice_lines(spark, data_dir):
    docs = collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", data_dir))
    notice_pattern = re.compile(
        r"^((This work is l|L)icensed under|Released under|All rights) .{,50}\.$", re.M
    )
    actual = collect_sorted_rows(license_scan(spark, data_dir), "doc_id", "licenses")
    assert [(doc_id, bool(license_ids)) for doc_id, license_ids in actual] == [
        (doc_id, bool(notice_pattern.search(text))) for doc_id, text in docs
    ]


def rewrap_text(text, width):
    """Rewrap paragraphs to ``width``, leaving copyright notices, boxes and lists unchanged."""
    return "\n\n".join(
        (
            paragraph
            if re.search(r"Copyright \W|\s\d\)|^\*", paragraph)
            else textwrap.fill(
                " ".join(paragraph.split()), width, break_long_words=False
            )
        )
        for paragraph in re.split(r"\n\s*\n", text)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="The published texts are not installed"
)
def test_long_licenses_match_when_reformatted_but_not_when_altered(table):
    cases = []
    for file_name, license_id in SYSTEM_LICENSE_IDS.items():
        text = (SYSTEM_LICENSES_DIR / file_name).read_text()
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        rewrapped_texts = [
            rewrap_text(text, width) for width in (50, 65, 72, 90, 120, 10**6)
        ]
        cases += [
            (variant, license_id)
            for variant in (text, terms, text.upper(), *rewrapped_texts)
        ]
        cases += [
            (text.replace("\n", "\r\n"), license_id),
            (text.replace(" not ", " ", 1), None),
        ]
    scanned_df = licenses.scan_licenses(
        table(DOCS_SCHEMA, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == list(
        enumerate(expected_id for _, expected_id in cases)
    )


def test_license_directory_extends_the_catalogue(spark, table, tmp_path):
    # This license and its copyright holder are fictional.
    (tmp_path / "Tea-1.0.txt").write_text(
        "Tea License\n\nYou may (a) copy it and (b) make tea."
    )
    variant = "Tea Licence\nCopyright A. Nobody\nYou may\n(1) copy it and\n(2) make tea"
    catalogue_df = licenses.load_license_catalogue(spark, str(tmp_path))
    scanned_df = licenses.scan_licenses(
        table(DOCS_SCHEMA, enumerate([variant, LICENSE_TEXTS["MIT"]])), catalogue_df
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == [
        (0, "Tea-1.0"),
        (1, "MIT"),
    ]
