import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from lintel.llm import warc, warc_files
from lintel.llm.queries import warc_round_trip
from lintel.llm.queries_sql import ARCHIVED_PAGES_SQL
from tests.llm.corpus import generate_text
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, block):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        "Note: a",
        " b",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def build_page_inventory(pages, base_dir, **options):
    spark = pages.sparkSession
    warc.write_archives(pages, f"{base_dir}/in", **options)
    warc.normalise_archives(spark, f"{base_dir}/in", f"file://{base_dir}/out")
    return warc.page_inventory(warc.read_archives(spark, f"file://{base_dir}/out"))


def build_expected_inventory_row(key, html, refers_to):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        key,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_edge_case_pages_round_trip(table, tmp_path):
    # The synthetic URL and payload mimic WARC headers and record delimiters.
    url = "http://a.example/\r\nContent-Length: 1"
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\né😀\0\n\n"
    long_text = generate_text(1, 300_000)
    cases = [
        (1, url, warc_like_html, 9),
        (9, None, warc_like_html, None),
        (4, "ü", warc_like_html, 9),
        (4, "ü", warc_like_html, 9),
        (None, url, warc_like_html, None),
        (2, url, None, 3),
        (3, url, "", None),
        (3, url, "", None),
        (5, url, long_text, None),
    ]
    pages = table(PAGES_SCHEMA, [case[:3] for case in cases]).selectExpr(
        "*", "1 AS payload", "2 AS page"
    )
    expected = [
        build_expected_inventory_row(key, html, refers_to)
        for key, _, html, refers_to in cases
    ]
    assert_rows_equal(build_page_inventory(pages, tmp_path), expected)
    for path in (tmp_path / "in").glob("*.gz"):
        decompressor = zlib.decompressobj(31)
        decompressor.decompress(path.read_bytes())
        assert decompressor.eof and not decompressor.unused_data


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(table, tmp_path):
    pages = table(
        PAGES_SCHEMA, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    inventory_df = build_page_inventory(pages, tmp_path, min_revisit_bytes=3)
    assert collect_sorted_rows(inventory_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_empty_input(table, tmp_path):
    assert build_page_inventory(table(PAGES_SCHEMA, []), tmp_path).collect() == []


def test_normalise_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    records = [
        record("warcinfo", b""),
        record("resource", bytes(range(256)) * 9000),
        record("x", b"\r\n"),
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out%20put"
    # The last two files are deliberately corrupted for this test.
    files = {
        "one/same.warc.gz": gzip.compress(b"".join(records)),
        "two/same.warc.gz": gzip.compress(b""),
        "cut.warc.gz": gzip.compress(records[0] + records[1][:500]),
        "junk.warc.gz": b"no gzip",
    }
    for name, content in files.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)

    report = collect_sorted_rows(
        warc.normalise_archives(spark, str(source), str(target))
    )
    assert [(row[2], row[4] is None) for row in report] == [
        (1, False),
        (0, False),
        (3, True),
        (0, True),
    ]
    archive = (target / report[2][1]).read_bytes()
    index_entries = map(
        json.loads,
        Path(f"{target / report[2][1]}.index.jsonl").read_text().splitlines(),
    )
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in index_entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)

    retry_result = warc_files.rewrite_archive(
        report[2][0], str(target / report[2][1]), level=6
    )
    assert (
        retry_result == report[2][2:]
        and (target / report[2][1]).read_bytes() == archive
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))

    [resource_row] = warc.read_archives(
        spark, str(target), "record_type = 'resource'"
    ).collect()
    assert (
        resource_row.payload == bytes(range(256)) * 9000
        and resource_row.headers["note"] == "a b"
    )


def test_round_trip_query_matches_sql(spark, small_dir):
    assert_matches_sql(warc_round_trip(spark, small_dir), ARCHIVED_PAGES_SQL, small_dir)
