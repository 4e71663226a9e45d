import random
from csv import reader

import pytest
from pyspark.sql.types import StructType

from lintel import runtime
from lintel.operators.columns import SchemaError
from lintel.queries import loading
from lintel.sources import files
from lintel.sources.versions import VersionedFolder, write_tables
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id bigint, area double, zone string")


def parse_records_reference(lines):
    """Parse CSV lines in one pass, yielding (text, has_unclosed_quote_at_eof) for each record."""
    state, buffered_lines = "start", []
    quote_transitions = {
        "start": "quoted",
        "plain": "plain",
        "quoted": "closed",
        "closed": "quoted",
    }
    for line in lines:
        for char in line:
            if char == '"' or state in ("quoted", "broken"):
                state = quote_transitions.get(state, state) if char == '"' else state
            else:
                state = (
                    "start"
                    if char == ","
                    else "broken" if state == "closed" else "plain"
                )
        buffered_lines.append(line)
        if state != "quoted":
            yield "\n".join(buffered_lines), False
            state, buffered_lines = "start", []
    yield from ((line, True) for line in buffered_lines)


def test_csv_exports_match_sequential_parser(spark, data_dir):
    statement = (
        "SELECT list(line_text ORDER BY line_id) FROM export_train GROUP BY file_name"
    )
    expected = set()
    for (lines,) in collect_sorted_rows(run_sql(statement, data_dir)):
        raw_records = (
            text for text, unclosed in parse_records_reference(lines) if not unclosed
        )
        header, *records = reader(raw_records)
        homes = (
            dict(zip(header, fields))
            for fields in records
            if len(fields) == len(header)
        )
        expected |= {
            (int(home["Id"]), home["MiscFeature"])
            for home in homes
            if home["Id"].isdigit() and "\n" in home["MiscFeature"]
        }
    multiline_df = loading.read_csv_exports(spark, data_dir).where(
        "contains(MiscFeature, chr(10))"
    )
    actual = set(
        collect_sorted_rows(multiline_df.selectExpr("bigint(Id)", "MiscFeature"))
    )
    # A few records are rejected because of conflicting IDs.
    assert actual <= expected and len(actual) > 0.9 * len(expected)


def test_csv_read_with_inferred_schema_matches_explicit_schema(spark, small_dir):
    inferred_df = loading.read_csv(spark, small_dir)
    types_df = loading.infer_csv_schema(spark, small_dir).where("origin = 'train'")
    assert sorted(inferred_df.dtypes) == collect_sorted_rows(
        types_df, "column_name", "inferred_type"
    )
    explicit_df = loading.read_csv_files(spark, small_dir).where("origin = 'train'")
    columns = ["try_cast(id AS BIGINT)", "neighborhood"]
    assert (
        explicit_df.selectExpr(*columns)
        .exceptAll(inferred_df.selectExpr(*columns))
        .isEmpty()
    )


def test_rerun_replaces_output_unless_interrupted(spark, output):
    store = VersionedFolder(spark, output)
    with pytest.raises(FileNotFoundError):
        store.current()
    store.publish({"rows": spark.range(1)})
    store.publish({"rows": spark.range(2)})
    with pytest.raises(InterruptedError), store.new_version() as version_dir:
        write_tables(version_dir, {"rows": spark.range(3)})
        raise InterruptedError
    assert store.read("rows").count() == 2
    store.publish({"rows": spark.range(4)})
    assert store.read("rows").count() == 4
    assert store.read_all("rows").count() == 7


def test_list_names_handles_special_characters(spark, tmp_path):
    names = [" a, b ", "c=%2F", "é\n"]
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, f"{tmp_path}/no")
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, str(tmp_path)) == names


def test_materialized_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in runtime.materialized(spark.range(3), "test").inputFiles()
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_session_settings_are_restored_on_exit(spark):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    with runtime.session_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in conf_keys] == ["8", None]
