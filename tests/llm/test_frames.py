from pathlib import Path

import pytest

from lintel.llm.frames import stored, materialize_with_cleanup
from lintel.runtime import shared_folder


def list_table_prefixes(spark, prefix):
    table_paths = Path(shared_folder(spark), "lintel").glob(f"{prefix}*")
    return sorted(path.name.rpartition("-")[0] for path in table_paths)


def test_cleanup_removes_only_intermediate_tables(spark):
    input_df = stored(spark.range(5), "nested-input")

    def build_inner():
        return stored(input_df.where("id > 0"), "nested-step").where("id > 1")

    def build_outer():
        return materialize_with_cleanup(build_inner, "nested-inner").where("id > 2")

    result_df = materialize_with_cleanup(build_outer, "nested-outer")
    assert list_table_prefixes(spark, "nested-") == ["nested-input", "nested-outer"]
    assert (input_df.count(), result_df.count()) == (5, 2)


def test_intermediate_tables_are_retained_after_failure_and_later_cleanup(spark):
    def build_and_fail():
        stored(spark.range(5), "failed-step")
        raise KeyError

    with pytest.raises(KeyError):
        materialize_with_cleanup(build_and_fail, "failed-result")
    materialize_with_cleanup(lambda: spark.range(1), "failed-successor")
    assert list_table_prefixes(spark, "failed-") == ["failed-step", "failed-successor"]
