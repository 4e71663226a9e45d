import random

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType
from lintel.functions.sql import literal, quote, map_values
from lintel.functions.values import (
    MISSING_TOKENS,
    bounded_mean,
    parse_as,
    shuffle_sort_key,
)
from lintel.housing import standard_name
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import INF


def evaluate(table, expression, texts):
    df = table("no int, text string", enumerate(texts)).selectExpr("no", expression)
    return [value for _, value in sorted(df.collect(), key=lambda row: row.no)]


def test_literals_round_trip_through_sql(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "a\nb",
        '"',
        None,
        True,
        -(2**63),
        7,
        -1.5,
        5e-324,
        1e308,
        -INF,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "1st `floor`.area"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_map_values_returns_null_for_unmapped_values(table):
    assert evaluate(
        table, map_values("text", {"a": 1, "": 2}), ["a", "", "A", None]
    ) == [1, 2, None, None]


def test_double_parsing_accepts_only_decimal_or_scientific_notation(table):
    valid = {" 12 ": 12.0, "1e3": 1000.0, "5.": 5.0, "-.5": -0.5, "+2E-1": 0.2}
    invalid = [
        "NA",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1F",
        "1,250",
        "\t1",
        "1\n",
        "１",
        "1e999",
        ".",
        "1e",
    ]
    parsed = evaluate(table, parse_as("text", DoubleType()), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_integer_parsing_returns_null_for_overflow_or_invalid_format(table):
    texts = [" +7 ", "-2147483648", "2147483648", "7.0", "1e2", ""]
    expected = [7, -2147483648, None, None, None, None]
    assert evaluate(table, parse_as("text", IntegerType()), texts) == expected


def test_missing_tokens_require_exact_match(table):
    parsed = evaluate(
        table, parse_as("text", StringType()), [*MISSING_TOKENS, " NA", "na"]
    )
    assert parsed == [*[None] * 19, " NA", "na"]


def test_custom_numeric_missing_tokens_parse_as_null(table):
    assert evaluate(table, parse_as("text", DoubleType(), ["-999"]), ["-999", "9"]) == [
        None,
        9.0,
    ]


def split_line_reference(line):
    fields, text, pos = [], line + ",", 0
    while pos < len(text):
        if text[pos] != '"':
            end = text.index(",", pos)
            field, pos = text[pos:end], end + 1
        else:
            field, pos = "", pos + 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            if not text.startswith('",', pos):
                return None
            pos += 2
        fields.append(field)
    return fields


def test_shuffle_sort_key_is_portable(spark):
    assert (
        spark.range(7, 8).selectExpr(shuffle_sort_key("id", 2020)).first()[0]
        == 819715623
    )


def test_bounded_mean_of_identical_values_is_exact(table):
    assert (
        table("x double", [[0.1]] * 3).selectExpr(bounded_mean("x")).first()[0] == 0.1
    )


@pytest.mark.parametrize(
    "heading, name",
    [
        ("Id", "id"),
        ("MSSubClass", "ms_sub_class"),
        ("1stFlrSF", "first_flr_sf"),
        ("Exterior2nd", "exterior_2nd"),
        ("BsmtFinSF1", "bsmt_fin_sf1"),
        ("HeatingQC", "heating_qc"),
        ("exterior_1st", "exterior_1st"),
    ],
)
def test_camel_case_headers_map_to_recipe_column_names(heading, name):
    assert standard_name(heading) == name
