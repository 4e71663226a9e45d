"""DuckDB reference SQL for the exact profiling queries."""

from __future__ import annotations

from collections.abc import Iterable

from lintel import housing
from lintel.queries.profiling import CORRELATION_COLUMNS, MEAN_FILLED
from lintel.queries.tables_sql import HOMES, LABELLED, TEXT_COLUMNS, format_each, texts


def unpivot_numbers(table: str, columns: Iterable[str], id_columns: str = "id") -> str:
    """Build SQL that unpivots columns into ``column_name`` and ``x``, keeping nulls."""
    columns = list(columns)
    return f"""(SELECT {id_columns}, unnest([{texts(columns)}]) AS column_name,
        unnest([{format_each("{c}::DOUBLE", columns)}]) AS x FROM {table})"""


def levels(table: str, columns: Iterable[str], id_columns: str = "id") -> str:
    """Build SQL that unpivots columns into ``column_name`` and ``level_text``, keeping nulls."""
    columns = list(columns)
    return f"""(SELECT {id_columns}, unnest([{texts(columns)}]) AS column_name,
        unnest([{format_each("{c}::VARCHAR", columns)}]) AS level_text FROM {table})"""


def _value_counts_sql(table: str) -> str:
    return f"""(SELECT column_name, text_value, number_value, count(*) AS row_count FROM (
        SELECT column_name, level_text AS text_value FROM {levels(table, TEXT_COLUMNS)}
        UNION ALL BY NAME
        SELECT column_name, x + 0 AS number_value FROM {unpivot_numbers(table, housing.NUMBER_COLUMNS)})
    GROUP BY ALL)"""


_PRESENT = "text_value IS NOT NULL OR number_value IS NOT NULL"


def column_summaries_sql(table: str) -> str:
    """Build SQL for each feature's row count, null count, distinct count and mode frequency."""
    return f"""(SELECT column_name, sum(row_count)::BIGINT AS total_rows,
        coalesce(sum(row_count) FILTER (NOT ({_PRESENT})), 0)::BIGINT AS missing_rows,
        count(*) FILTER ({_PRESENT}) AS distinct_values,
        coalesce(max(row_count) FILTER ({_PRESENT}), 0) AS top_rows,
        100 * top_rows / total_rows AS top_percent,
        100 * top_rows > 96 * total_rows AS near_constant
    FROM {_value_counts_sql(table)} GROUP BY column_name)"""


def _bin_expr(column: str) -> str:
    min_expr, max_expr = (
        f"{agg}({column}) OVER (PARTITION BY column_name)" for agg in ("min", "max")
    )
    bin_index = f"floor(20 * ({column} - {min_expr}) / ({max_expr} - {min_expr}))"
    return f"(CASE WHEN {min_expr} = {max_expr} THEN 0 ELSE least({bin_index}, 19) END)::INT"


def _column_role(name: str) -> str:
    if name not in housing.NUMERIC:
        return "categorical"
    return "discrete" if name in housing.DISCRETE else "continuous"


SUMMARIES = column_summaries_sql(HOMES)
QUARTILES = """count(x) AS present_rows, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3"""
_DECLARED_COLUMNS = ", ".join(
    f"('{name}', {position}, '{data_type.simpleString()}', '{_column_role(name)}')"
    for position, (name, data_type) in enumerate(housing.FEATURE_TYPES.items(), start=1)
)

TABLE_SHAPES = f"""
SELECT 'train' AS table_name, count(*) AS row_count, 61 AS column_count FROM homes_train
UNION ALL SELECT 'test', count(*), 60 FROM homes_test
UNION ALL SELECT 'pruned', max(total_rows), count(*)::INT FROM {SUMMARIES}
WHERE column_name NOT IN ({texts(housing.RECIPE.drop_reasons)})
    AND (column_name = 'ms_sub_class' OR NOT near_constant)"""

COLUMN_INFO = f"""
SELECT declared.*, total_rows - missing_rows AS present_rows
FROM (VALUES {_DECLARED_COLUMNS}) declared(column_name, column_no, data_type, column_role)
JOIN {SUMMARIES} USING (column_name)"""

MOST_MISSING = f"""
SELECT column_name, (row_number() OVER (ORDER BY missing_rows DESC, column_name))::INT AS place,
    missing_rows
FROM {SUMMARIES} QUALIFY place <= 15"""

VALUE_COUNTS = f"""
SELECT column_name, row_number() OVER (
        PARTITION BY column_name ORDER BY row_count DESC, number_value, text_value) AS place,
    text_value, number_value, row_count
FROM {_value_counts_sql(HOMES)} WHERE {_PRESENT}"""

DOMINANT_SHARES = f"""
SELECT column_name, top_rows, total_rows, top_percent, near_constant FROM {SUMMARIES}"""

COLUMN_MEANS = f"""
SELECT column_name, count(x) AS present_rows, avg(x) AS mean_value
FROM {unpivot_numbers(HOMES, housing.NUMERIC)} GROUP BY column_name"""

NEIGHBORHOOD_MEANS = f"""
WITH long AS {unpivot_numbers(HOMES, MEAN_FILLED, "neighborhood")}
SELECT neighborhood, column_name, count(x) AS present_rows, avg(x) AS group_mean, overall_mean
FROM long JOIN (SELECT column_name, avg(x) AS overall_mean FROM long GROUP BY 1) USING (column_name)
WHERE neighborhood IS NOT NULL GROUP BY neighborhood, column_name, overall_mean"""

NEIGHBORHOOD_MODES = f"""
SELECT neighborhood, column_name, first(level_text ORDER BY n DESC, level_text) AS mode_value,
    max(n) AS mode_rows, sum(n)::BIGINT AS present_rows
FROM (SELECT neighborhood, column_name, level_text, count(level_text) AS n
    FROM {levels(HOMES, housing.FILLED_BY_LOCAL_MODE, "neighborhood")} GROUP BY ALL)
WHERE neighborhood IS NOT NULL GROUP BY neighborhood, column_name"""

BOX_STATS = f"""
WITH long AS {unpivot_numbers(HOMES, housing.UPPER_BOUNDS)},
boxes AS (SELECT column_name, {QUARTILES} FROM long GROUP BY column_name),
judged AS (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM long JOIN boxes USING (column_name))
SELECT column_name, present_rows, q1, median_value, q3, min(x) FILTER (inside) AS low_whisker,
    max(x) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outlier_rows
FROM judged GROUP BY ALL"""

PRICE_SKEW = f"""
WITH prices AS (SELECT sale_price FROM {LABELLED} WHERE sale_price > 0),
forms AS (SELECT 'raw' AS price_form, sale_price AS x FROM prices
    UNION ALL SELECT 'log', ln(sale_price) FROM prices)
SELECT price_form, count(*) AS row_count, avg(x) AS mean_value, median(x) AS median_value,
    CASE WHEN min(x) < max(x) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skew
FROM (SELECT *, x - avg(x) OVER (PARTITION BY price_form) AS d FROM forms) GROUP BY price_form"""

HISTOGRAMS = f"""
SELECT column_name, bin_no, count(*) AS row_count, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, {_bin_expr("x")} AS bin_no FROM {unpivot_numbers(HOMES, housing.CONTINUOUS)} WHERE x IS NOT NULL)
GROUP BY column_name, bin_no"""

PRICE_GRIDS = f"""
SELECT column_name, feature_bin, price_bin, count(*) AS row_count, avg(x) AS mean_value,
    avg(sale_price) AS mean_price
FROM (SELECT *, {_bin_expr("x")} AS feature_bin, {_bin_expr("sale_price")} AS price_bin
    FROM {unpivot_numbers(LABELLED, housing.NUMERIC, "sale_price")}
    WHERE x IS NOT NULL AND sale_price IS NOT NULL)
GROUP BY column_name, feature_bin, price_bin"""

CORRELATIONS = f"""
WITH long AS {unpivot_numbers(LABELLED, CORRELATION_COLUMNS)},
pairs AS (SELECT a.column_name AS col_a, b.column_name AS col_b,
        CASE WHEN b.x IS NOT NULL THEN a.x END AS u, CASE WHEN a.x IS NOT NULL THEN b.x END AS v
    FROM long a JOIN long b USING (id))
SELECT col_a, col_b, count(u) AS pair_rows,
    CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS r
FROM pairs GROUP BY col_a, col_b"""

PRICE_CORRELATIONS = f"""
SELECT col_a AS column_name,
    (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, col_a))::INT AS place, pair_rows, r
FROM ({CORRELATIONS}) WHERE col_b = 'sale_price'"""

LOWEST_PRICE_CORRELATIONS = f"SELECT * FROM ({PRICE_CORRELATIONS}) WHERE place >= 24"

COLLINEAR_PAIRS = f"""
SELECT * FROM ({CORRELATIONS})
WHERE col_a < col_b AND 'sale_price' NOT IN (col_a, col_b) AND abs(round(r, 9)) > 0.8"""

FEATURE_PROFILES = f"""
SELECT column_name, missing_rows, distinct_values, top_percent, min_value, mean_value, max_value,
    r AS price_r
FROM {SUMMARIES}
LEFT JOIN (SELECT column_name, min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
    FROM {unpivot_numbers(HOMES, housing.NUMERIC)} GROUP BY column_name) USING (column_name)
LEFT JOIN ({PRICE_CORRELATIONS}) USING (column_name)"""
