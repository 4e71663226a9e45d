"""DuckDB batch queries that compute the final results of the streaming jobs."""

from __future__ import annotations

from lintel import housing
from lintel.queries.features_sql import prepared_features_sql
from lintel.queries.tables_sql import (
    FEATURES,
    HOME_MESSAGES,
    HOMES,
    IS_OUTLIER,
    RECORD,
    UNLABELLED,
    USABLE_PRICES,
    as_integer,
    format_each,
    latest_per_id,
    split_lines,
)

_MODE_COLUMNS = housing.FILLED_BY_LOCAL_MODE

FILE_LEDGER = f"""
SELECT file_name, count(*) AS total_lines,
    {format_each("count(*) FILTER (kind = '{c}') AS {c}_lines", ["blank", "broken", "header", "bad_id"])},
    count(*) FILTER (kind IS NULL) AS loaded_lines
FROM (SELECT file_name, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN fields IS NULL OR len(fields) <> 62 THEN 'broken'
        WHEN fields[1] = 'id' THEN 'header'
        WHEN {as_integer("fields[1]")} IS NULL THEN 'bad_id' END AS kind
    FROM {split_lines("csv_train")})
GROUP BY file_name"""

MESSAGE_FEATURES = prepared_features_sql(
    f"""(SELECT *, true AS teaches FROM {HOMES}
    UNION ALL BY NAME SELECT *, false AS teaches FROM {HOME_MESSAGES})""",
    "message_id, id",
    "NOT teaches",
)

UPSERTED_HOMES = f"""
WITH newest AS {latest_per_id(HOME_MESSAGES)}
SELECT id, change_kind, last_message_id, {RECORD} FROM (
    SELECT id, message_id AS last_message_id, {FEATURES}, CASE
        WHEN id IN (SELECT id FROM homes_test) THEN 'updated' ELSE 'inserted' END AS change_kind
    FROM newest
    UNION ALL
    SELECT id, NULL, {FEATURES}, 'unchanged' FROM {UNLABELLED} ANTI JOIN newest USING (id))"""

CURRENT_FILL_VALUES = f"""
SELECT neighborhood, count(*) AS homes,
    {format_each("avg({c}) AS {c}_mean", housing.FILLED_BY_LOCAL_MEAN)},
    {format_each("first({c} ORDER BY {c}_rows DESC, {c}) AS {c}_mode", _MODE_COLUMNS)}
FROM (SELECT *, {format_each("count({c}) OVER (PARTITION BY neighborhood, {c}) AS {c}_rows", _MODE_COLUMNS)}
    FROM {latest_per_id(HOME_MESSAGES)})
WHERE neighborhood IS NOT NULL GROUP BY neighborhood"""

DAILY_QUALITY = f"""
SELECT sent_at::DATE AS sent_day, count(*) AS messages, count(*) FILTER (id IS NULL) AS without_id,
    count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_messages,
    count(*) FILTER ({IS_OUTLIER}) AS outlier_messages,
    sum({format_each("({c} IS NULL)::INT", housing.FEATURES, " + ")})::BIGINT AS missing_values
FROM {HOME_MESSAGES} GROUP BY sent_day"""

MESSAGE_PAIRS = f"""
SELECT h.message_id AS home_message_id, p.message_id AS price_message_id, id,
    ln(sale_price) AS log_price,
    (epoch_us(p.sent_at) - epoch_us(h.sent_at)) // 1000000 AS wait_seconds
FROM {HOME_MESSAGES} h JOIN {USABLE_PRICES} p USING (id)
WHERE p.sent_at BETWEEN h.sent_at AND h.sent_at + INTERVAL 30 DAY"""
