"""DuckDB reference SQL for the holdout split, fold assignment and mean baseline metrics."""

from __future__ import annotations

from lintel.queries.tables_sql import TRAINING

_SPLIT_CTES = f"""
WITH shuffled AS (
    SELECT id, log_price, neighborhood, overall_qual,
        row_number() OVER (ORDER BY md5('2020:' || id)[1:8], id) AS position,
        CASE WHEN position <= ceil(count(*) OVER () / 5) THEN 'holdout' ELSE 'fit' END AS subset
    FROM {TRAINING}),
parts AS MATERIALIZED (
    SELECT *, (ntile(5) OVER (ORDER BY id) - 1)::INT AS final_fold,
        CASE WHEN subset = 'fit'
            THEN (ntile(5) OVER (PARTITION BY subset ORDER BY position) - 1)::INT END AS search_fold
    FROM shuffled)"""

HOLDOUT_SUBSETS = f"{_SPLIT_CTES} SELECT id, subset, log_price FROM parts"
FOLDS = f"{_SPLIT_CTES} SELECT id, final_fold, search_fold FROM parts"

MEAN_PREDICTOR_SCORES = f"""{_SPLIT_CTES},
groups AS (SELECT *, unnest(['overall', 'neighborhood', 'overall_qual']) AS model,
    unnest([NULL, neighborhood, overall_qual::VARCHAR]) AS grp FROM parts),
trials AS (
    SELECT *, CASE WHEN trial = 5 THEN subset = 'holdout' ELSE final_fold = trial END AS scored
    FROM (SELECT *, unnest(range(6)) AS trial FROM groups)),
errors AS (
    SELECT *, log_price - coalesce(
        avg(log_price) FILTER (NOT scored AND grp IS NOT NULL)
            OVER (PARTITION BY model, trial, grp),
        avg(log_price) FILTER (NOT scored) OVER (PARTITION BY model, trial)) AS miss
    FROM trials),
scores AS (
    SELECT model, trial, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        CASE WHEN min(log_price) = max(log_price) THEN (rmse = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(log_price) END AS r2
    FROM errors WHERE scored GROUP BY model, trial)
SELECT model, (row_number() OVER (ORDER BY round(r2, 9) DESC, model))::INT AS place,
    n AS holdout_rows, cv_r2, mae, rmse, r2
FROM scores
JOIN (SELECT model, avg(r2) AS cv_r2 FROM scores WHERE trial < 5 GROUP BY model) USING (model)
WHERE trial = 5"""
