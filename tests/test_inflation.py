import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lintel.housing import NUMERIC
from lintel.operators.inflation import variance_inflation
from lintel.queries import profiling
from tests.support import INF, NAN, assert_rows_equal, collect_sorted_rows, run_sql


def compute_reference_regressions(frame):
    """Yield each column's VIF result from a separate least-squares fit on all complete rows."""
    frame = frame[np.isfinite(frame).all(axis=1)]
    standardized = ((frame - frame.mean()) / frame.std(ddof=0)).loc[
        :, frame.nunique() > 1
    ]
    for name in frame:
        if name not in standardized:
            yield name, len(frame), "constant", None
            continue
        predictors = standardized.drop(columns=name).to_numpy()
        residual_variance = np.mean(
            (
                standardized[name]
                - predictors @ np.linalg.lstsq(predictors, standardized[name], 1e-9)[0]
            )
            ** 2
        )
        yield name, len(frame), *(
            ("dependent", None)
            if residual_variance < 1e-6
            else ("measured", 1 / residual_variance)
        )


def test_vif_handles_collinear_constant_shifted_and_scaled_columns(spark):
    rng = np.random.default_rng(0)
    data = pd.DataFrame(
        rng.integers(0, 100, (500, 3)).astype(float), columns=["a", "b", "c"]
    )
    data = data.assign(
        total=data.a + data.b,
        near=data.a * 9 + data.c + rng.integers(0, 9, 500),
        flat=0.1,
    )
    data.loc[:3, "c"] = [NAN, INF, -INF, NAN]
    transformed = data.assign(near=data.near + 1e12, c=data.c * -1e300)
    df = spark.createDataFrame(pa.Table.from_pandas(transformed)).repartition(5)
    assert_rows_equal(
        variance_inflation(df, list(data)), list(compute_reference_regressions(data))
    )


def test_vif_status_with_too_few_rows(table):
    def get_statuses(*rows):
        return collect_sorted_rows(
            variance_inflation(table("a int, b int, c int", rows), ["a", "b", "c"]),
            "status",
        )

    assert (
        get_statuses() == get_statuses((1, 2, 3), (None, 5, 6)) == [("constant",)] * 3
    )
    assert get_statuses((1, 2, 3), (2, 9, 5)) == [("dependent",)] * 3
    assert get_statuses((1, 2, 3), (1, 2, 4)) == [
        ("constant",),
        ("constant",),
        ("measured",),
    ]


def test_housing_vif_matches_reference_regressions(spark, data_dir):
    homes = run_sql("FROM homes_train", data_dir).to_pandas()[NUMERIC].astype(float)
    assert_rows_equal(
        profiling.variance_inflation(spark, data_dir),
        list(compute_reference_regressions(homes)),
    )
