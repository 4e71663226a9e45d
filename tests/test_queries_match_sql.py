"""Check that every query with a SQL equivalent returns the same rows and types as DuckDB."""

import pytest

from lintel.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    modelling,
    modelling_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    loading.read_csv_files: loading_sql.CSV_HOMES,
    loading.infer_csv_schema: loading_sql.CSV_FIELD_TYPES,
    loading.load_warehouse_tables: loading_sql.WAREHOUSE_HOMES,
    loading.key_violations: loading_sql.KEY_VIOLATIONS,
    loading.with_key: loading_sql.LABELLED_HOMES,
    loading.coerce_numeric: loading_sql.COERCED_NUMBERS,
    loading.stack_tables: loading_sql.STACKED_HOMES,
    loading.split_label: loading_sql.LABELS,
    loading.select_by_keys: loading_sql.HOMES_IN_FEED,
    loading.attach_label: loading_sql.NEWLY_LABELLED_HOMES,
    loading.lookup_row: loading_sql.HOME_BY_ID,
    loading.preview_rows: loading_sql.HOMES_PREVIEW,
    loading.merge_new_labels: loading_sql.MERGED_HOMES,
    profiling.explore_tables: profiling_sql.FEATURE_PROFILES,
    profiling.table_shape: profiling_sql.TABLE_SHAPES,
    profiling.column_info: profiling_sql.COLUMN_INFO,
    profiling.null_counts: profiling_sql.MOST_MISSING,
    profiling.value_counts: profiling_sql.VALUE_COUNTS,
    profiling.dominant_share: profiling_sql.DOMINANT_SHARES,
    profiling.column_means: profiling_sql.COLUMN_MEANS,
    profiling.group_means: profiling_sql.NEIGHBORHOOD_MEANS,
    profiling.group_modes: profiling_sql.NEIGHBORHOOD_MODES,
    profiling.box_stats: profiling_sql.BOX_STATS,
    profiling.target_skew: profiling_sql.PRICE_SKEW,
    profiling.numeric_histograms: profiling_sql.HISTOGRAMS,
    profiling.price_scatter_grid: profiling_sql.PRICE_GRIDS,
    profiling.correlation_matrix: profiling_sql.CORRELATIONS,
    profiling.target_correlations: profiling_sql.PRICE_CORRELATIONS,
    profiling.lowest_correlations: profiling_sql.LOWEST_PRICE_CORRELATIONS,
    profiling.collinear_pairs: profiling_sql.COLLINEAR_PAIRS,
    cleaning.select_by_type: cleaning_sql.NUMBER_COLUMNS,
    cleaning.drop_columns: cleaning_sql.RETAINED_COLUMNS,
    cleaning.prune_columns: cleaning_sql.PRUNING_DECISIONS,
    cleaning.drop_sparse: cleaning_sql.SPARSE_FEATURES,
    cleaning.drop_outliers: cleaning_sql.HOMES_WITHIN_BOUNDS,
    cleaning.suggest_drop_list: cleaning_sql.DROP_SUGGESTIONS,
    cleaning.fill_constant: cleaning_sql.CONSTANT_FILLS,
    cleaning.fill_group_mode: cleaning_sql.LOCAL_MODE_FILLS,
    cleaning.fill_mode_fallback: cleaning_sql.ZONING_FILLS,
    cleaning.fill_group_mean: cleaning_sql.LOCAL_MEAN_FILLS,
    cleaning.fill_mean: cleaning_sql.OVERALL_MEAN_FILLS,
    cleaning.impute_tables: cleaning_sql.FILL_REPORT,
    cleaning.fill_leakage_audit: cleaning_sql.LEAKAGE_AUDIT,
    features.as_category: features_sql.DWELLING_CLASSES,
    features.encode_ordinal: features_sql.GRADE_RANKS,
    features.add_totals_and_flags: features_sql.TOTALS_AND_FLAGS,
    features.one_hot_vocabulary: features_sql.VOCABULARY,
    features.one_hot: features_sql.SPARSE_ONE_HOT,
    features.unknown_levels: features_sql.UNKNOWN_LEVELS,
    features.log_target: features_sql.LOG_PRICES,
    features.fit_scaler: features_sql.TRAINING_QUARTILES,
    features.robust_scale: features_sql.SCALED_NUMBERS,
    features.prepare_features: features_sql.PREPARED_FEATURES,
    features.prepare_features_train_only: features_sql.FEATURES_WITHOUT_LEAKAGE,
    modelling.holdout_split: modelling_sql.HOLDOUT_SUBSETS,
    modelling.assign_folds: modelling_sql.FOLDS,
    modelling.baseline_leaderboard: modelling_sql.MEAN_PREDICTOR_SCORES,
    streams.stream_csv_ingest: streams_sql.FILE_LEDGER,
    streams.stream_prepare_features: streams_sql.MESSAGE_FEATURES,
    streams.stream_upsert_homes: streams_sql.UPSERTED_HOMES,
    streams.stream_fill_statistics: streams_sql.CURRENT_FILL_VALUES,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    streams.stream_attach_label: streams_sql.MESSAGE_PAIRS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_supplied_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
