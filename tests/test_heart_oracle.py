import pytest

from tabprep.plans import heart
from tests.oracle import assert_same_rows

CASES = [
    (heart.coerce_numeric_age_query, heart.COERCE_NUMERIC_AGE_SQL),
    (heart.replace_invalid_age_query, heart.REPLACE_INVALID_AGE_SQL),
    (heart.impute_median_query, heart.IMPUTE_MEDIAN_SQL),
    (heart.impute_mean_query, heart.IMPUTE_MEAN_SQL),
    (heart.impute_mode_query, heart.IMPUTE_MODE_SQL),
    (heart.null_out_of_range_query, heart.NULL_OUT_OF_RANGE_SQL),
    (heart.clip_ranges_query, heart.CLIP_RANGES_SQL),
    (heart.repair_flags_query, heart.REPAIR_FLAGS_SQL),
    (heart.column_modes_query, heart.COLUMN_MODES_SQL),
    (heart.heart_derived_features_query, heart.HEART_DERIVED_FEATURES_SQL),
    (heart.standardize_columns_query, heart.STANDARDIZE_COLUMNS_SQL),
    (heart.heart_class_balance_query, heart.HEART_CLASS_BALANCE_SQL),
    (heart.heart_scatter_bins_query, heart.HEART_SCATTER_BINS_SQL),
    (heart.smoke_band_lookup_query, heart.SMOKE_BAND_LOOKUP_SQL),
    (heart.smoke_band_adjusted_query, heart.SMOKE_BAND_ADJUSTED_SQL),
    (heart.smoke_impute_from_lookup_query, heart.SMOKE_IMPUTE_FROM_LOOKUP_SQL),
    (heart.heart_clean_basic_query, heart.HEART_CLEAN_BASIC_SQL),
    (heart.heart_clean_nullify_query, heart.HEART_CLEAN_NULLIFY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), sql, odd_root)
