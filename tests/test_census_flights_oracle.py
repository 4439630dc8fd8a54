import pytest

from tabprep.plans import census, flights
from tests.oracle import assert_same_rows

CASES = [
    (census.cast_float_columns_query, census.CAST_FLOAT_COLUMNS_SQL),
    (census.trim_string_columns_query, census.TRIM_STRING_COLUMNS_SQL),
    (census.drop_missing_rows_query, census.DROP_MISSING_ROWS_SQL),
    (census.census_group_mean_query, census.CENSUS_GROUP_MEAN_SQL),
    (census.census_missing_counts_query, census.CENSUS_MISSING_COUNTS_SQL),
    (census.census_age_range_filter_query, census.CENSUS_AGE_RANGE_FILTER_SQL),
    (census.census_divorced_filter_query, census.CENSUS_DIVORCED_FILTER_SQL),
    (flights.flight_delay_profile_query, flights.FLIGHT_DELAY_PROFILE_SQL),
    (flights.delay_quantiles_query, flights.DELAY_QUANTILES_SQL),
    (flights.delay_histogram_query, flights.DELAY_HISTOGRAM_SQL),
    (flights.delay_box_stats_query, flights.DELAY_BOX_STATS_SQL),
    (flights.delay_normal_fit_query, flights.DELAY_NORMAL_FIT_SQL),
    (flights.delay_correlation_query, flights.DELAY_CORRELATION_SQL),
    (flights.distinct_counts_query, flights.DISTINCT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), sql, root)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), sql, odd_root)
