"""Physical plans: filters reach the scans, layouts prune, and no row-at-a-time Python runs."""

import pytest

from tabprep.plans import census, flights, heart, orders


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_lookup_pushes_the_key_into_the_scan(spark, root):
    plan = plan_text(orders.orders_by_customer_query(spark, root))
    assert "EqualTo(customer_id,C001)" in plan


def test_category_lookup_prunes_partitions_and_pushes_dates(spark, root):
    plan = plan_text(orders.orders_by_category_dates_query(spark, root))
    assert "PartitionFilters: [isnotnull(product_category" in plan
    assert "GreaterThanOrEqual(order_date" in plan and "LessThanOrEqual(order_date" in plan


def test_filters_and_projections_reach_the_scan(spark, root):
    plan = plan_text(census.census_age_range_filter_query(spark, root))
    assert "GreaterThanOrEqual(age,30)" in plan and "LessThanOrEqual(age,50)" in plan
    hist = plan_text(flights.delay_quantiles_approx_query(spark, root))
    assert "ReadSchema: struct<dep_delay:double,arr_delay:double>" in hist


@pytest.mark.parametrize(
    "query",
    [heart.heart_clean_nullify_query, heart.smoke_band_lookup_query, census.trim_string_columns_query, flights.delay_correlation_query],
)
def test_no_python_evaluation_in_core_queries(spark, root, query):
    plan = plan_text(query(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
