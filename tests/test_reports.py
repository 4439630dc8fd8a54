"""Monthly reports, clinic exports, and what the scraped release pages say about smoking."""

import csv
import datetime
import io
import random

import pytest

from tabprep.plans import cars, census, flights, heart, heart_models, orders
from tests.oracle import assert_same_rows

CASES = [
    (flights.carrier_month_delays_query, flights.CARRIER_MONTH_DELAYS_SQL),
    (orders.category_month_sales_query, orders.CATEGORY_MONTH_SALES_SQL),
    (orders.order_change_history_query, orders.ORDER_CHANGE_HISTORY_SQL),
    (cars.car_price_guide_query, cars.CAR_PRICE_GUIDE_SQL),
    (census.census_marital_comparison_query, census.CENSUS_MARITAL_COMPARISON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, root, odd_root, query, sql):
    assert_same_rows(query(spark, root), sql, root)
    assert_same_rows(query(spark, odd_root), sql, odd_root)


def test_exports_with_damaged_headers_and_other_column_order(spark):
    # clinic exports made up for this test
    north = 'record_id,ekgday(day,met,note\n1,23,7.9,"loose, ""twice"""\n1,23,7.9,"loose, ""twice"""\n2,?,,800'
    south = "note,met(mets,record_id\r\n  resting ,1e3,3\r\n,NaN,4\r\n"
    files = spark.createDataFrame([(north,), (south,), ("",)], "content string")
    got = heart_models.exported_records(files).select("record_id", "ekgday", "met", "note", "ekgyr").collect()
    note = 'loose, "twice"'
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [
        (1, 23.0, 7.9, note, None),
        (1, 23.0, 7.9, note, None),
        (2, None, None, "800", None),
        (3, None, None, "  resting ", None),
        (4, None, None, None, None),
    ]


def test_every_exported_record_is_loaded(spark, root):
    loaded = heart_models.heart_exports_load_query(spark, root)
    contents = [r.content for r in spark.read.parquet(f"{root}/heart_exports.parquet").collect()]
    assert loaded.count() == sum(len(c.splitlines()) - 1 for c in contents)
    assert loaded.where("record_id IS NULL").count() == 0


def test_smoking_estimates_follow_the_newest_page(spark):
    def page(table: str, women: str) -> str:
        other = '<table class="responsive-enabled"><tr><td>x</td></tr></table>'
        rows = f"<tr><th>Age</th><th>%</th></tr><tr><td>18–24</td><td>{table}</td></tr><tr><td>65 and over</td><td>8</td></tr>"
        by_sex = f'<div class="card-body"><p>Smoking by sex</p><ul><li>Adult men: 12%</li><li>Adult women: {women}%</li></ul></div>'
        by_age = '<div class="card-body"><p>Smoking by age</p><ul><li>Aged 18–44 years: 20%</li></ul></div>'
        return f'<html>{other}<table class="responsive-enabled">{rows}</table>{by_sex}{by_age}</html>'

    day = datetime.datetime(2024, 1, 1)
    fetched = spark.createDataFrame(
        [(1, "a", day, page("50", "1")), (2, "b", day, page("5", "10")), (3, "a", day - datetime.timedelta(1), page("70", "2"))],
        "page_id long, url string, fetched_at timestamp, html string",
    )
    people = [(1, " 20 ", 1.0, None), (2, "20", 0.0, 9.0), (3, "70", 1.0, None), (4, "x", None, None), (5, "20", 1.0, 1.0)]
    records = spark.createDataFrame(people, "record_id long, age string, sex double, smoke double")
    got = {r.record_id: (r.smoke_source1, r.smoke_source2) for r in heart.smoke_from_pages(records, fetched).collect()}
    assert got[1] == pytest.approx((0.05, 0.24)) and got[2] == pytest.approx((0.05, 0.2))
    assert got[3] == (0.08, None) and got[4] == (0.0, None) and got[5] == (1.0, 1.0)


def test_elastic_net_grid(spark, root):
    rows = heart_models.heart_elastic_net_grid_query(spark, root).collect()
    assert [(r.reg_param, r.elastic_net) for r in rows] == heart_models.PENALTIES
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_cv_auc == max(r.mean_cv_auc for r in rows) >= 0.7
    assert all((r.test_auc is None) != r.is_best for r in rows)
    assert all(r.mean_cv_auc == 0.5 for r in rows if r.reg_param == 1 and r.elastic_net > 0)


@pytest.fixture
def setting(spark):
    """Change settings of the session for one test."""
    before = {}

    def change(name, value):
        before[name] = spark.conf.get(name)
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_groups_split_over_ranges_keep_order_and_median(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    chance = random.Random(3)
    day = datetime.datetime(2024, 1, 1)
    # one order and one car model, made up for this test, that hold most rows
    puts = [("c", "hot" if k % 5 else f"o{k}", "2024-01-02", str(k % 7), "x", k % 3, k, day + datetime.timedelta(k)) for k in range(3000)]
    columns = "customer_id string, order_id string, order_date string, total_amount string, product_category string, quantity int, load_seq long, loaded_at timestamp_ntz"
    history = orders.order_history(spark.createDataFrame(chance.sample(puts, len(puts)) + puts[:50], columns)).where("order_id = 'hot'")
    rows = history.orderBy("version").collect()
    wanted = [p for p in puts if p[1] == "hot"]
    assert [(r.version, r.load_seq, r.valid_from) for r in rows] == [(k + 1, p[6], p[7]) for k, p in enumerate(wanted)]
    assert [r.valid_to for r in rows] == [p[7] for p in wanted[1:]] + [None]
    assert [r.quantity_change for r in rows] == [None] + [b[5] - a[5] for a, b in zip(wanted, wanted[1:])]

    listings = [("f", "Hot" if k % 5 else f"m{k}", 2000, float(k), None) for k in range(3001)] + [("f", None, None, None, None)]
    guide = cars.price_guide(spark.createDataFrame(listings, "file_name string, car_model string, year_of_manufacture int, price double, fuel string"))
    prices = sorted(p[3] for p in listings if p[1] == "Hot")
    hot = guide.where("model = 'hot'").first()
    assert (hot.n_priced, hot.median_price) == (2400, (prices[1199] + prices[1200]) / 2)
    assert guide.where("model is null").first()[2:] == (1, 0, None, None, None)


def test_study_table_holds_every_record_with_its_ecgs(spark, root, odd_root):
    for folder in (root, odd_root):
        table = heart_models.heart_ecg_join_query(spark, folder)
        ecgs = {}
        for file in spark.read.parquet(f"{folder}/heart_exports.parquet").collect():
            for line in csv.DictReader(io.StringIO(file.content, newline="")):
                line = {k.split("(")[0]: v or None for k, v in line.items()}
                number = lambda name: float(line[name]) if (line.get(name) or "?").replace(".", "", 1).isdigit() else None
                loaded = tuple(number(name) for name in heart_models.EXPORT_MEASURES) + (line.get("note"),)
                ecgs.setdefault(int(line["record_id"]), set()).add(loaded)
        records = spark.read.parquet(f"{folder}/heart_records.parquet").distinct()

        def day(month, day, year):
            try:
                return datetime.date(int(year), int(month), int(day))
            except (TypeError, ValueError):
                return None

        wanted = [(r.record_id, day(*e[:3]), *e[3:]) for r in records.collect() for e in ecgs.get(r.record_id, [(None,) * 7])]
        got = table.select("record_id", "ekg_date", "restecg", "thalrest", "met", "note")
        assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)) for r in got.collect())
        assert table.columns[:-5] == records.columns
        assert table.select(*records.columns).distinct().exceptAll(records).count() == 0


def test_tables_stored_by_record_are_joined_in_place(spark, root, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = heart_models.heart_ecg_join_query(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan
