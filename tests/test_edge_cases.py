"""Hand-sized cases for the semantics of the cleaning, labels and reports.

Each case runs on rows built in memory and on the same rows read back from
Parquet, because NULL handling can differ between the two plans.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import builders as b
from listinglens.functions import duration_bucket, month_label, month_number, region_label, removal_time, share
from listinglens.operators import Quantile, TrimRule, exact_quantiles, trim_outliers
from listinglens.operators.outliers import compute_thresholds, threshold_name
from listinglens.operators.quantiles import discrete_median
from listinglens.plans.cleaning import ListingCleaner
from listinglens.plans.seasonality import seasonality


@pytest.fixture(params=["memory", "parquet"])
def source(request, scratch):
    counter = {"n": 0}

    def make(df):
        if request.param == "memory":
            return df
        counter["n"] += 1
        return b.through_parquet(df, scratch, f"t{counter['n']}")

    return make


def test_discrete_median_is_a_present_value(spark, source):
    df = source(b.flats(spark, [{"id": i, "rooms": r} for i, r in enumerate([1, 2, 3, 4, None])]))
    row = df.agg(discrete_median("rooms").cast("int").alias("m")).first()
    assert row.m == 2
    assert exact_quantiles(df, [Quantile("m", "rooms", 0.5)]) == {"m": 2}


def test_all_null_median_is_null(spark, source):
    df = source(b.flats(spark, [{"id": 1}]))
    assert df.agg(discrete_median("rooms").alias("m")).first().m is None
    assert exact_quantiles(df, [Quantile("m", "rooms", 0.5)]) == {"m": None}


@pytest.mark.parametrize(
    "method, bounds, kept",
    [("cont", (1.99, 99.01), list(range(2, 100))), ("disc", (1.0, 99.0), list(range(2, 99)))],
)
def test_price_trim_methods(spark, source, method, bounds, kept):
    df = source(b.flats(spark, [{"id": i, "total_area": float(i)} for i in range(1, 101)]))
    rule = TrimRule("total_area", upper=0.99, lower=0.01, method=method)
    th = compute_thresholds(df, [rule])
    assert th[threshold_name(rule, "lower")] == pytest.approx(bounds[0])
    assert th[threshold_name(rule, "upper")] == pytest.approx(bounds[1])
    got = sorted(r.id for r in trim_outliers(df, [rule], th).collect())
    assert got == kept


def test_ties_at_the_bound_are_all_removed(spark, source):
    df = source(b.flats(spark, [{"id": 1, "rooms": 2}, {"id": 2, "rooms": 2}, {"id": 3, "rooms": 2}, {"id": 4}]))
    got = [r.id for r in trim_outliers(df, [TrimRule("rooms", keep_null=True)]).collect()]
    assert got == [4]


def _listing_rows(spark, n_city=50, n_all=100):
    flats = [
        {"id": i, "total_area": float(i), "type_id": "F8EM" if i <= n_city else "K9QW", "city_id": "6X8I"}
        for i in range(1, n_all + 1)
    ]
    ads = [
        {"id": i, "first_day_exposition": b.day("2016-03-01"), "days_exposition": 10.0, "last_price": 1000.0 * i}
        for i in range(1, n_all + 1)
    ]
    return b.flats(spark, flats), b.ads(spark, ads)


def test_thresholds_come_from_every_flat(spark, source):
    from listinglens.plans.cleaning import scope_predicate

    flats, ads = _listing_rows(spark)
    listings = ListingCleaner(source(flats), source(ads), staged=False).listings
    rule = TrimRule("total_area", upper=0.99)
    th = compute_thresholds(listings, [rule])
    assert th[threshold_name(rule, "upper")] == 99.0
    assert trim_outliers(listings, [rule], th).where(scope_predicate()).count() == 50


def test_flat_without_advertisement_counts_for_thresholds_only(spark, source):
    flats = source(b.flats(spark, [{"id": i, "total_area": float(i), "type_id": "F8EM"} for i in range(1, 201)]))
    ads = source(
        b.ads(
            spark,
            [
                {"id": i, "first_day_exposition": b.day("2016-03-01"), "days_exposition": 5.0, "last_price": float(i * i)}
                for i in range(1, 200)
            ],
        )
    )
    cleaner = ListingCleaner(flats, ads, staged=False)
    th = cleaner.thresholds()
    assert th["total_area:disc:upper"] == 198.0  # rank ceil(0.99 * 200) over all 200 flats
    ids = {r.id for r in cleaner.clean("cont").collect()}
    assert 200 not in ids


def test_zero_area_gives_no_price_and_is_dropped(spark, source):
    flats = source(b.flats(spark, [{"id": 1, "total_area": 0.0, "type_id": "F8EM"}]))
    ads = source(b.ads(spark, [{"id": 1, "first_day_exposition": b.day("2016-01-01"), "last_price": 100.0}]))
    cleaner = ListingCleaner(flats, ads, staged=False)
    assert cleaner.listings.first().price_per_sqm is None
    assert cleaner.clean("cont").count() == 0


def test_year_edges(spark, source):
    from listinglens.functions import in_years

    days = ["2014-12-31", "2015-01-01", "2018-12-31", "2019-01-01"]
    df = source(b.ads(spark, [{"id": i, "first_day_exposition": b.day(d)} for i, d in enumerate(days)] + [{"id": 9}]))
    got = sorted(r.id for r in df.where(in_years("first_day_exposition")).collect())
    assert got == [1, 2]


def test_region_labels(spark, source):
    # Made-up look-alike codes: lower case, a leading blank, a Cyrillic letter.
    codes = ["6X8I", "C20", None, "6x8i", " 6X8I", "6X8І"]
    df = source(b.flats(spark, [{"id": i, "city_id": c} for i, c in enumerate(codes)]))
    got = [r.region for r in df.orderBy("id").select(region_label("city_id").alias("region")).collect()]
    assert got == ["Санкт-Петербург"] + ["ЛенОбл"] * 5


def test_bucket_edges(spark, source):
    days = [0.0, 30.0, 30.5, 90.0, 91.0, 180.0, 181.0, None, -1.0]
    df = source(b.ads(spark, [{"id": i, "days_exposition": d} for i, d in enumerate(days)]))
    got = [r.bucket[0] for r in df.orderBy("id").select(duration_bucket("days_exposition").alias("bucket")).collect()]
    assert got == ["1", "1", "2", "2", "3", "3", "4", "5", "1"]


def test_rounding_ties_go_away_from_zero(spark):
    row = spark.range(1).select(share(F.lit(29), F.lit(200)).alias("s")).first()
    assert row.s == 0.15


@pytest.mark.parametrize(
    "start, days, label",
    [
        ("2016-01-31", 29.0, "фев"),
        ("2015-01-31", 29.0, "мар"),
        ("2016-01-31", 0.75, "янв"),
        ("2016-01-31", 1.5, "фев"),
        ("2018-12-31", 1.0, "янв"),
        ("2016-01-01", -1.0, "дек"),
        ("2016-01-31", None, None),
    ],
)
def test_removal_month_labels(spark, source, start, days, label):
    df = source(b.ads(spark, [{"id": 1, "first_day_exposition": b.day(start), "days_exposition": days}]))
    got = df.select(month_label(month_number(removal_time())).alias("m")).first().m
    assert got == label


def test_removal_time_keeps_fractions(spark, source):
    import datetime as dt

    df = source(b.ads(spark, [{"id": 1, "first_day_exposition": b.day("2016-01-31"), "days_exposition": 1.5}]))
    assert df.select(removal_time().alias("t")).first().t == dt.datetime(2016, 2, 1, 12, 0)


def _season_input(spark, rows):
    """Cleaned-listing rows from (publication date, days) pairs."""
    from listinglens.plans.cleaning import CLEAN_COLUMNS

    cols = [c for c, _ in CLEAN_COLUMNS]
    data = []
    for i, (start, days) in enumerate(rows):
        r = dict.fromkeys(cols)
        r.update(id=i, first_day_exposition=b.day(start), days_exposition=days, price_per_sqm=100.0, total_area=50.0)
        data.append(r)
    schema = ", ".join(f"{c} {t}" for c, t in CLEAN_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in data], schema)


def test_one_sided_months_drop_out(spark):
    clean = _season_input(spark, [("2016-01-20", 20.0), ("2016-02-10", 30.0)])
    rows = seasonality(clean).collect()
    assert [r.exposition_month for r in rows] == ["фев"]
    assert rows[0].exposition_part == 1.0 and rows[0].sale_part == 1.0


def test_dense_rank_ties(spark):
    from listinglens.operators.grouping import with_dense_rank

    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3)], "k string, n bigint")
    got = {r.k: r.rank for r in with_dense_rank(df, "n", "rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


def test_published_counts_give_published_shares_and_ranks(spark):
    from listinglens.operators.grouping import with_dense_rank, with_share

    # Counts, shares and ranks printed with the original analysis.
    pub = [723, 1346, 1102, 1009, 878, 1187, 1129, 1144, 1321, 1413, 1547, 1004]
    pub_share = [0.05, 0.10, 0.08, 0.07, 0.06, 0.09, 0.08, 0.08, 0.10, 0.10, 0.11, 0.07]
    pub_rank = [12, 3, 8, 9, 11, 5, 7, 6, 4, 2, 1, 10]
    rem = [1204, 1032, 1042, 1012, 723, 762, 1085, 1119, 1215, 1340, 1282, 1163]
    rem_share = [0.09, 0.08, 0.08, 0.08, 0.06, 0.06, 0.08, 0.09, 0.09, 0.10, 0.10, 0.09]
    rem_rank = [4, 9, 8, 10, 12, 11, 7, 6, 3, 1, 2, 5]
    for counts, shares, ranks in ((pub, pub_share, pub_rank), (rem, rem_share, rem_rank)):
        df = spark.createDataFrame(list(enumerate(counts, 1)), "m int, n bigint")
        out = with_dense_rank(with_share(df, "n", "part"), "n", "rank").orderBy("m").collect()
        assert [r.part for r in out] == shares
        assert [r.rank for r in out] == ranks
    core = [1775, 2997, 2221, 3454, 635]
    outer = [329, 829, 534, 840, 189]
    rows = [("core", i, n) for i, n in enumerate(core)] + [("outer", i, n) for i, n in enumerate(outer)]
    df = spark.createDataFrame(rows, "region string, b int, n bigint")
    out = with_share(df, "n", "part", within=["region"]).orderBy("region", "b").collect()
    assert [r.part for r in out] == [0.16, 0.27, 0.20, 0.31, 0.06, 0.12, 0.30, 0.20, 0.31, 0.07]


def test_seasonality_by_year_keeps_years_apart(spark):
    from listinglens.plans.seasonality import seasonality_by_year

    # Removed in the next year, removed in the same month, and still open.
    clean = _season_input(spark, [("2016-12-20", 20.0), ("2017-03-05", 3.5), ("2017-03-10", None)])
    rows = [(r.side, r.year, r.month, r.ads_amount, r.ads_part) for r in seasonality_by_year(clean).collect()]
    assert rows == [
        ("publication", 2016, "дек", 1, 1.0),
        ("publication", 2017, "мар", 2, 1.0),
        ("removal", 2017, "янв", 1, 0.5),
        ("removal", 2017, "мар", 1, 0.5),
    ]
