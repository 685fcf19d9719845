"""Market questions on small made-up listings with NULLs and ties, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import ads, day, flats
from listinglens.plans import codes, segments
from listinglens.plans.cleaning import CLEAN_COLUMNS
from listinglens.plans.inventory import market_inventory
from listinglens.plans.seasonality import mean_drift, seasonal_price_level

SEEN_UNTIL = dt.date(2018, 12, 31)


def listings(n=400, seed=1):
    """Made-up cleaned listings with many ties, half of them in the core city."""
    rng = random.Random(seed)
    for i in range(n):
        published = dt.date(2015, 1, 1) + dt.timedelta(rng.randrange(1400))
        days = rng.choice([None, None, -1.0, 0.0, 30.0, 45.0, 45.0, 90.0, 90.25, 400.0])
        row = {"id": i, "city_id": rng.choice(["6X8I", "6X8I", "AAAA", None]), "type_id": "F8EM", "rooms": rng.choice([None, 0, 1, 2, 2])}
        area = rng.choice([30.0, 31.5, 40.0, 52.25, 80.0])
        yield row | {"total_area": area, "first_day_exposition": published, "days_exposition": days, "price_per_sqm": rng.choice([90.0, 100.0, 100.5, 250.75])}


@pytest.fixture(scope="module")
def clean(spark):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in CLEAN_COLUMNS)
    return spark.createDataFrame([tuple(row.get(name) for name, _ in CLEAN_COLUMNS) for row in listings()], schema).repartition(4)


def region(row):
    return "Санкт-Петербург" if row["city_id"] == "6X8I" else "ЛенОбл"


def test_inventory_fills_months_and_keeps_its_balance(spark):
    homes = [{"id": i, "city_id": "6X8I" if i < 5 else "X", "type_id": "F8EM" if i != 4 else "f8em"} for i in range(9)]
    published = [
        {"id": 0, "first_day_exposition": day("2016-01-31"), "days_exposition": 0.5}, {"id": 1, "first_day_exposition": day("2016-01-31"), "days_exposition": 1.0},
        {"id": 2, "first_day_exposition": day("2016-04-01"), "days_exposition": -1.0}, {"id": 3, "first_day_exposition": None, "days_exposition": 1.0},
        {"id": 4, "first_day_exposition": day("2015-01-01"), "days_exposition": 1.0}, {"id": 5, "first_day_exposition": day("2016-02-10"), "days_exposition": None},
    ]
    got = [tuple(r) for r in market_inventory(flats(spark, homes), ads(spark, [*published, published[0]])).collect()]
    months = [dt.date(2016, m, 1) for m in (1, 2, 3, 4)]
    core = [(2, 1, 1), (0, 1, 0), (0, 0, 0), (1, 1, 0)]
    outer = [(0, 0, 0), (1, 0, 1), (0, 0, 1), (0, 0, 1)]
    assert got == [("ЛенОбл", m, *n) for m, n in zip(months, outer, strict=True)] + [("Санкт-Петербург", m, *n) for m, n in zip(months, core, strict=True)]
    assert market_inventory(flats(spark, []), ads(spark, [])).collect() == []


def counted_reads(df, column):
    """``df`` and a counter of the times that a row's ``column`` was computed."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(value):
        reads.add(1)
        return value

    return df.withColumn(column, seen(column)), reads


def test_codes_are_repaired_only_where_one_valid_code_looks_alike(spark):
    # Mistyped codes, made up for the test: case, blanks and Cyrillic letters.
    cities = spark.createDataFrame([("6X8I", "a"), ("ABCD", "b"), ("abcd", "c"), ("T1", "d")], "city_id string, city string")
    types = spark.createDataFrame([("F8EM", "город")], "type_id string, type string")
    stored = ["6X8I", " 6x8і\t", "6Х8I", "abcd", "AbCd", "", None, "ZZ", "Т1", "т1 "]
    homes = flats(spark, [{"id": i, "city_id": c, "type_id": "f8em", "rooms": i} for i, c in enumerate(stored)])
    repaired = codes.repair_codes(homes, cities, types)
    got = {r["id"]: (r["city_id"], r["city_check"]) for r in codes.code_checks(repaired).collect()}
    core, other = ("6X8I", "repaired"), ("T1", "repaired")
    expected = [("6X8I", "valid"), core, core, ("abcd", "valid"), ("AbCd", "unknown"), ("", "unknown"), (None, "missing"), ("ZZ", "unknown"), other, other]
    assert got == dict(enumerate(expected))
    again = codes.repair_codes(repaired.select(homes.columns), cities, types)
    assert repaired.select(homes.columns).exceptAll(again.select(homes.columns)).isEmpty()
    assert {tuple(r) for r in codes.unknown_codes(repaired).collect()} == {("city_id", c, 1) for c in ("AbCd", "", "ZZ")}


def curve_of(rows):
    """Steps (days, at risk, removed, share) of listings given as (days, whether removed)."""
    share, steps = 1.0, []
    for days in sorted({d for d, gone in rows if gone}):
        at_risk, removed = sum(d >= days for d, _ in rows), sum(d == days and gone for d, gone in rows)
        share *= 1 - removed / at_risk
        steps.append((days, at_risk, removed, pytest.approx(share, abs=1e-12)))
    return steps


def test_segments_add_up_and_compare_with_the_next_wider_ones(clean):
    got = {tuple(r[:4]): r for r in segments.attractive_segments(clean).collect()}
    for fixed in range(8):
        keys = [k for k in got if [v != "any" for v in k[1:]] == [bool(fixed & bit) for bit in (1, 2, 4)]]
        assert sum(got[k]["ads_amount"] for k in keys) == 400
    for key, row in got.items():
        wider = [got[key[:i] + ("any",) + key[i + 1 :]] for i in (1, 2, 3) if key[i] != "any"]
        assert row["beats_wider"] == (all(row["fast_part"] > w["fast_part"] for w in wider) if wider else None)


def test_quarters_of_a_region_take_two_passes(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(rng.choice([region({"city_id": c}) for c in ("6X8I", "X")]), rng.choice([None, rng.lognormvariate(11, 0.6), 1e9]), float(rng.randrange(20, 200))) for _ in range(9000)]
    df = spark.createDataFrame(rows, "region string, price double, area double")
    passes, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda frame: passes.append(frame) or collect(frame))
    tiers = segments.quarter_tiers(df, {"price_tier": "price", "area_tier": "area"})
    assert len(passes) == 2
    for r in df.withColumns(tiers).dropDuplicates(["region", "price_tier", "area_tier"]).collect():
        for value, tier in ((1, r["price_tier"]), (2, r["area_tier"])):
            known = sorted(row[value] for row in rows if row[0] == r["region"] and row[value] is not None)
            limits = [known[math.ceil(q * len(known) / 4) - 1] for q in (1, 2, 3)]
            found = r["price"] if value == 1 else r["area"]
            assert tier == ("4" if found is None else str(1 + sum(found > limit for limit in limits)))


def test_price_levels_average_to_one(clean):
    sides = defaultdict(list)
    for row in seasonal_price_level(clean).collect():
        sides[row["side"]].append(row)
    for rows in sides.values():
        total = sum(row["ads_amount"] for row in rows)
        for level in ("raw_level", "like_level"):
            assert sum(row["ads_amount"] * row[level] for row in rows) / total == pytest.approx(1)
    assert sum(row["ads_amount"] for row in sides["publication"]) == 400


def test_double_means_stay_within_their_error(clean):
    rows = mean_drift(clean).collect()
    assert sum(row["sale_ads_amount"] for row in rows) == 400
    assert None in {row["sale_month"] for row in rows}
    for row in rows:
        for name in ("price", "area"):
            assert abs(row[f"{name}_drift"]) <= row["sale_ads_amount"] * 2**-52 * row[f"exact_{name}"] + 2e-8
