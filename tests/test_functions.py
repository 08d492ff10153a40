"""Column helpers whose meaning differs from Spark's defaults."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import dates, numeric, text
from carelake.functions.ordering import global_rank


# Names and values below are made up for the tests.


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_rates_round_half_up_and_truncate(spark):
    cases = [(2, 3, 66.67, 66.0), (1, 8, 12.5, 12.0), (1, 3, 33.33, 33.0), (0, 5, 0.0, 0.0), (5, 5, 100.0, 100.0),
             (1, 6, 16.67, 16.0), (1, 0, None, None)]
    for part, whole, exact, trunc in cases:
        assert _one(spark, numeric.exact_percent(F.lit(part), F.lit(whole), 2)) == exact
        assert _one(spark, numeric.truncated_percent(F.lit(part), F.lit(whole))) == trunc


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2,), (2,), (2,), (3,), (None,)], "r int")
    assert df.agg(numeric.round_half_up(numeric.exact_mean("r"), 1)).first()[0] == 2.3
    df = spark.createDataFrame([(1,), (2,), (2,), (2,)], "r int")  # mean 1.75
    assert df.agg(numeric.round_half_up(numeric.exact_mean("r"), 1)).first()[0] == 1.8


def test_full_name_keeps_separator_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ada", None), (None, "Lee"), (None, None), ("Ada", "Lee")], "f string, l string")
    got = [r.v for r in df.select(text.full_name("f", "l", " ").alias("v")).collect()]
    assert got == ["Ada ", " Lee", " ", "Ada Lee"]


def test_keywords_are_substrings(spark):
    df = spark.createDataFrame([("painless",), ("Pain",), ("no ACUTE",), (None,)], "t string")
    assert [r.v for r in df.select(text.contains_any("t", ["pain", "acute"]).alias("v")).collect()] == [
        True, False, False, None]
    assert [r.v for r in df.select(text.contains_any("t", ["pain", "acute"], True).alias("v")).collect()] == [
        True, True, True, None]


def test_iso_weekday_monday_to_sunday(spark):
    days = [dt.datetime(2024, 1, 1 + i, 23, 59) for i in range(7)]  # 2024-01-01 is a Monday
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    assert [r.v for r in df.select(dates.iso_weekday("ts").alias("v")).collect()] == [1, 2, 3, 4, 5, 6, 7]


def test_completed_years_and_anniversaries(spark):
    rows = [(dt.date(1976, 2, 29), dt.date(2026, 2, 28), 49), (dt.date(1976, 2, 29), dt.date(2026, 3, 1), 50),
            (dt.date(1974, 2, 1), dt.date(2024, 2, 1), 50), (dt.date(1974, 2, 2), dt.date(2024, 2, 1), 49)]
    df = spark.createDataFrame(rows, "b date, a date, want int")
    for r in df.select(dates.completed_years("b", F.col("a")).alias("got"), "want").collect():
        assert r.got == r.want
    strict = spark.createDataFrame([(dt.date(1974, 2, 1),), (dt.date(1974, 1, 31),), (dt.date(1972, 2, 29),)], "b date")
    got = [r.v for r in strict.select(dates.past_anniversary("b", F.lit(dt.date(2024, 2, 1)), 50).alias("v")).collect()]
    assert got == [False, True, True]
    leap = spark.createDataFrame([(dt.date(1972, 2, 29),)], "b date")
    assert leap.select(dates.past_anniversary("b", F.lit(dt.date(2022, 2, 28)), 50)).first()[0] is False
    assert leap.select(dates.past_anniversary("b", F.lit(dt.date(2022, 3, 1)), 50)).first()[0] is True


def test_global_rank_orders_nulls_first_and_numbers_ties(spark):
    rows = [(None, 1), (3, 2), (1, 3), (3, 4), (None, 5), (2, 6)] * 50
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    ranked = global_rank(df, [F.asc_nulls_first("k"), F.asc("v")], start=10).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(10, 310))
    ordered = [(r.k, r.v) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert ordered == sorted(((k, v) for k, v in [tuple(x) for x in rows]),
                             key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


def test_zone_free_literals_ignore_the_session_zone(spark):
    from carelake.functions.dates import ntz, timestamp_lit

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(ntz(dt.datetime(2025, 7, 1)).alias("a"),
                                        timestamp_lit("2025-07-01").alias("b")).first()
            assert row.a == row.b == dt.datetime(2025, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_range_ordering_splits_identical_rows_across_partitions(spark):
    from carelake.functions.ordering import range_ordered

    df = spark.createDataFrame([(1, "same")] * 3000 + [(i, "other") for i in range(3000)], "k int, v string")
    laid = range_ordered(df.repartition(4), [F.asc("k"), F.asc("v")], 6)
    parts = laid.where(F.col("v") == "same").select("_carelake_part").distinct().count()
    assert parts >= 3
    ranked = global_rank(df.repartition(4), [F.asc("k"), F.asc("v")], num_partitions=6)
    assert sorted(r["rank"] for r in ranked.select("rank").collect()) == list(range(1, 6001))


def test_anniversary_floor_bounds_the_exact_test(spark):
    from carelake.functions.dates import anniversary_floor

    assert anniversary_floor("2024-02-29", 50) == dt.date(1974, 2, 28)
    assert anniversary_floor("2024-02-29", 52) == dt.date(1972, 2, 29)
    assert anniversary_floor(dt.date(2025, 7, 1), 50) == dt.date(1975, 7, 1)
    assert anniversary_floor(None, 50) is None
    births = [dt.date(1970, 1, 1) + dt.timedelta(days=i) for i in range(0, 4000, 3)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    for as_of in (dt.date(2024, 2, 29), dt.date(2023, 3, 1), dt.date(2022, 2, 28)):
        floor = anniversary_floor(as_of, 50)
        bad = df.where(dates.past_anniversary("b", F.lit(as_of), 50) & (F.col("b") > F.lit(floor))).count()
        assert bad == 0
