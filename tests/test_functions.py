import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import (combine_timestamp, concat_columns, conditional_value, rename_columns,
                                       select_alias, sentinel_to_null)
from paddock.functions.parsing import (decimal_or_null, decimal_or_zero, is_strict_decimal,
                                       is_strict_int32, lap_time_ms, strict_date)


def test_sentinel_to_null_touches_only_text_columns(spark):
    df = spark.createDataFrame([(1, "\\N", "a"), (None, "x", "\\N")], "n int, s string, t string")
    rows = sentinel_to_null(df).collect()
    assert [tuple(r) for r in rows] == [(1, None, "a"), (None, "x", None)]


def test_sentinel_to_null_under_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([(dt.date(2020, 1, 1), "\\N")], "d date, s string")
        assert sentinel_to_null(df).collect()[0].s is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_rename_ignores_case_and_missing_names(spark):
    df = spark.createDataFrame([(1, 2)], "qualifyId int, constructorRef int")
    out = rename_columns(df, {"constructorref": "constructo_ref", "qualifyingId": "qualify_id"})
    assert out.columns == ["qualifyId", "constructo_ref"]


def test_concat_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Silva"), ("Ana", None), (None, "Silva")], "f string, s string")
    assert [r[0] for r in df.select(concat_columns("f", "s")).collect()] == ["Ana Silva", None, None]


def test_combine_timestamp_reads_wall_clock_in_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2021-03-28", "15:00:00"), ("2021-03-28", None),
                                ("2021-03-28", "25:00:00"), ("bad", "15:00:00")], "d string, t string")
    expected = dt.datetime(2021, 3, 28, 15, 0, tzinfo=dt.timezone.utc)
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = df.select(F.unix_timestamp(combine_timestamp("d", "t")).alias("u")).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got[0].u == int(expected.timestamp())
        assert [r.u for r in got[1:]] == [None, None, None]


def test_combine_timestamp_in_session_zone_gives_different_instants(spark):
    df = spark.createDataFrame([("2021-03-28", "15:00:00")], "d string, t string")
    seen = set()
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            seen.add(df.select(F.unix_timestamp(combine_timestamp("d", "t", zone=None))).collect()[0][0])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(seen) == 2


def test_lap_time_ms(spark):
    texts = ["1:31.250", "0:59.999", "12:00.001", "1:60.000", "1:31.25", "\\N", "", None, "91.250"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lap_time_ms("t")).collect()]
    assert got == [91250, 59999, 720001, None, None, None, None, None, None]


def test_strict_checks(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("4.5",), (" 7",), ("2147483648",), ("abc",)], "t string")
    got = [(r[0], r[1]) for r in df.select(is_strict_int32("t"), is_strict_decimal("t")).collect()]
    assert got == [(True, True), (True, True), (False, True), (False, False), (False, True),
                   (False, False)]


def test_strict_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2021-02-29",), ("2020-2-01",), ("\\N",)], "t string")
    got = [r[0] for r in df.select(strict_date("t")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None]


def test_decimal_points(spark):
    df = spark.createDataFrame([("25",), ("4.5",), ("\\N",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(decimal_or_null("t"), decimal_or_zero("t")).collect()]
    assert got == [(25.0, 25.0), (4.5, 4.5), (None, 0.0), (None, 0.0)]


def test_numbers_and_lap_times_are_read_strictly(spark):
    texts = ["25", "4.5", "-3", "NaN", "25d", "25\n", "1e3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(decimal_or_zero("t"), is_strict_int32("t")).collect()]
    assert got == [(25.0, True), (4.5, False), (-3.0, True), *[(0.0, False)] * 6]
    laps = spark.createDataFrame([("1:23.456",), ("99999:00.000",), ("1:23.456\n",), ("9" * 40 + ":00.000",)], "t string")
    assert [r[0] for r in laps.select(lap_time_ms("t")).collect()] == [83456, None, None, None]


def test_select_alias_and_conditional_value(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 3, "b"), (3, None, "c")], "id int, position int, name string")
    assert select_alias(df, [("id", "key"), ("name", "name")]).columns == ["key", "name"]
    value = conditional_value(F.col("position") == 1, F.lit("win"), F.lit("other"))
    assert [r[0] for r in df.orderBy("id").select(value).collect()] == ["win", "other", "other"]
