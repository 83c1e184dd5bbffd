"""Career, race-outcome and qualifying analytics over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import NULL_TOKEN, concat_columns
from paddock.functions.parsing import decimal_or_null, lap_time_ms, strict_date
from paddock.plans.common import is_win, points_value, season_results, unique_results


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Whole-career totals per driver id."""
    pos = F.col("position")
    return (season_results(results, races)
            .groupBy(F.col("driverId").alias("driver_id"))
            .agg(F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
                 F.count(F.lit(1)).alias("entries"), F.countDistinct("raceId").alias("races"),
                 F.count_if(pos == 1).alias("wins"), F.count_if(pos.between(1, 3)).alias("podiums"),
                 F.count_if(pos.isNull()).alias("not_classified"),
                 F.sum(points_value()).alias("total_points")))


def constructor_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Whole-history totals per team id; teams sharing a name stay apart."""
    return (season_results(results, races)
            .groupBy(F.col("constructorId").alias("constructor_id"))
            .agg(F.countDistinct("race_year").alias("seasons"), F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("driverId").alias("drivers"), F.count_if(is_win()).alias("wins"),
                 F.sum(points_value()).alias("total_points")))


def _number_in_order(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add 1, 2, 3, .. per ``key`` in ``order`` (text order on its first column).

    A key's rows are split into blocks by the first four characters of the first order
    column (the year of a yyyy-MM-dd date): a running count over each key's blocks gives
    the block's offset and a row number inside the block gives the rest.  No window holds
    more than one block of one key, so a key with a very long history is spread over many
    tasks instead of one.
    """
    blocked = df.withColumn("__block", F.coalesce(F.substring(F.col(order[0]), 1, 4), F.lit("")))
    sizes = blocked.groupBy(key, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(key).orderBy("__block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    inside = Window.partitionBy(key, "__block").orderBy(*order)
    return (blocked.join(offsets.drop("__n"), [key, "__block"])
            .withColumn(name, F.col("__off") + F.row_number().over(inside))
            .drop("__block", "__off"))


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's longest run of consecutive race entries that were all wins.

    Gaps and islands: number every entry of a driver in calendar order, number the winning
    entries again among themselves; consecutive wins share the difference of the two.
    """
    entries = (results.select("driverId", "raceId", "position")
               .join(races.select("raceId", "date"), "raceId")
               .groupBy("driverId", "raceId", "date")
               .agg(F.max((F.col("position") == 1).cast("int")).alias("won")))
    numbered = _number_in_order(entries, "driverId", ["date", "raceId"], "entry_no")
    wins = _number_in_order(numbered.where(F.col("won") == 1), "driverId", ["date", "raceId"], "win_no")
    streaks = (wins.withColumn("island", F.col("entry_no") - F.col("win_no"))
               .groupBy("driverId", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.min("entry_no").alias("first_no"),
                    F.min_by("raceId", "entry_no").alias("start_race")))
    # Longest first, earliest on ties: the minimum of (-length, first entry number).
    return (streaks.groupBy(F.col("driverId").alias("driver_id"))
            .agg(F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("first_no"),
                                 F.col("start_race"))).alias("best"),
                 F.sum("length").alias("total_wins"))
            .select("driver_id", (-F.col("best.neg_length")).cast("int").alias("longest_streak"),
                    F.col("best.start_race").alias("streak_start_race"), "total_wins"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season head-to-head record of drivers of the same team in the same races.

    A car is placed by its smallest positionOrder for the team in that race; teammates are
    matched by an equi-join on (race, team), a group no larger than one team's cars.
    """
    placed = (results.select("raceId", "driverId", "constructorId", "positionOrder")
              .where(F.col("constructorId").isNotNull())
              .join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
              .groupBy("race_year", "raceId", "constructorId", "driverId")
              .agg(F.min("positionOrder").alias("po")))
    a = placed.select("race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"),
                      F.col("po").alias("po_a"))
    b = placed.select("raceId", "constructorId", F.col("driverId").alias("driver_b"),
                      F.col("po").alias("po_b"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return (pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"),
                          "driver_a", "driver_b")
            .agg(F.count(F.lit(1)).alias("races"),
                 F.count_if(F.col("po_a") < F.col("po_b")).alias("a_ahead"),
                 F.count_if(F.col("po_b") < F.col("po_a")).alias("b_ahead")))


def grid_to_finish_gain(results: DataFrame) -> DataFrame:
    """Places gained from grid to classified finish; pit-lane starts left out."""
    return (unique_results(results)
            .where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gain")))


def circuit_history(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Per circuit: races hosted, first and last season and distinct race winners."""
    run = races.join(results.select("raceId"), "raceId", "left_semi")
    hosted = (run.groupBy("circuitId")
              .agg(F.count(F.lit(1)).alias("races_hosted"), F.min("year").alias("first_year"),
                   F.max("year").alias("last_year")))
    winners = (run.select("raceId", "circuitId")
               .join(results.where(is_win()).select("raceId", "driverId"), "raceId")
               .groupBy("circuitId").agg(F.countDistinct("driverId").alias("distinct_winners")))
    return (circuits.select("circuitId", "name")
            .join(hosted, "circuitId", "left").join(winners, "circuitId", "left")
            .select(F.col("circuitId").alias("circuit_id"), "name",
                    F.coalesce("races_hosted", F.lit(0)).alias("races_hosted"),
                    "first_year", "last_year",
                    F.coalesce("distinct_winners", F.lit(0)).alias("distinct_winners")))


def youngest_winners(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     top: int = 10) -> DataFrame:
    """The youngest race winners at their first win; ties at the cut are kept."""
    first_win = (results.where(is_win()).select("raceId", "driverId")
                 .join(races.select("raceId", strict_date("date").alias("day")), "raceId")
                 .where(F.col("day").isNotNull())
                 .groupBy("driverId").agg(F.min("day").alias("first_win_date")))
    dob = (drivers.groupBy("driverId")
           .agg(F.min("dob").alias("lo"), F.max("dob").alias("hi"),
                F.count_if(strict_date("dob").isNull()).alias("bad"))
           .where((F.col("bad") == 0) & (F.col("lo") == F.col("hi")))
           .select("driverId", strict_date("lo").alias("dob")))
    aged = (first_win.join(dob, "driverId")
            .withColumn("age_days", F.datediff("first_win_date", "dob")))
    ranked = aged.withColumn("rank", F.rank().over(Window.orderBy("age_days")))
    return ranked.where(F.col("rank") <= top).select(
        F.col("driverId").alias("driver_id"), "first_win_date", "dob", "age_days", "rank")


def winning_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Time gap between winner and runner-up where both were timed."""
    pos = F.col("position")
    top2 = results.where(pos.isin(1, 2)).select("raceId", "driverId", "position", "milliseconds").distinct()
    per_race = (top2.groupBy("raceId")
                .agg(F.countDistinct(F.when(pos == 1, F.col("driverId"))).alias("n1"),
                     F.countDistinct(F.when(pos == 2, F.col("driverId"))).alias("n2"),
                     F.count_if(F.col("milliseconds").isNull()).alias("untimed"),
                     F.min(F.when(pos == 1, F.col("driverId"))).alias("winner_id"),
                     F.min(F.when(pos == 2, F.col("driverId"))).alias("runner_up_id"),
                     F.min(F.when(pos == 1, F.col("milliseconds"))).alias("ms1"),
                     F.min(F.when(pos == 2, F.col("milliseconds"))).alias("ms2"))
                .where((F.col("n1") == 1) & (F.col("n2") == 1) & (F.col("untimed") == 0)))
    return (per_race.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
            .select(F.col("raceId").alias("race_id"), "race_year", "winner_id", "runner_up_id",
                    (F.col("ms2") - F.col("ms1")).alias("margin_ms")))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """The three qualifying times in milliseconds and each car's best session."""
    q = qualifying.dropDuplicates(["qualifyId"]).select(
        "qualifyId", "raceId", "driverId", lap_time_ms("q1").alias("q1_ms"),
        lap_time_ms("q2").alias("q2_ms"), lap_time_ms("q3").alias("q3_ms"))
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    session = (F.when(F.col("q1_ms") == best, 1).when(F.col("q2_ms") == best, 2)
               .when(F.col("q3_ms") == best, 3))
    return q.select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "q1_ms", "q2_ms", "q3_ms",
                    best.alias("best_ms"), session.alias("best_session"))


def qualifying_vs_result(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying place against grid slot and finishing order per car and race."""
    q = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("quali_position"))
    r = results.groupBy("raceId", "driverId").agg(F.min("grid").alias("grid"),
                                                  F.min("positionOrder").alias("position_order"))
    return (q.join(r, ["raceId", "driverId"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "quali_position", "grid", "position_order",
                    (F.col("quali_position") - F.col("position_order")).alias("finish_vs_quali")))


def race_and_sprint_entries(results: DataFrame, sprint_results: DataFrame) -> DataFrame:
    """All grand-prix and sprint entries in one table with a session marker."""
    cols = ["race_id", "driver_id", "constructor_id", "grid", "position", "position_order", "laps"]

    def shape(df: DataFrame, session: str, points) -> DataFrame:
        return unique_results(df).select(
            F.lit(session).alias("session"), F.col("resultId").alias("result_id"),
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
            F.col("constructorId").alias("constructor_id"), "grid", "position",
            F.col("positionOrder").alias("position_order"), "laps", points.alias("points"))

    return (shape(results, "race", decimal_or_null("points"))
            .unionByName(shape(sprint_results, "sprint", F.col("points").cast("double"))))


def drivers_clean_dimension(drivers: DataFrame) -> DataFrame:
    """One clean row per driver id from the dirty drivers file.

    Text is stripped and the missing-value token or empty text becomes NULL; each column
    then takes the value held by most of the id's rows (smallest on ties, NULLs ignored).
    """
    def clean(c: str):
        t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
        return F.when(t.isNull() | (t == "") | (t == NULL_TOKEN), F.lit(None)).otherwise(t)

    def mode(c):
        return F.mode(c, deterministic=True)

    merged = (drivers.groupBy(F.col("driverId").alias("driver_id"))
              .agg(mode(clean("driverRef")).alias("driver_ref"),
                   mode(F.col("number")).alias("number"),
                   mode(clean("code")).alias("code"),
                   mode(clean("forename")).alias("forename"),
                   mode(clean("surname")).alias("surname"),
                   mode(clean("dob")).alias("dob_text"),
                   mode(F.lower(clean("nationality"))).alias("nationality"),
                   F.count(F.lit(1)).alias("rows_merged")))
    full = F.coalesce(concat_columns("forename", "surname"), F.col("forename"), F.col("surname"))
    return merged.select("driver_id", "driver_ref", "number", "code", full.alias("full_name"),
                         strict_date("dob_text").alias("dob"), "nationality", "rows_merged")
