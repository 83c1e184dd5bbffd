"""Season-level analytics over the landing results, races and qualifying tables.

Every job counts each distinct resultId once (repeated rows are copies), takes the season
from the result's race and leaves out results whose race is missing.  Grouped measures
use one aggregate with map-side partial aggregation; rankings are windows partitioned by
season, whose size is bounded by the entrants of one season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import concat_columns
from paddock.functions.parsing import strict_date
from paddock.plans.common import (is_win, points_value, season_results, unique_results,
                                  with_season)

# Points by finishing position used when rescoring seasons (1st place first).
DEFAULT_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def _championship(results: DataFrame, races: DataFrame, key: str, out_key: str) -> DataFrame:
    totals = (season_results(results, races)
              .groupBy("race_year", key)
              .agg(F.sum(points_value()).alias("total_points"),
                   F.count_if(is_win()).alias("wins")))
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    return totals.select("race_year", F.col(key).alias(out_key), "total_points", "wins",
                         F.rank().over(w).alias("championship_position"))


def driver_championship_table(results: DataFrame, races: DataFrame) -> DataFrame:
    """Ranked season table per driver id, fractional points counted; ties share a place."""
    return _championship(results, races, "driverId", "driver_id")


def constructor_championship_table(results: DataFrame, races: DataFrame) -> DataFrame:
    """Ranked season table per team id; teams sharing a name stay apart."""
    return _championship(results, races, "constructorId", "constructor_id")


def season_champions(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each season's champion(s), with name and the team in which most points were scored.

    One aggregate per (season, driver, team) feeds both the championship totals and the
    choice of team, so the results are scanned and shuffled once.
    """
    by_team = (season_results(results, races)
               .groupBy("race_year", F.col("driverId").alias("driver_id"), "constructorId")
               .agg(F.sum(points_value()).alias("pts"), F.count_if(is_win()).alias("w")))
    totals = (by_team.groupBy("race_year", "driver_id")
              .agg(F.sum("pts").alias("total_points"), F.sum("w").alias("wins"),
                   # Most points first, smaller team id on ties: the minimum of (-points, id).
                   F.min(F.struct(-F.col("pts"), F.col("constructorId"))).alias("best")))
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    champs = (totals.withColumn("championship_position", F.rank().over(w))
              .where(F.col("championship_position") == 1))
    names = (drivers.groupBy(F.col("driverId").alias("driver_id"))
             .agg(F.min(concat_columns("forename", "surname")).alias("driver_name")))
    return (champs.join(names, "driver_id", "left")
            .select("race_year", "driver_id", "driver_name",
                    F.col("best.constructorId").alias("team_id"), "total_points", "wins"))


def driver_points_with_sprints(results: DataFrame, sprint_results: DataFrame,
                               races: DataFrame) -> DataFrame:
    """Season points per driver from grand-prix and sprint results together."""
    gp = season_results(results, races).select(
        "race_year", "driverId", points_value().alias("race_pts"), F.lit(0.0).alias("sprint_pts"))
    sp = season_results(sprint_results, races).select(
        "race_year", "driverId", F.lit(0.0).alias("race_pts"),
        F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("sprint_pts"))
    return (gp.unionByName(sp).groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.sum("race_pts").alias("race_points"), F.sum("sprint_pts").alias("sprint_points"))
            .withColumn("total_points", F.col("race_points") + F.col("sprint_points")))


def rescored_standings(results: DataFrame, races: DataFrame,
                       scale: Sequence[int] = DEFAULT_SCALE) -> DataFrame:
    """Season points recomputed from finishing positions under one scoring scale."""
    table = F.array(*[F.lit(int(p)) for p in scale])
    pos = F.col("position")
    earned = F.when(pos.between(1, len(scale)), F.element_at(table, pos)).otherwise(F.lit(0))
    totals = (season_results(results, races)
              .groupBy("race_year", F.col("driverId").alias("driver_id"))
              .agg(F.sum(earned.cast("bigint")).alias("points"), F.count_if(is_win()).alias("wins")))
    w = Window.partitionBy("race_year").orderBy(F.desc("points"), F.desc("wins"))
    return totals.withColumn("rank", F.rank().over(w))


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points per driver, race by race in calendar order."""
    per_race = (unique_results(results)
                .join(races.select("raceId", F.col("year").alias("race_year"),
                                   F.col("date").alias("race_date")), "raceId")
                .groupBy("raceId", "driverId", "race_year", "race_date")
                .agg(F.sum(points_value()).alias("race_points")))
    w = (Window.partitionBy("race_year", "driverId").orderBy("race_date", "raceId")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                           "race_year", "race_date", "race_points",
                           F.sum("race_points").over(w).alias("cumulative_points"))


def season_calendar(races: DataFrame, results: DataFrame) -> DataFrame:
    """Per season: calendar size, races run, first and last dates and circuits used."""
    run = results.select("raceId").distinct().withColumn("was_run", F.lit(True))
    day = strict_date("date")
    return (races.join(run, "raceId", "left")
            .groupBy(F.col("year").alias("race_year"))
            .agg(F.count(F.lit(1)).alias("races"),
                 F.count_if(F.col("was_run").isNotNull()).alias("races_run"),
                 F.min(day).alias("first_date"), F.max(day).alias("last_date"),
                 F.countDistinct("circuitId").alias("circuits")))


def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """The winner of every race run, with team, grid slot and winning time."""
    return (results.where(is_win())
            .groupBy("raceId", "driverId", "constructorId")
            .agg(F.min("grid").alias("grid"), F.min("milliseconds").alias("winning_ms"))
            .join(races.select("raceId", F.col("year").alias("race_year"),
                               F.col("date").alias("race_date")), "raceId")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    F.col("constructorId").alias("constructor_id"), "race_year", "race_date",
                    "grid", "winning_ms"))


def podium_counts(results: DataFrame, races: DataFrame) -> DataFrame:
    """Podium finishes per driver and season, split by place."""
    pos = F.col("position")
    return (season_results(results, races).where(pos.between(1, 3))
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count_if(pos == 1).alias("firsts"), F.count_if(pos == 2).alias("seconds"),
                 F.count_if(pos == 3).alias("thirds"))
            .withColumn("podiums", F.col("firsts") + F.col("seconds") + F.col("thirds")))


def pole_positions(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Pole positions per driver and season from qualifying."""
    return (with_season(qualifying.dropDuplicates(["qualifyId"]), races)
            .where(F.col("position") == 1)
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("poles"), F.countDistinct("raceId").alias("pole_races")))


def standings_rollup(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season points at season, season-and-team and season-team-driver level in one table."""
    rolled = (season_results(results, races)
              .rollup("race_year", "constructorId", "driverId")
              .agg(F.sum(points_value()).alias("total_points"),
                   F.count(F.lit(1)).alias("results"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "driver").when(F.col("gid") == 1, "team")
             .when(F.col("gid") == 3, "season"))
    return (rolled.where(F.col("gid").isin(0, 1, 3))
            .select(level.alias("level"), "race_year",
                    F.col("constructorId").alias("constructor_id"),
                    F.col("driverId").alias("driver_id"), "total_points", "results"))


def nationality_points(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Season points per driver nationality, spellings made comparable."""
    text = F.regexp_replace(F.col("nationality"), r"^\s+|\s+$", "")
    norm = (F.when(text.isNull() | (text == "") | (text == "\\N"), F.lit("unknown"))
            .otherwise(F.lower(text)))
    nat = drivers.groupBy("driverId").agg(F.min(norm).alias("nat"))
    return (season_results(results, races).join(nat, "driverId", "left")
            .withColumn("nationality", F.coalesce("nat", F.lit("unknown")))
            .groupBy("race_year", "nationality")
            .agg(F.countDistinct("driverId").alias("drivers"),
                 F.sum(points_value()).alias("total_points"),
                 F.count_if(is_win()).alias("wins")))


def season_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's share of all points scored in its season."""
    team = (season_results(results, races)
            .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
            .agg(F.sum(points_value()).alias("team_points")))
    season = F.sum("team_points").over(Window.partitionBy("race_year"))
    return (team.withColumn("season_points", season)
            .withColumn("share", F.when(F.col("season_points") != 0,
                                        F.col("team_points") / F.col("season_points"))))


def result_status_counts(results: DataFrame, races: DataFrame, statuses: DataFrame) -> DataFrame:
    """Results per season and finishing status, with the status text restored."""
    counts = (season_results(results, races)
              .join(statuses.select("statusId", "status"), "statusId", "left")
              .groupBy("race_year", "status")
              .agg(F.count(F.lit(1)).alias("results")))
    total = F.sum("results").over(Window.partitionBy("race_year"))
    return counts.withColumn("share", F.col("results") / total)


def pole_to_win_conversion(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, how often the car starting first went on to win."""
    per_race = (results.where(F.col("grid") == 1)
                .groupBy("raceId")
                .agg(F.max((F.col("position") == 1).cast("int")).alias("won")))
    return (with_season(per_race, races).groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("pole_races"),
                 F.sum(F.coalesce("won", F.lit(0))).cast("bigint").alias("pole_wins"))
            .withColumn("conversion", F.col("pole_wins") / F.col("pole_races")))


def dnf_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each team's season entries that were not classified."""
    return (season_results(results, races)
            .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("position").isNull()).alias("not_classified"))
            .withColumn("rate", F.col("not_classified") / F.col("entries")))


def sprint_standings(sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Season sprint-race record per driver id: sprints, points, wins and retirements.

    Each distinct sprint resultId counts once; rows whose race is missing are left out; a
    NULL points cell counts 0.
    """
    return (season_results(sprint_results, races)
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("sprints"),
                 F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("sprint_points"),
                 F.count_if(is_win()).alias("sprint_wins"),
                 F.count_if(F.col("position").isNull()).alias("not_classified")))
