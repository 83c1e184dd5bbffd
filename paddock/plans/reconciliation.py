"""Why the published season points differ from the points really scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.parsing import is_strict_int32
from paddock.plans.common import points_value, unique_results, with_season


def standings_reconciliation(results: DataFrame, sprint_results: DataFrame, races: DataFrame, circuits: DataFrame,
                             drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Scored and published points per season and driver id, and the four causes of their difference.

    published = scored - sprint - unread - unmatched + repeated: sprints are not published,
    curation reads points such as 4.5 as missing, results without a known circuit, driver or
    team drop out of the wide table, and repeated results or drivers count several times.
    """
    # Copies are counted before the joins, so each result is joined once.
    entries = results.groupBy("resultId", "raceId", "driverId", "constructorId", "points").agg(F.count("*").alias("published"))
    entries = entries.join(races.select("raceId", F.col("year").alias("race_year"), "circuitId"), "raceId")
    for table, key in ((circuits, "circuitId"), (drivers, "driverId"), (constructors, "constructorId")):
        entries = (entries.join(table.groupBy(key).agg(F.count("*").alias("rows")), key, "left")
                   .withColumn("published", F.col("published") * F.coalesce("rows", F.lit(0))).drop("rows"))
    whole, times, none = F.when(is_strict_int32("points"), points_value()), F.col("published"), F.lit(0.0)
    races_scored = entries.select(
        "race_year", "driverId", points_value().alias("scored"), F.coalesce(whole * times, none).alias("published"), none.alias("sprint"),
        F.when(whole.isNull(), points_value()).otherwise(none).alias("unread"),
        F.when(times == 0, F.coalesce(whole, none)).otherwise(none).alias("unmatched"),
        F.when(times > 1, F.coalesce(whole * (times - 1), none)).otherwise(none).alias("repeated"))
    scored = points_value(F.col("points").cast("string"))
    sprints = with_season(unique_results(sprint_results), races).select(
        "race_year", "driverId", scored.alias("scored"), none.alias("published"), scored.alias("sprint"),
        *[none.alias(name) for name in ("unread", "unmatched", "repeated")])
    return (races_scored.unionByName(sprints).groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.sum("scored").alias("scored_points"), F.sum("published").cast("long").alias("published_points"),
                 *[F.sum(name).alias(f"{name}_points") for name in ("sprint", "unread", "unmatched", "repeated")]))
