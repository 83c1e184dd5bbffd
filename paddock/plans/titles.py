"""When championships were settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import points_value, unique_results


def title_deciders(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season the race after which nobody could catch the champion: (race_year, race_id, driver_id, lead, races_left).

    The title is settled once the champion leads by more than the season's best score in one
    race times the races still to come, run or not.  All columns but the season are NULL if
    no race settles it.  Only the final leader can have settled it, so one running total is
    held against the highest of all others, and no driver needs a row for races without points.
    """
    order = Window.partitionBy("year").orderBy("date", "raceId")
    calendar = races.select("year", "raceId", F.row_number().over(order).alias("place"),
                            F.count("*").over(Window.partitionBy("year")).alias("races"))
    scores = (unique_results(results).select("raceId", "driverId", points_value().alias("points")).join(calendar, "raceId")
              .groupBy("year", "raceId", "place", "races", "driverId").agg(F.sum("points").alias("points")))
    totals = scores.groupBy("year", "driverId").agg(F.sum("points").alias("total"), F.max("points").alias("best"))
    seasons = totals.groupBy("year").agg(F.max(F.struct("total", "driverId"))["driverId"].alias("champion"),
                                         F.max("best").alias("most"), F.count("*").alias("drivers"))
    so_far = Window.partitionBy("year", "driverId").orderBy("place")
    own = F.col("driverId") == F.col("champion")
    steps = (scores.withColumn("total", F.sum("points").over(so_far)).join(seasons, "year")
             .groupBy("year", "raceId", "place", "races", "champion", "most", "drivers")
             .agg(F.max(F.when(own, F.col("total"))).alias("own"), F.max(F.when(~own, F.col("total"))).alias("next")))
    until = Window.partitionBy("year").orderBy("place")
    lead = F.coalesce(F.max("own").over(until), F.lit(0.0)) - F.coalesce(F.max("next").over(until), F.lit(0.0))
    left = (F.col("races") - F.col("place")).cast("long")
    settled = (F.col("drivers") == 1) | (F.col("lead") > F.col("most") * F.col("races_left"))
    first = F.min(F.when(settled, F.struct("place", "raceId", "champion", "lead", "races_left")))
    return (steps.withColumn("lead", lead).withColumn("races_left", left).groupBy("year").agg(first.alias("first"))
            .select(F.col("year").alias("race_year"), F.col("first.raceId").alias("race_id"), F.col("first.champion").alias("driver_id"),
                    "first.lead", "first.races_left"))
