"""What was known of each driver and team before every race, for models to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import is_win, unique_results


def _before(sums: DataFrame, *keys: str) -> DataFrame:
    """Totals per key and date turned into totals of all earlier dates.

    There is one row per key and day that was raced on, so even the history of a driver who
    is in every race stays as short as the calendar.
    """
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumns({name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
                             for name in sums.columns if name not in (*keys, "date", "latest")})


def prerace_form(results: DataFrame, races: DataFrame, recent: int = 5) -> DataFrame:
    """One row per result with the driver's and the team's record before that date.

    Results of the same date or later never count, so nothing of a race leaks into its row.
    ``recent_order`` is the mean finishing order of the driver's ``recent`` latest earlier
    results, by date, then raceId, then resultId; NULL without any.  Results of unknown
    races are left out, and repeated rows count once.
    """
    entries = unique_results(results).select("resultId", "raceId", "driverId", "constructorId", "position", "positionOrder").join(
        races.select("raceId", "date", "circuitId"), "raceId")
    out = F.count_if(F.col("position").isNull())
    place = F.struct("raceId", "resultId", "positionOrder")

    # As many dates as results are looked back on hold enough of them, each having one at least.
    lately = Window.partitionBy("driverId").orderBy("date").rowsBetween(-recent, -1)

    def last(places: Column) -> Column:
        return F.slice(F.reverse(places), 1, recent)

    drivers = entries.groupBy("driverId", "date").agg(
        F.count("*").alias("driver_entries"), F.count_if(is_win()).alias("driver_wins"), out.alias("driver_not_classified"),
        last(F.sort_array(F.collect_list(place))).alias("latest"))
    orders = last(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("date", "latest")).over(lately)),
                                        lambda day: F.reverse(day["latest"]))))
    mean = F.aggregate(orders, F.lit(0).cast("double"), lambda total, own: total + own["positionOrder"]) / F.nullif(F.size(orders), F.lit(0))
    drivers = _before(drivers, "driverId").withColumn("recent_order", mean).drop("latest")
    circuits = _before(entries.groupBy("driverId", "circuitId", "date").agg(F.count("*").alias("circuit_entries")), "driverId", "circuitId")
    teams = _before(entries.groupBy("constructorId", "date").agg(
        F.count("*").alias("team_entries"), out.alias("team_not_classified")), "constructorId")
    return (entries.join(drivers, ["driverId", "date"]).join(circuits, ["driverId", "circuitId", "date"]).join(teams, ["constructorId", "date"])
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), "driver_entries", "driver_wins",
                    "driver_not_classified", "recent_order", "circuit_entries", "team_entries", "team_not_classified"))
