"""Lap-by-lap and pit-stop analytics over the landing lap_times and pit_stops tables.

Lap rows equal in (raceId, driverId, lap) are copies and count once; pit-stop rows equal
in (raceId, driverId, stop) likewise.  Per-car work is partitioned by (race, car) and
per-race work by race: both groups are bounded by one race's length and field, so the
driver holding a tenth of all lap rows is spread over all of its races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAP_KEY = ["raceId", "driverId", "lap"]
STOP_KEY = ["raceId", "driverId", "stop"]


#: Lap rows that one task groups, on average.
TASK_LAPS = 1_000_000


def dealt_laps(lap_times: DataFrame, *keys: str) -> DataFrame:
    """Laps dealt out by ``keys``, to more tasks than the session's shuffle width if they are many.

    Everything that is then grouped by these keys and others needs no further shuffle, and
    what one task holds does not grow with the table.
    """
    width = int(lap_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lap_times.repartition(max(width, -(-lap_times.count() // TASK_LAPS)), *keys)


def unique_laps(lap_times: DataFrame) -> DataFrame:
    return lap_times.dropDuplicates(LAP_KEY)


def unique_stops(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.dropDuplicates(STOP_KEY)


def _ids() -> list:
    return [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]


def fastest_lap_per_race(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap of every race and the car(s) that drove it."""
    best = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("best_ms"))
    holders = (lap_times.join(best, "raceId")
               .where(F.col("milliseconds") == F.col("best_ms"))
               .groupBy("raceId", "driverId", "best_ms")
               .agg(F.min(F.struct("lap", "time")).alias("first")))
    return (holders.join(races.select("raceId", F.col("year").alias("race_year")), "raceId", "left")
            .select(*_ids(), "race_year", F.col("first.lap").alias("lap"), "best_ms",
                    F.col("first.time").alias("lap_time")))


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    """Laps driven, best, worst, mean, spread and total lap time per car and race."""
    ms = F.col("milliseconds")
    return (unique_laps(lap_times).groupBy("raceId", "driverId")
            .agg(F.count(F.lit(1)).alias("laps"), F.min(ms).alias("best_ms"),
                 F.max(ms).alias("worst_ms"), F.avg(ms).alias("mean_ms"),
                 F.coalesce(F.stddev_pop(ms), F.lit(0.0)).alias("stddev_ms"),
                 F.sum(ms.cast("bigint")).alias("total_ms"))
            .select(*_ids(), "laps", "best_ms", "worst_ms", "mean_ms", "stddev_ms",
                    "total_ms"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps led per car and race, with the first and last lap led."""
    return (lap_times.where(F.col("position") == 1).dropDuplicates(LAP_KEY)
            .groupBy("raceId", "driverId")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led"),
                 F.max("lap").alias("last_lap_led"))
            .select(*_ids(), "laps_led", "first_lap_led", "last_lap_led"))


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from lap to consecutive lap, per car and race."""
    # One shuffle on (race, car) serves both the de-duplication and the window.
    laps = dealt_laps(lap_times.select(*LAP_KEY, "position"), "raceId", "driverId").dropDuplicates(LAP_KEY)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    paired = (laps.withColumn("prev_lap", F.lag("lap").over(w))
              .withColumn("prev_pos", F.lag("position").over(w)))
    delta = F.when(F.col("prev_lap") == F.col("lap") - 1, F.col("prev_pos") - F.col("position"))
    return (paired.withColumn("delta", delta)
            .groupBy("raceId", "driverId")
            .agg(F.count_if(F.col("delta") != 0).alias("changes"),
                 F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0))
                  .cast("bigint").alias("places_gained"),
                 F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0))
                  .cast("bigint").alias("places_lost"),
                 F.min_by("position", "lap").alias("start_position"),
                 F.max_by("position", "lap").alias("end_position"))
            .select(*_ids(), "changes", "places_gained", "places_lost",
                    "start_position", "end_position"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.2) -> DataFrame:
    """Laps slower than ``factor`` times their race's median lap."""
    laps = unique_laps(lap_times)
    # percentile_disc gives the value at place ceil(n/2) of the sorted laps: a real lap.
    median = (laps.groupBy("raceId")
              .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)")
                   .cast("int").alias("median_ms")))
    return (laps.join(median, "raceId")
            .where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
            .select(*_ids(), "lap", "milliseconds", "median_ms",
                    (F.col("milliseconds") / F.col("median_ms")).alias("ratio")))


def top_laps_per_circuit(lap_times: DataFrame, races: DataFrame, top: int = 10) -> DataFrame:
    """The fastest laps ever driven at each circuit; ties at the cut are kept.

    The rank filter lets Spark insert a partial group limit before the shuffle, so each
    task sends only its own leading laps per circuit: the busiest circuit costs at most
    ``top`` rows (plus ties) per task, not its whole history.
    """
    laps = (unique_laps(lap_times)
            .join(races.select("raceId", F.col("circuitId").alias("circuit_id"),
                               F.col("year").alias("race_year")), "raceId")
            .where(F.col("circuit_id").isNotNull()))
    ranked = laps.withColumn("rank", F.rank().over(
        Window.partitionBy("circuit_id").orderBy("milliseconds")))
    return ranked.where(F.col("rank") <= top).select(
        "circuit_id", *_ids(), "lap", "milliseconds", "race_year", "rank")


def stint_lengths(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each car's race split into stints at its pit laps, with the stint's mean lap."""
    laps = unique_laps(lap_times).select("raceId", "driverId", "lap", "milliseconds")
    last = laps.groupBy("raceId", "driverId").agg(F.max("lap").alias("end_lap"))
    pit_ends = (unique_stops(pit_stops).select("raceId", "driverId", F.col("lap").alias("end_lap"))
                .join(last.withColumnRenamed("end_lap", "last"), ["raceId", "driverId"])
                .where(F.col("end_lap") <= F.col("last")).drop("last"))
    ends = pit_ends.unionByName(last).distinct()
    w = Window.partitionBy("raceId", "driverId").orderBy("end_lap")
    stints = (ends.withColumn("stint", F.row_number().over(w))
              .withColumn("first_lap", F.coalesce(F.lag("end_lap").over(w), F.lit(0)) + 1)
              .where(F.col("first_lap") <= F.col("end_lap")))
    means = (stints.join(laps, ["raceId", "driverId"])
             .where(F.col("lap").between(F.col("first_lap"), F.col("end_lap")))
             .groupBy("raceId", "driverId", "stint").agg(F.avg("milliseconds").alias("mean_ms")))
    return (stints.join(means, ["raceId", "driverId", "stint"], "left")
            .select(*_ids(), F.col("stint").cast("int").alias("stint"), "first_lap",
                    F.col("end_lap").alias("last_lap"),
                    (F.col("end_lap") - F.col("first_lap") + 1).alias("laps"), "mean_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and fastest stop time and the pit laps, per car and race."""
    return (unique_stops(pit_stops).groupBy("raceId", "driverId")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
                 F.min("milliseconds").alias("fastest_ms"),
                 F.array_sort(F.collect_list("lap")).alias("laps"))
            .select(*_ids(), "stops", "total_ms", "fastest_ms", "laps"))


def fastest_pit_stop_per_race(pit_stops: DataFrame) -> DataFrame:
    """The quickest pit stop(s) of every race."""
    stops = unique_stops(pit_stops)
    best = stops.groupBy("raceId").agg(F.min("milliseconds").alias("best_ms"))
    return (stops.join(best, "raceId").where(F.col("milliseconds") == F.col("best_ms"))
            .select(*_ids(), "stop", "lap", "best_ms"))


def lap_chart(lap_times: DataFrame) -> DataFrame:
    """Every car's running position lap by lap, as one list indexed by lap number."""
    grouped = (unique_laps(lap_times).groupBy("raceId", "driverId")
               .agg(F.count(F.lit(1)).alias("laps"), F.max("lap").alias("last"),
                    F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("by_lap")))
    positions = F.when(F.col("last") >= 1, F.transform(
        F.sequence(F.lit(1), F.col("last")), lambda k: F.element_at(F.col("by_lap"), k)
    )).otherwise(F.array().cast("array<int>"))
    return grouped.select(*_ids(), "laps", positions.alias("positions"))


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Each car's elapsed time and gap to the race leader at the end of every lap."""
    # Hash-partitioning on race once serves the de-duplication and both windows.
    # Elapsed time counts laps 1..k, so only laps numbered from 1 take part.
    laps = dealt_laps(lap_times.select(*LAP_KEY, "milliseconds"), "raceId").where(F.col("lap") >= 1).dropDuplicates(LAP_KEY)
    car = (Window.partitionBy("raceId", "driverId").orderBy("lap")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = (laps.withColumn("elapsed_ms", F.sum(F.col("milliseconds").cast("bigint")).over(car))
             .withColumn("seen", F.count(F.lit(1)).over(car))
             .where(F.col("seen") == F.col("lap")))
    leader = F.min("elapsed_ms").over(Window.partitionBy("raceId", "lap"))
    return timed.select(*_ids(), "lap", "elapsed_ms",
                        (F.col("elapsed_ms") - leader).alias("gap_ms"))


def pit_loss_by_circuit(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Race time that a pit stop costs at each circuit: stops measured and their median loss.

    A stop's loss is its lap and the next one, less two normal laps of the same car: the
    median of its laps without the first, pit laps and the laps after them.  A stop isn't
    measured if either lap is missing, if the next one has a stop too, or if the car has no
    normal lap.
    """
    pits = pit_stops.select("raceId", "driverId", "lap").distinct()
    marks = (pits.withColumn("pit", F.lit(True)).unionByName(
        pits.select("raceId", "driverId", (F.col("lap") + 1).alias("lap"), F.lit(False).alias("pit")))
        .groupBy(*LAP_KEY).agg(F.max("pit").alias("pit")))
    car = Window.partitionBy("raceId", "driverId")
    marked = (unique_laps(lap_times.select(*LAP_KEY, "milliseconds")).join(marks, LAP_KEY, "left")
              .withColumn("next", F.lead(F.struct("lap", "milliseconds", F.coalesce("pit", F.lit(False)).alias("pit")))
                          .over(car.orderBy("lap")))
              .withColumn("normal", F.median(F.when((F.col("lap") > 1) & F.col("pit").isNull(), F.col("milliseconds"))).over(car)))
    loss = F.col("milliseconds") + F.col("next.milliseconds") - 2 * F.col("normal")
    return (marked.where(F.col("pit") & ~F.col("next.pit") & (F.col("next.lap") == F.col("lap") + 1) & F.col("normal").isNotNull())
            .join(races.select("raceId", "circuitId"), "raceId")
            .groupBy(F.col("circuitId").alias("circuit_id"))
            .agg(F.count("*").alias("stops"), F.median(loss).alias("median_loss_ms")))


def lap_record_history(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Each circuit's lap records in turn: who set them, by how much, and which race broke them.

    A race sets a record if its fastest lap beats every lap of the circuit's earlier races;
    the circuit's first race with laps always does.  Of equally fast laps the earliest in the
    race counts, then the smallest driver id.  Laps meet within each task first, so the
    windows hold one row per race.
    """
    best = (lap_times.where(F.col("milliseconds").isNotNull()).groupBy("raceId")
            .agg(F.min(F.struct("milliseconds", "lap", "driverId")).alias("best")))
    order = Window.partitionBy("circuitId").orderBy("date", "raceId")
    before = F.min("best.milliseconds").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (best.join(races.select("raceId", "circuitId", "date").distinct(), "raceId")
            .withColumn("old_ms", before)
            .where(F.col("old_ms").isNull() | (F.col("best.milliseconds") < F.col("old_ms")))
            .select(F.col("circuitId").alias("circuit_id"), F.col("raceId").alias("race_id"),
                    F.col("best.driverId").alias("driver_id"), "best.lap", "best.milliseconds",
                    (F.col("old_ms") - F.col("best.milliseconds")).alias("gain_ms"),
                    F.lead("raceId").over(order).alias("broken_by_race_id")))


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Who passed whom on track, per race and ordered pair of cars: the laps with a pass and the first of them.

    A car passes another on a lap if it was behind at the end of the lap before and is ahead
    now.  Laps with a pit stop of either car, and the laps after them, don't count; nor do
    races without any recorded stop, where passes in the pits can't be told apart.  Missing
    laps aren't bridged.  Cars are compared within one lap of one race, so a group is never
    larger than the field.
    """
    stops = pit_stops.select(*LAP_KEY).distinct()
    near_stops = stops.unionByName(stops.withColumn("lap", F.col("lap") + 1))
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    moves = (unique_laps(lap_times.select(*LAP_KEY, "position"))
             .join(stops.select("raceId").distinct(), "raceId", "left_semi")
             .withColumn("last", F.lag(F.struct("lap", "position")).over(car))
             .where(F.col("last.lap") == F.col("lap") - 1)
             .select(*LAP_KEY, "position", F.col("last.position").alias("was"))
             .join(near_stops, LAP_KEY, "left_anti"))
    passed = moves.select("raceId", "lap", F.col("driverId").alias("passed_driver_id"),
                          F.col("position").alias("passed_position"), F.col("was").alias("passed_was"))
    return (moves.join(passed, ["raceId", "lap"])
            .where((F.col("was") > F.col("passed_was")) & (F.col("position") < F.col("passed_position")))
            .groupBy("raceId", "driverId", "passed_driver_id")
            .agg(F.count("*").alias("passes"), F.min("lap").alias("first_lap"))
            .select(*_ids(), "passed_driver_id", "passes", "first_lap"))
