"""Approximate percentiles, distinct counts and heavy hitters over lap and pit data.

The quantile and distinct-count jobs use fixed-size sketches per group, so the busiest
circuit or season costs the same memory as the quietest.  Counts reported as exact are
plain grouped counts, which combine map-side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.sketches import distinct_count, quantiles
from paddock.plans.common import with_season
from paddock.plans.laps import unique_laps, unique_stops


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              relative_error: float = 1e-3) -> DataFrame:
    """Per circuit: exact lap count and approximate median, 90th and 99th percentile."""
    laps = (unique_laps(lap_times).select("raceId", "milliseconds")
            .join(races.select("raceId", "circuitId"), "raceId")
            .where(F.col("circuitId").isNotNull()))
    q = quantiles("milliseconds", [0.5, 0.9, 0.99], relative_error)
    return (laps.groupBy(F.col("circuitId").alias("circuit_id"))
            .agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
            .select("circuit_id", "laps", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame,
                                       relative_sd: float = 0.01) -> DataFrame:
    """Per season: approximate distinct drivers and teams with results."""
    return (with_season(results.select("raceId", "driverId", "constructorId"), races)
            .groupBy("race_year")
            .agg(distinct_count("driverId", relative_sd).alias("drivers"),
                 distinct_count("constructorId", relative_sd).alias("teams")))


def approx_lap_heavy_hitters(lap_times: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``min_share`` of all lap rows, with their row counts.

    Per-driver counts combine map-side, so only one partial count per driver and task is
    shuffled; the total is a plain row count, which Parquet answers from file footers.
    """
    total = lap_times.count()
    counts = lap_times.groupBy(F.col("driverId").alias("driver_id")).agg(F.count(F.lit(1)).alias("laps"))
    return (counts.withColumn("share", F.col("laps") / F.lit(float(max(total, 1))))
            .where(F.col("share") >= F.lit(min_share)))


def approx_pit_duration_median(pit_stops: DataFrame, races: DataFrame,
                               relative_error: float = 1e-3) -> DataFrame:
    """Per season: exact stop count and approximate median and 95th percentile stop time."""
    stops = with_season(unique_stops(pit_stops).select("raceId", "milliseconds"), races)
    q = quantiles("milliseconds", [0.5, 0.95], relative_error)
    return (stops.groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("stops"), q.alias("q"))
            .select("race_year", "stops", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p95_ms")))
