"""Curated zone to presentation tables: the wide race-results table and both standings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import audit_timestamp
from paddock.operators.relational import lookup_join, standings
from paddock.plans import specs
from paddock.plans.curation import read_curated
from paddock.sources.files import parquet_overwrite, parquet_scan

RACE_RESULTS_COLUMNS = ("race_year", "race_name", "race_date", "circuit_location",
                        "driver_name", "driver_number", "driver_nationality", "team", "grid",
                        "position", "fastest_lap", "race_time", "points", "created_date")
#: What the wide table takes from the curated results.
RESULT_COLUMNS = ("race_id", "driver_id", "constructor_id", "grid", "position", "fastest_lap", "time", "points")


def _joined(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
            constructors: DataFrame) -> DataFrame:
    # Narrow every input to the columns the wide table needs, then join the two small
    # dimensions first so the fact table is joined against one already-resolved race table.
    race_circuits = lookup_join(
        races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id"),
        circuits.select("circuit_id", F.col("location").alias("circuit_location")),
        "circuit_id")
    fact = results.select(*RESULT_COLUMNS).withColumnRenamed("time", "race_time")
    out = lookup_join(fact, race_circuits.drop("circuit_id"), "race_id")
    out = lookup_join(out, drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality")), "driver_id")
    return lookup_join(out, constructors.select("constructor_id", F.col("name").alias("team")),
                       "constructor_id")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One 14-column row per result joined (inner) to its race, circuit, driver and team."""
    return _joined(results, races, circuits, drivers, constructors).select(
        *RACE_RESULTS_COLUMNS[:-1], audit_timestamp(as_of).alias("created_date"))


def race_results_with_ids(results: DataFrame, races: DataFrame, circuits: DataFrame,
                          drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The wide table with race, driver and team ids kept, for grouping by id."""
    return _joined(results, races, circuits, drivers, constructors).select(
        "race_id", "driver_id", "constructor_id", "race_year", "race_name", "race_date",
        "driver_name", "team", "grid", "position", "points")


def driver_standings(wide: DataFrame) -> DataFrame:
    """Season points and wins per driver name, nationality and team (unranked)."""
    return standings(wide, ["race_year", "driver_name", "driver_nationality", "team"])


def constructor_standings(wide: DataFrame) -> DataFrame:
    """Season points and wins per team name (unranked)."""
    return standings(wide, ["race_year", "team"])


def read_curated_inputs(spark: SparkSession, curated_dir: str) -> list[DataFrame]:
    """The five curated tables the wide table joins, partition columns restored; of the results only what it takes."""
    return [read_curated(spark, curated_dir, specs.RESULTS, RESULT_COLUMNS),
            *(read_curated(spark, curated_dir, s)
              for s in (specs.RACES, specs.CIRCUITS, specs.DRIVERS, specs.CONSTRUCTORS))]


def presentation_path(presentation_dir: str, table: str) -> str:
    return f"{presentation_dir.rstrip('/')}/{table}"


def refresh_presentation(spark: SparkSession, curated_dir: str, presentation_dir: str,
                         as_of: _dt.datetime | None = None) -> DataFrame:
    """Rebuild race_results, then both standings from the written race_results rows.

    The five-table join runs once: the standings aggregate the Parquet table just written,
    not a second copy of the join.  Returns (table_name, row_count) per written table.
    """
    wide = race_results(*read_curated_inputs(spark, curated_dir), as_of=as_of)
    rr_path = presentation_path(presentation_dir, "race_results")
    parquet_overwrite(wide, rr_path)
    written = parquet_scan(spark, rr_path, wide.schema)
    counts = [("race_results", written.count())]
    for name, build in (("driver_standings", driver_standings),
                        ("constructor_standings", constructor_standings)):
        path = presentation_path(presentation_dir, name)
        out = build(written)
        parquet_overwrite(out, path)
        counts.append((name, parquet_scan(spark, path, out.schema).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
