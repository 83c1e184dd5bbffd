"""Zone-level jobs: publishing, warehouse refresh, partial results refresh and the full
weekly refresh from a snapshot archive.

Each stage is a full overwrite of its outputs, so rerunning after a stop converges to the
same tables; a failing stage raises and no later stage runs, so published tables keep
their earlier contents.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import specs
from paddock.plans.curation import curate, curated_path, read_curated, refresh_curated, scan_landing
from paddock.plans.marts import presentation_path, refresh_presentation
from paddock.sources.archives import archive_expand
from paddock.sources.catalog import (external_partitioned_table, external_table, publish_table,
                                     sync_partitions, table_location)
from paddock.sources.files import replace_partitions


def publish_driver_standings(spark: SparkSession, presentation_dir: str, dataset: str) -> DataFrame:
    """Copy driver_standings unchanged into ``<dataset>.driver_standings``."""
    return publish_table(spark, presentation_path(presentation_dir, "driver_standings"),
                         f"{dataset}.driver_standings")


def publish_constructor_standings(spark: SparkSession, presentation_dir: str,
                                  dataset: str) -> DataFrame:
    """Copy constructor_standings unchanged into ``<dataset>.constructor_standings``."""
    return publish_table(spark, presentation_path(presentation_dir, "constructor_standings"),
                         f"{dataset}.constructor_standings")


def _plain(path: str) -> str:
    """A path without the local scheme, for comparison."""
    return re.sub("^file:/+", "/", path).rstrip("/")


def register_races(spark: SparkSession, curated_dir: str, dataset: str) -> DataFrame:
    """``<dataset>.races`` over the curated races folder, partitions in sync."""
    name = f"{dataset}.races"
    path = curated_path(curated_dir, specs.RACES)
    if spark.catalog.tableExists(name) and _plain(table_location(spark, name)) == _plain(path):
        return sync_partitions(spark, name)
    return external_partitioned_table(spark, name, path, ["race_year"])


def register_race_results(spark: SparkSession, presentation_dir: str, dataset: str) -> DataFrame:
    """``<dataset>.races_results`` over the race_results folder, with no copy."""
    return external_table(spark, f"{dataset}.races_results",
                          presentation_path(presentation_dir, "race_results"))


def refresh_warehouse(spark: SparkSession, curated_dir: str, presentation_dir: str,
                      dataset: str) -> DataFrame:
    """Republish both standings and bring the lake-backed catalog names up to date.

    Returns (table_name, row_count) with the rows each name answers after the run.
    """
    tables = {
        "driver_standings": publish_driver_standings(spark, presentation_dir, dataset),
        "constructor_standings": publish_constructor_standings(spark, presentation_dir, dataset),
        "races": register_races(spark, curated_dir, dataset),
        "races_results": register_race_results(spark, presentation_dir, dataset),
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_results_partitions(spark: SparkSession, snapshot_dir: str, curated_dir: str,
                               as_of: _dt.datetime | None = None) -> DataFrame:
    """Replace only the race partitions of curated results that a new snapshot holds.

    ``snapshot_dir`` is a landing folder with a results file.  Partitions of races absent
    from it keep their files (and their old ingestion dates) untouched.
    """
    new = curate(scan_landing(spark, snapshot_dir, specs.RESULTS), specs.RESULTS, as_of)
    replace_partitions(new, curated_path(curated_dir, specs.RESULTS), "race_id")
    return read_curated(spark, curated_dir, specs.RESULTS)


def publish_standings_outside(spark: SparkSession, presentation_dir: str, dataset: str, fmt: str,
                              options: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Replace ``<dataset>.driver_standings`` and ``<dataset>.constructor_standings`` through a connector.

    ``fmt`` names the connector and ``options`` holds its options per standings name.
    Returns both tables as the connector reads them back, under their ``table_name``.
    """
    read = {name: publish_table(spark, presentation_path(presentation_dir, name), f"{dataset}.{name}", fmt=fmt,
                                options=(options or {}).get(name))
            for name in ("driver_standings", "constructor_standings")}
    drivers, teams = (df.withColumn("table_name", F.lit(name)) for name, df in read.items())
    return drivers.unionByName(teams, allowMissingColumns=True).select(
        "table_name", "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins")


def _landing_root(manifest: DataFrame, landing_dir: str, marker: str) -> str:
    """The folder under ``landing_dir`` that holds the expanded landing files.

    All files that the curated zone is built from must be in this snapshot, side by side;
    else an earlier week's file would be read in a missing one's place.
    """
    found = (manifest.where(F.element_at(F.split("member", "/"), -1) == marker)
             .select("member").distinct().limit(2).collect())
    if len(found) != 1:
        raise FileNotFoundError(f"the snapshot must contain exactly one {marker}, found {len(found)}")
    sub = posixpath.dirname(found[0].member)
    needed = {posixpath.join(sub, spec.landing_file) for spec in specs.CURATED_ZONE}
    held = {row.member for row in manifest.where(F.col("member").isin(*needed)).select("member").distinct().collect()}
    if needed - held:
        raise FileNotFoundError(f"the snapshot lacks {sorted(needed - held)}")
    return f"{landing_dir.rstrip('/')}/{sub}" if sub else landing_dir


def full_refresh(spark: SparkSession, archives: str, lake_root: str, dataset: str,
                 as_of: _dt.datetime | None = None) -> DataFrame:
    """Snapshot archive to published standings, stopping at the first failing stage.

    Stages: expand the archive into ``<lake_root>/landing``, rebuild the curated zone,
    rebuild the presentation zone, publish both standings and refresh the catalog names.
    Returns the published ``<dataset>.driver_standings`` rows.
    """
    root = lake_root.rstrip("/")
    landing, curated, presentation = f"{root}/landing", f"{root}/curated", f"{root}/presentation"
    stamp = as_of or _dt.datetime.now(_dt.timezone.utc)
    manifest = archive_expand(spark, archives, landing)
    source = _landing_root(manifest, landing, specs.CIRCUITS.landing_file)
    refresh_curated(spark, source, curated, as_of=stamp).collect()
    refresh_presentation(spark, curated, presentation, as_of=stamp).collect()
    refresh_warehouse(spark, curated, presentation, dataset).collect()
    return spark.table(f"{dataset}.driver_standings")
