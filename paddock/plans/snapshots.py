"""What a new snapshot of the landing tables changed, row by row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns that tell the rows of a table apart.
KEYS = {
    "results": ["resultId"],
    "sprint_results": ["resultId"],
    "qualifying": ["qualifyId"],
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
}


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that differs: (old, new, change, changed_columns) beside the keys.

    ``change`` is added, removed or changed.  Rows with equal keys count as copies; of
    copies that differ the largest by their columns' values counts, in both tables alike.
    NULL equals only NULL and text is compared exactly.  Every row is shuffled once, as it
    is: grouping before the shuffle would sort all rows there without making them fewer.
    """
    values = [name for name in new.columns if name not in keys]
    whole = F.struct(*[F.col(name) for name in values])
    sides = old.select(*keys, F.lit(False).alias("is_new"), whole.alias("row")).unionByName(
        new.select(*keys, F.lit(True).alias("is_new"), whole.alias("row")))
    met = sides.repartition(*keys).groupBy(*keys).agg(F.max(F.when(~F.col("is_new"), F.col("row"))).alias("old"),
                                   F.max(F.when(F.col("is_new"), F.col("row"))).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), F.lit(name)) for name in sorted(values)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (met.withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def snapshot_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Every added, removed or corrected row of the tables in ``KEYS``: (table_name, row_key, race_id, change, changed_columns).

    ``row_key`` joins the numbers of the key by slashes.
    """
    def report(table: str, keys: list[str]) -> DataFrame:
        race = F.col("raceId") if "raceId" in keys else F.coalesce("new.raceId", "old.raceId")
        return changed_rows(old[table], new[table], keys).select(
            F.lit(table).alias("table_name"), F.concat_ws("/", *keys).alias("row_key"), race.alias("race_id"), "change", "changed_columns")
    return reduce(DataFrame.unionByName, [report(table, keys) for table, keys in KEYS.items()])
