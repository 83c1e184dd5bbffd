"""Data-quality reports over the landing tables.

Each report is a handful of aggregates: a typed-cell audit, reference checks done as
anti-joins against distinct parent keys, duplicate detection by grouping on whole rows,
and a quarantine split that tags every failing row with its reasons.  Child values are
pre-aggregated before they meet their parents, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.parsing import INT_PATTERN, is_missing, is_strict_decimal, is_strict_int32, strict_date

# Landing cells the declared schemas read as a narrower type: (table, column, declared type).
TYPED_CELLS = (
    ("results", "positionText", "int"),
    ("results", "points", "int"),
    ("results", "fastestLapSpeed", "float"),
    ("drivers", "code", "int"),
    ("pit_stops", "duration", "float"),
    ("races", "fp1_date", "date"),
    ("races", "fp2_date", "date"),
    ("races", "fp3_date", "date"),
    ("races", "quali_date", "date"),
    ("races", "sprint_date", "date"),
)

# References between landing tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("races", "year", "seasons", "year"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("sprint_results", "raceId", "races", "raceId"),
    ("sprint_results", "driverId", "drivers", "driverId"),
    ("sprint_results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "statuses", "statusId"),
    ("sprint_results", "statusId", "statuses", "statusId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
)

# Natural key of every landing table.
NATURAL_KEYS = (
    ("circuits", ("circuitId",)),
    ("constructors", ("constructorId",)),
    ("drivers", ("driverId",)),
    ("races", ("raceId",)),
    ("results", ("resultId",)),
    ("sprint_results", ("resultId",)),
    ("qualifying", ("qualifyId",)),
    ("lap_times", ("raceId", "driverId", "lap")),
    ("pit_stops", ("raceId", "driverId", "stop")),
    ("statuses", ("statusId",)),
    ("seasons", ("year",)),
)


def _valid(text: Column, declared: str) -> Column:
    if declared == "int":
        return is_strict_int32(text)
    if declared == "float":
        return is_strict_decimal(text)
    if declared == "date":
        return strict_date(text).isNotNull()
    raise ValueError(f"unknown declared type {declared!r}")


def landing_type_audit(tables: Mapping[str, DataFrame], cells=TYPED_CELLS) -> DataFrame:
    """Per listed column: cells a typed read silently turns into NULL, and missing cells.

    Each table is scanned once, with one aggregate holding all of its columns' counts.
    """
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, declared in cells:
        by_table.setdefault(table, []).append((column, declared))
    for table, cols in by_table.items():
        aggs, rows = [], []
        for i, (column, declared) in enumerate(cols):
            c = F.col(column)
            aggs.append(F.count_if(~is_missing(c) & ~F.coalesce(_valid(c, declared), F.lit(False)))
                        .alias(f"bad{i}"))
            aggs.append(F.count_if(is_missing(c)).alias(f"null{i}"))
            rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 F.lit(declared).alias("declared_type"),
                                 F.col(f"bad{i}").alias("bad_cells"),
                                 F.col(f"null{i}").alias("null_cells")))
        parts.append(tables[table].agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def referential_integrity_report(tables: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: child rows with a NULL value and rows pointing at a missing parent.

    Each child table is read once: its reference columns are unpivoted into (reference,
    value) pairs and counted per value with map-side combining.  All parent keys are
    gathered into one distinct (parent, value) table, so a single join marks the orphans.
    """
    def ref_struct(child, ccol, parent, pcol, value):
        return F.struct(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                        F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
                        value.cast("bigint").alias("v"))

    by_child: dict[str, list] = {}
    for ref in references:
        by_child.setdefault(ref[0], []).append(ref)
    pairs = [tables[child].select(F.inline(F.array(*[ref_struct(*r, F.col(r[1])) for r in refs])))
             for child, refs in by_child.items()]
    counts = (reduce(DataFrame.unionByName, pairs)
              .groupBy("child_table", "child_column", "parent_table", "parent_column", "v")
              .agg(F.count(F.lit(1)).alias("n")))
    parents = sorted({(r[2], r[3]) for r in references})
    keys = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("parent_table"), F.lit(c).alias("parent_column"),
                         F.col(c).cast("bigint").alias("v")).where(F.col("v").isNotNull())
        for p, c in parents]).distinct().withColumn("found", F.lit(True))
    marked = counts.join(keys, ["parent_table", "parent_column", "v"], "left")
    orphan = F.col("v").isNotNull() & F.col("found").isNull()
    # One zero row per reference keeps references whose child table is empty.
    zeros = (counts.sparkSession.range(1)
             .select(F.inline(F.array(*[ref_struct(*r, F.lit(None)) for r in references])))
             .select("*", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("boolean").alias("found")))
    keys_cols = ["child_table", "child_column", "parent_table", "parent_column"]
    return (marked.unionByName(zeros)
            .groupBy(*keys_cols)
            .agg(F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
                 F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                 F.count(F.when(orphan, F.lit(1))).alias("orphan_values")))


def duplicate_key_report(tables: Mapping[str, DataFrame], keys=NATURAL_KEYS) -> DataFrame:
    """Per table: repeated rows and keys held by more than one distinct row.

    Rows are grouped on all columns (NULL equal to NULL) with their multiplicity, then
    the distinct rows are grouped on the key: two aggregates, each with partial combine.
    """
    parts = []
    for table, key in keys:
        df = tables[table]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("variants"),
                                         F.sum("__copies").alias("copies"))
        stats = per_key.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
                            F.coalesce(F.sum("variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                            F.count(F.lit(1)).alias("distinct_keys"),
                            F.count_if(F.col("variants") >= 2).alias("conflicting_keys"))
        parts.append(stats.select(
            F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            "total_rows", "distinct_rows", "distinct_keys",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "conflicting_keys"))
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("missing_race", "missing_driver", "missing_team", "points_not_integer", "repeat")


def _flag_missing(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    present = parent.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct() \
        .withColumn(flag, F.lit(False))
    return (df.join(present, df[key] == present["__k"], "left").drop("__k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(True))))


def tag_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                constructors: DataFrame) -> DataFrame:
    """Every results row with a ``reasons`` text (empty when it is clean).

    Identical rows are grouped first and re-expanded at the end, so one copy of each group
    is clean of the ``repeat`` reason and the joins see each distinct row once.
    """
    grouped = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = _flag_missing(grouped, races, "raceId", "missing_race")
    flagged = _flag_missing(flagged, drivers, "driverId", "missing_driver")
    flagged = _flag_missing(flagged, constructors, "constructorId", "missing_team")
    flagged = flagged.withColumn(
        "points_not_integer", ~F.coalesce(F.col("points").rlike(INT_PATTERN), F.lit(False)))
    copies = flagged.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    copies = copies.withColumn("repeat", F.col("__copy") > 1)
    reasons = F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS])
    return copies.select(*results.columns, reasons.alias("reasons"))


def quarantine_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into (clean rows, quarantined rows with their reasons)."""
    tagged = tag_results(results, races, drivers, constructors)
    clean = tagged.where(F.col("reasons") == "").drop("reasons")
    quarantined = tagged.where(F.col("reasons") != "").select(
        "resultId", "raceId", "driverId", "constructorId", "points", "reasons")
    return clean, quarantined
