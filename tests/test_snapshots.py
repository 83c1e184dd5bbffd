"""Snapshots compared by key.  The rows are made up."""

import pytest

from paddock.plans import snapshots
from paddock.sources.tables import read_table


def test_rows_added_removed_and_changed(spark):
    fields = "id long, part int, text string, n int"
    old = [(1, 1, "a", 1), (1, 1, "a", 1), (2, 1, None, 5), (3, 1, "x", None), (4, 1, "same", None), (6, 2, "A", 1)]
    new = [(1, 2, "a", 1), (2, 1, "b", 6), (3, 1, "x ", None), (4, 1, "same", None), (4, 1, "same", None), (6, 2, "a", 1)]
    found = snapshots.changed_rows(spark.createDataFrame(old, fields), spark.createDataFrame(new, fields), ["id", "part"])
    assert sorted((r.id, r.part, r.change, tuple(r.changed_columns)) for r in found.collect()) == [
        (1, 1, "removed", ()), (1, 2, "added", ()), (2, 1, "changed", ("n", "text")), (3, 1, "changed", ("text",)), (6, 2, "changed", ("text",))]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_snapshot_does_not_differ_from_itself(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables = {name: read_table(spark, root, name) for name in snapshots.KEYS}
    assert snapshots.snapshot_changes(tables, {name: table.repartition(3) for name, table in tables.items()}).isEmpty()


def test_rows_are_only_grouped_after_the_shuffle(spark):
    rows = spark.range(5).selectExpr("id", "CAST(id AS STRING) AS text")
    plan = snapshots.changed_rows(rows, rows, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
