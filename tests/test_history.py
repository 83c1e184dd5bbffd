"""Row versions across snapshots against a plain loop.  The rows are made up."""

import os
import random

import pytest

from paddock.plans import history

FIELDS = "id long, part int, text string, n int"


def plain_versions(snapshots):
    found, valid = [], {}
    for number, rows in enumerate(snapshots, 1):
        now = {row[:2]: row[2:] for row in rows}
        for key in [key for key in valid if now.get(key) != valid[key][1]]:
            start, values = valid.pop(key)
            found.append((*key, *values, start, number - 1))
        for key, values in now.items():
            valid.setdefault(key, (number, values))
    return sorted(found + [(*key, *values, start, None) for key, (start, values) in valid.items()], key=repr)


def stored_versions(spark, table):
    rows = history.versions(spark, table).select("id", "part", "text", "n", "valid_from", "valid_to").collect()
    return sorted(map(tuple, rows), key=repr)


def test_versions_equal_a_plain_loop(spark, tmp_dir):
    rng, table = random.Random(5), f"{tmp_dir}/history"
    snapshots = [[(i, i % 2, rng.choice(["a", "A", "a ", None]), rng.choice([1, None])) for i in range(40) if rng.random() < 0.8]
                 for _ in range(4)]
    for number, rows in enumerate(snapshots, 1):
        history.add_snapshot(spark.createDataFrame(rows + rows[:5], FIELDS), table, ["id", "part"], number)
        assert stored_versions(spark, table) == plain_versions(snapshots[:number])
    for number, rows in enumerate(snapshots, 1):
        assert sorted(map(tuple, history.rows_at(spark, table, number).select("id", "part", "text", "n").collect()),
                      key=repr) == sorted(rows, key=repr)


def test_the_latest_snapshot_can_be_added_again(spark, tmp_dir):
    table = f"{tmp_dir}/history"
    first, second = [(1, 1, "a", 1), (2, 1, "b", 2)], [(1, 1, "a", 1), (2, 1, "c", 2), (3, 1, None, None)]

    def add(rows, number):
        history.add_snapshot(spark.createDataFrame(rows, FIELDS), table, ["id", "part"], number)

    add(first, 1)
    add(second, 2)
    want = stored_versions(spark, table)
    add(second, 2)
    assert stored_versions(spark, table) == want
    # A stopped run leaves no mark of success: the history ends before it until it is repeated.
    os.remove(f"{table}/snapshot=2/_SUCCESS")
    assert stored_versions(spark, table) == plain_versions([first])
    add(second, 2)
    assert stored_versions(spark, table) == want
    with pytest.raises(ValueError, match="older"):
        add(first, 1)


def test_an_empty_snapshot_ends_all_versions(spark, tmp_dir):
    table = f"{tmp_dir}/history"
    snapshots = [[(1, 1, "a", 1)], [], [(1, 1, "a", 1)]]
    for number, rows in enumerate(snapshots, 1):
        history.add_snapshot(spark.createDataFrame(rows, FIELDS), table, ["id", "part"], number)
    assert stored_versions(spark, table) == plain_versions(snapshots)
