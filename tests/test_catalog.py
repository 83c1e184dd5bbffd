import os

import pytest

from paddock.sources import catalog


def _write(spark, path, rows, partition=None):
    df = spark.createDataFrame(rows, "id int, yr int, v string")
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (w.partitionBy(partition) if partition else w).parquet(path)


def test_partitioned_external_table_follows_the_folder(spark, tmp_dir):
    path = os.path.join(tmp_dir, "races")
    _write(spark, path, [(1, 2020, "a"), (2, 2021, "b"), (3, 2021, "c")], "yr")
    t = catalog.external_partitioned_table(spark, "cat_a.races", path, ["yr"])
    assert t.columns == ["id", "v", "yr"] and t.count() == 3
    _write(spark, path, [(1, 2020, "a"), (4, 2022, "d")], "yr")
    t = catalog.sync_partitions(spark, "cat_a.races")
    assert sorted(r.yr for r in t.collect()) == [2020, 2022]


def test_partition_filtered_read_requires_values_and_prunes(spark, tmp_dir):
    path = os.path.join(tmp_dir, "races")
    _write(spark, path, [(1, 2020, "a"), (2, 2021, "b")], "yr")
    catalog.external_partitioned_table(spark, "cat_b.races", path, ["yr"])
    with pytest.raises(ValueError):
        catalog.partition_filtered_read(spark, "cat_b.races", "yr", [])
    with pytest.raises(ValueError):
        catalog.partition_filtered_read(spark, "cat_b.races", "yr", None)
    df = catalog.partition_filtered_read(spark, "cat_b.races", "yr", [2021, 1999])
    assert [r.id for r in df.collect()] == [2]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [yr#" in plan and "yr=2021]" in plan and "yr=2020" not in plan


def test_external_table_sees_new_rows_after_refresh(spark, tmp_dir):
    path = os.path.join(tmp_dir, "rr")
    _write(spark, path, [(1, 2020, "a")])
    assert catalog.external_table(spark, "cat_c.rr", path).count() == 1
    _write(spark, path, [(2, 2020, "b"), (3, 2020, "c")])
    assert sorted(r.id for r in catalog.external_table(spark, "cat_c.rr", path).collect()) == [2, 3]


def test_publish_and_truncate_load_replace_contents(spark, tmp_dir):
    src = os.path.join(tmp_dir, "standings")
    _write(spark, src, [(1, 2020, "a"), (2, 2020, "b")])
    catalog.ensure_dataset(spark, "cat_d", os.path.join(tmp_dir, "wh"))
    assert catalog.publish_table(spark, src, "cat_d.s").count() == 2
    assert catalog.publish_table(spark, src, "cat_d.s").count() == 2
    loaded = catalog.truncate_load(spark, os.path.join(src, "*.parquet"), "cat_d.loaded")
    assert sorted(r.id for r in loaded.collect()) == [1, 2]
    with pytest.raises(Exception):
        catalog.truncate_load(spark, os.path.join(tmp_dir, "nothing", "*.parquet"), "cat_d.loaded")
    assert spark.table("cat_d.loaded").count() == 2
