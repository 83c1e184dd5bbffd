"""Overwrites that spread large partitions and can be undone."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock.sources import catalog, files


def test_a_large_season_has_several_writers(spark, tmp_dir):
    rows = [(i, 2020, "x") for i in range(900)] + [(i, 2021, "y") for i in range(90)] + [(i, None, "z") for i in range(250)]
    df = spark.createDataFrame(rows, "id int, yr int, v string")
    files.partitioned_overwrite(df, f"{tmp_dir}/t", "yr", writer_rows=100)
    written = {yr: len(glob.glob(f"{tmp_dir}/t/yr={yr}/*.parquet")) for yr in ("2020", "2021", "__HIVE_DEFAULT_PARTITION__")}
    assert written["2021"] == 1 and 3 <= written["2020"] <= 9 and 1 <= written["__HIVE_DEFAULT_PARTITION__"] <= 3
    assert sorted(map(repr, map(tuple, spark.read.parquet(f"{tmp_dir}/t").select("id", "yr", "v").collect()))) == sorted(map(repr, rows))
    sizes = [spark.read.parquet(path).count() for path in glob.glob(f"{tmp_dir}/t/yr=2020/*.parquet")]
    assert max(sizes) < 450


def test_small_partitions_stay_one_file(spark, tmp_dir):
    df = spark.range(1000).selectExpr("id", "id % 7 AS yr").repartition(4)
    files.partitioned_overwrite(df, f"{tmp_dir}/t", "yr")
    assert len(glob.glob(f"{tmp_dir}/t/yr=*/*.parquet")) == 7


def _started_processes():
    with open("/proc/stat") as stat:
        return next(int(line.split()[1]) for line in stat if line.startswith("processes"))


def test_folders_are_written_without_a_process_each(spark, tmp_dir):
    df = spark.range(1200).selectExpr("id", "CAST(id % 600 AS INT) AS race", "timestamp_seconds(id) AS at", "date_add(DATE'2020-01-01', CAST(id AS INT)) AS day")
    files.partitioned_overwrite(df, f"{tmp_dir}/warm", "race")
    before = _started_processes()
    assert files.partitioned_overwrite(df, f"file://{tmp_dir}/t", "race") == 1200
    assert _started_processes() - before < 600
    assert len(glob.glob(f"{tmp_dir}/t/race=*/*.parquet")) == 600
    back = spark.read.parquet(f"{tmp_dir}/t").select(*df.columns)
    assert [f.dataType for f in back.schema] == [f.dataType for f in df.schema]
    assert sorted(back.collect()) == sorted(df.collect())


def test_a_failed_write_keeps_the_old_partitions(spark, tmp_dir):
    files.partitioned_overwrite(spark.range(10).selectExpr("id", "id % 5 AS race"), f"{tmp_dir}/t", "race")
    broken = spark.range(10).selectExpr("id", "id % 2 AS race", "IF(id = 7, raise_error('no such row'), 'x') AS v")
    with pytest.raises(Exception, match="no such row"):
        files.partitioned_overwrite(broken, f"{tmp_dir}/t", "race")
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 10
    files.partitioned_overwrite(spark.range(4).selectExpr("id", "id % 2 AS race"), f"{tmp_dir}/t", "race")
    assert spark.read.parquet(f"{tmp_dir}/t").count() == 4
    assert glob.glob(f"{tmp_dir}/*") == [f"{tmp_dir}/t"]


@pytest.mark.parametrize("failing", [1, 2])
def test_a_failed_exchange_keeps_the_old_rows(spark, monkeypatch, failing):
    table = f"swap_{failing}.standings"
    catalog.warehouse_overwrite(spark.range(3), table)
    rename, calls = catalog.rename_table, []

    def broken(session, source, name):
        calls.append(name)
        if len(calls) == failing:
            raise RuntimeError("the catalog is away")
        rename(session, source, name)

    monkeypatch.setattr(catalog, "rename_table", broken)
    with pytest.raises(RuntimeError, match="away"):
        catalog.warehouse_overwrite(spark.range(5), table)
    assert spark.table(table).count() == 3
    assert [t.name for t in spark.catalog.listTables(f"swap_{failing}")] == ["standings"]
    monkeypatch.undo()
    assert catalog.warehouse_overwrite(spark.range(5), table).count() == 5
    assert [t.name for t in spark.catalog.listTables(f"swap_{failing}")] == ["standings"]


def test_very_many_partitions_read_as_written(spark, tmp_dir):
    df = spark.range(2400).selectExpr(
        "id", "IF(id % 1200 = 7, NULL, CAST(id % 1200 AS INT)) AS race", "timestamp_seconds(id) AS at",
        "IF(id % 3 = 0, NULL, CAST(id AS STRING)) AS note", "CAST(id / 7 AS FLOAT) AS speed")
    files.partitioned_overwrite(df, f"{tmp_dir}/t", "race")
    newer = df.where("race < 5").withColumn("note", F.lit("new"))
    newer.where("race = 3").drop("race").write.mode("overwrite").parquet(f"{tmp_dir}/t/race=3")
    files.replace_partitions(newer.where("race <> 3"), f"{tmp_dir}/t", "race")
    back = files.partitioned_scan(spark, f"{tmp_dir}/t", df.schema)
    assert back.schema == df.schema
    assert not back.inputFiles()  # Spark has not listed 1,200 folders
    expected = df.where("race IS NULL OR race >= 5").union(newer)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, expected.collect()))


def test_small_partitions_have_no_dictionaries(spark, tmp_dir):
    rows = spark.range(200_000).select("id", F.when(F.col("id") < 5, 1).otherwise(2).alias("race"),
                                       F.lit("team").alias("name"))
    assert files.partitioned_overwrite(rows, f"{tmp_dir}/t", "race") == 200_000
    [small], [large] = (glob.glob(f"{tmp_dir}/t/race={race}/*.parquet") for race in (1, 2))
    columns = [pq.read_metadata(file).row_group(0).column(1) for file in (small, large)]
    assert [c.has_dictionary_page for c in columns] == [False, True]
    assert [c.is_stats_set for c in columns] == [False, True]
    assert sorted(spark.read.parquet(f"{tmp_dir}/t").select("id", "race", "name").collect()) == sorted(rows.collect())
