import datetime as dt
import os

from pyspark.sql import functions as F

from paddock.plans import curation, marts, specs
from tests.landing_rows import RESULTS_HEADER, write_landing

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def zones(spark, tmp_dir, files=None):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    if files:
        write_landing(landing, files)
    curated = os.path.join(tmp_dir, "curated")
    curation.refresh_curated(spark, landing, curated, as_of=STAMP)
    return curated


def test_race_results_joins_drop_orphans_and_multiply_repeats(spark, tmp_dir):
    curated = zones(spark, tmp_dir)
    wide = marts.race_results(*marts.read_curated_inputs(spark, curated), as_of=STAMP)
    assert wide.columns == list(marts.RACE_RESULTS_COLUMNS)
    rows = wide.collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if r.driver_name == "Cy Doe") == 2
    assert all(r.race_year == 2020 for r in rows)
    ana = [r for r in rows if r.driver_name == "Ana Silva" and r.position == 1][0]
    assert ana.driver_number == 7 and ana.circuit_location == "Northvale" and ana.race_time == "1:30:00.000"


def test_standings_group_by_names(spark, tmp_dir):
    curated = zones(spark, tmp_dir)
    presentation = os.path.join(tmp_dir, "presentation")
    counts = dict(marts.refresh_presentation(spark, curated, presentation, as_of=STAMP).collect())
    assert counts == {"race_results": 7, "driver_standings": 3, "constructor_standings": 2}
    drivers = {(r.driver_name, r.team): (r.total_points, r.wins) for r in
               spark.read.parquet(os.path.join(presentation, "driver_standings")).collect()}
    assert drivers == {("Ana Silva", "Arrow &amp; Co"): (25, 1), (None, "Bolt"): (18, 1),
                       ("Cy Doe", "Bolt"): (0, 0)}
    teams = {r.team: (r.total_points, r.wins) for r in
             spark.read.parquet(os.path.join(presentation, "constructor_standings")).collect()}
    assert teams == {"Arrow &amp; Co": (25, 1), "Bolt": (18, 1)}


def test_all_null_points_sum_to_null_and_wins_to_zero(spark):
    wide = spark.createDataFrame([(2020, "A", "X", "T", None, None), (2020, "A", "X", "T", None, 3)],
                                 "race_year int, driver_name string, driver_nationality string, "
                                 "team string, points int, position int")
    row = marts.driver_standings(wide).collect()[0]
    assert row.total_points is None and row.wins == 0


def test_driver_standings_add_up_to_constructor_standings(spark):
    wide = spark.createDataFrame(
        [(2020, f"D{i % 7}", "N", f"T{i % 3}", i % 11 if i % 5 else None, 1 + i % 4) for i in range(200)],
        "race_year int, driver_name string, driver_nationality string, team string, points int, position int")
    d = (marts.driver_standings(wide).groupBy("race_year", "team")
         .agg(F.sum("total_points").alias("p"), F.sum("wins").alias("w")))
    c = marts.constructor_standings(wide).select("race_year", "team", F.col("total_points").alias("p"),
                                                  F.col("wins").alias("w"))
    assert sorted(map(tuple, d.collect())) == sorted(map(tuple, c.collect()))


def test_empty_results_give_empty_typed_presentation(spark, tmp_dir):
    curated = zones(spark, tmp_dir, {"results.csv": RESULTS_HEADER})
    presentation = os.path.join(tmp_dir, "presentation")
    counts = dict(marts.refresh_presentation(spark, curated, presentation, as_of=STAMP).collect())
    assert counts == {"race_results": 0, "driver_standings": 0, "constructor_standings": 0}
    ds = spark.read.parquet(os.path.join(presentation, "driver_standings"))
    assert [f.dataType.simpleString() for f in ds.schema.fields] == ["int", "string", "string", "string",
                                                                     "bigint", "bigint"]


def test_the_wide_table_reads_only_the_results_columns_it_takes(spark, tmp_dir):
    curated = zones(spark, tmp_dir)
    results = marts.read_curated_inputs(spark, curated)[0]
    assert sorted(results.columns) == sorted(marts.RESULT_COLUMNS)
    whole = curation.read_curated(spark, curated, specs.RESULTS)
    assert sorted(map(str, results.collect())) == sorted(map(str, whole.select(*results.columns).collect()))
