import datetime as dt
import os
import zipfile

import pytest

from paddock.plans import refresh
from tests.landing_rows import FILES

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EXTRA = {"statuses.csv": "statusId,status\n1,Finished\n", "seasons.csv": "year,url\n2020,u\n"}


def _archive(path, files, prefix=""):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in files.items():
            zf.writestr(prefix + name, text.encode("utf-8"))
    return path


def test_full_refresh_publishes_and_stops_at_the_first_error(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    _archive(os.path.join(src, "week.zip"), {**FILES, **EXTRA}, prefix="export/")
    lake = os.path.join(tmp_dir, "lake")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS pub LOCATION '{tmp_dir}/wh'")
    out = refresh.full_refresh(spark, os.path.join(src, "*.zip"), lake, "pub", as_of=STAMP)
    published = {(r.driver_name, r.team): (r.total_points, r.wins) for r in out.collect()}
    assert published == {("Ana Silva", "Arrow &amp; Co"): (25, 1), (None, "Bolt"): (18, 1),
                         ("Cy Doe", "Bolt"): (0, 0)}
    assert spark.table("pub.races").count() == 3
    assert spark.table("pub.races_results").count() == 7
    broken = {k: v for k, v in FILES.items() if k != "drivers.csv"}
    src2 = os.path.join(tmp_dir, "in2")
    os.makedirs(src2)
    _archive(os.path.join(src2, "week2.zip"), broken, prefix="export2/")
    with pytest.raises(Exception):
        refresh.full_refresh(spark, os.path.join(src2, "*.zip"), os.path.join(tmp_dir, "lake2"), "pub",
                             as_of=STAMP)
    again = {(r.driver_name, r.team): (r.total_points, r.wins) for r in spark.table("pub.driver_standings").collect()}
    assert again == published


def test_partition_refresh_touches_only_new_races(spark, tmp_dir):
    from paddock.plans import curation, specs
    from tests.landing_rows import RESULTS_HEADER, write_landing
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    curated = os.path.join(tmp_dir, "curated")
    old = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    curation.curate_table(spark, landing, curated, specs.RESULTS, as_of=old)
    snapshot = write_landing(os.path.join(tmp_dir, "snap"), {
        "results.csv": RESULTS_HEADER + "7,1002,100,10,7,1,1,1,1,26,50,\\N,\\N,\\N,\\N,\\N,\\N,1\n"})
    df = refresh.refresh_results_partitions(spark, snapshot, curated, as_of=STAMP)
    rows = df.collect()
    new = [r for r in rows if r.race_id == 1002]
    assert [(r.result_id, r.points) for r in new] == [(7, 26)]
    assert all(r.ingestion_date == old.replace(tzinfo=None) for r in rows if r.race_id != 1002)
    assert len([r for r in rows if r.race_id != 1002]) == 7


def test_full_refresh_rerun_gives_the_same_tables(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    _archive(os.path.join(src, "week.zip"), {**FILES, **EXTRA})
    lake = os.path.join(tmp_dir, "lake")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rerun LOCATION '{tmp_dir}/wh'")
    snapshots = []
    for _ in range(2):
        refresh.full_refresh(spark, os.path.join(src, "*.zip"), lake, "rerun", as_of=STAMP)
        snapshots.append({name: sorted(map(tuple, spark.table(f"rerun.{name}").collect()), key=repr)
                          for name in ("driver_standings", "constructor_standings", "races", "races_results")})
    assert snapshots[0] == snapshots[1]


def test_a_missing_file_fails_in_the_same_lake(spark, tmp_dir):
    lake, folders = os.path.join(tmp_dir, "lake"), []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS weekly LOCATION '{tmp_dir}/wh'")
    for week, files in enumerate(({**FILES, **EXTRA}, {k: v for k, v in {**FILES, **EXTRA}.items() if k != "drivers.csv"})):
        folders.append(os.path.join(tmp_dir, f"in{week}"))
        os.makedirs(folders[-1])
        _archive(os.path.join(folders[-1], "week.zip"), files)
    refresh.full_refresh(spark, os.path.join(folders[0], "*.zip"), lake, "weekly", as_of=STAMP)
    with pytest.raises(FileNotFoundError):
        refresh.full_refresh(spark, os.path.join(folders[1], "*.zip"), lake, "weekly", as_of=STAMP)
    assert spark.table("weekly.driver_standings").count() == 3
    # A refresh into another lake moves the names there.
    moved = os.path.join(tmp_dir, "moved")
    refresh.full_refresh(spark, os.path.join(folders[0], "*.zip"), moved, "weekly", as_of=STAMP)
    from paddock.sources.catalog import table_location
    assert "/moved/" in table_location(spark, "weekly.races")


def test_a_failing_publish_keeps_the_table(spark, tmp_dir):
    from pyspark.sql import functions as F

    from paddock.sources.catalog import warehouse_overwrite
    spark.sql(f"CREATE DATABASE IF NOT EXISTS keeps LOCATION '{tmp_dir}/wh'")
    warehouse_overwrite(spark.range(3), "keeps.t")
    with pytest.raises(Exception):
        warehouse_overwrite(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "keeps.t")
    assert spark.table("keeps.t").count() == 3
    assert warehouse_overwrite(spark.range(4), "keeps.t").count() == 4


def test_standings_go_through_a_named_connector(spark, tmp_dir):
    from paddock.plans.marts import presentation_path
    shown = os.path.join(tmp_dir, "shown")
    spark.createDataFrame([(2020, "A", "X", "T", 5, 1)], "race_year int, driver_name string, driver_nationality string, "
                          "team string, total_points long, wins long").write.parquet(presentation_path(shown, "driver_standings"))
    spark.createDataFrame([(2020, "T", 5, 1)], "race_year int, team string, total_points long, wins long").write.parquet(
        presentation_path(shown, "constructor_standings"))
    options = {n: {"path": os.path.join(tmp_dir, "outside", n)} for n in ("driver_standings", "constructor_standings")}
    for _ in range(2):
        rows = refresh.publish_standings_outside(spark, shown, "racing", "parquet", options).collect()
    assert sorted(map(tuple, rows)) == [("constructor_standings", 2020, None, None, "T", 5, 1),
                                        ("driver_standings", 2020, "A", "X", "T", 5, 1)]
