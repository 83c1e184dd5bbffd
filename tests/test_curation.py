import datetime as dt
import os

import pytest

from paddock.plans import curation, specs
from tests.landing_rows import RESULTS_HEADER, write_landing

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def curated(spark, tmp_dir, spec):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    return curation.curate_table(spark, landing, os.path.join(tmp_dir, "curated"), spec, as_of=STAMP)


def test_circuits_keep_text_and_quirky_names(spark, tmp_dir):
    df = curated(spark, tmp_dir, specs.CIRCUITS)
    assert df.columns == ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                          "longitude", "altitde", "ingestion_date"]
    rows = {r.circuit_id: r for r in df.collect()}
    assert rows[2].name == "Autódromo Lago, Sul"
    assert rows[2].location == "\\N"
    assert rows[2].altitde == -5
    assert rows[3].altitde is None
    assert {r.ingestion_date for r in rows.values()} == {STAMP.replace(tzinfo=None)}


def test_constructors_keep_entities_and_shared_names(spark, tmp_dir):
    rows = {r.constructor_id: r for r in curated(spark, tmp_dir, specs.CONSTRUCTORS).collect()}
    assert rows[10].name == "Arrow &amp; Co"
    assert rows[11].nationality == "\\N"
    assert rows[11].name == rows[12].name == "Bolt"
    assert "constructo_ref" in curated(spark, tmp_dir, specs.CONSTRUCTORS).columns


def test_drivers_name_code_and_repeats(spark, tmp_dir):
    df = curated(spark, tmp_dir, specs.DRIVERS)
    assert df.columns == ["driver_id", "driver_ref", "name", "number", "code", "dob", "nationality",
                          "ingestion_date"]
    rows = df.collect()
    assert len(rows) == 4
    by_id = {r.driver_id: r for r in rows}
    assert by_id[100].name == "Ana Silva" and by_id[100].code is None
    assert by_id[101].name is None and by_id[101].nationality == "\\N" and by_id[101].number is None
    assert by_id[102].code == 123 and by_id[102].dob == "\\N"


def test_races_timestamp_dates_and_partitions(spark, tmp_dir):
    df = curated(spark, tmp_dir, specs.RACES)
    assert df.columns[:2] == ["race_id", "race_year"] and df.columns[-2:] == ["race_timestamp", "ingestion_date"]
    rows = {r.race_id: r for r in df.collect()}
    assert rows[1000].race_timestamp == dt.datetime(2020, 3, 1, 14, 0)
    assert rows[1001].race_timestamp is None and rows[1001].race_year == 2020
    assert rows[1001].fp1_time is None
    assert rows[1002].fp1_date is None and rows[1002].sprint_date == dt.date(2021, 2, 28)
    folders = sorted(os.listdir(os.path.join(tmp_dir, "curated", "races")))
    assert [f for f in folders if f.startswith("race_year=")] == ["race_year=2020", "race_year=2021"]


def test_results_lossy_typing_short_and_long_rows(spark, tmp_dir):
    df = curated(spark, tmp_dir, specs.RESULTS)
    assert [f.dataType.simpleString() for f in df.schema.fields][-2:] == ["float", "timestamp"]
    rows = {r.result_id: r for r in df.collect()}
    assert len(rows) == 9
    assert rows[3].position is None and rows[3].position_text is None and rows[3].time is None
    assert rows[4].points is None and rows[5].points is None
    assert rows[1].fastest_lap_speed == pytest.approx(210.25)
    assert rows[8].race_id == 1001 and rows[8].grid is None and rows[8].points is None
    assert rows[9].points == 18


def test_pit_stops_minute_durations_become_null(spark, tmp_dir):
    rows = {r.driver_id: r for r in curated(spark, tmp_dir, specs.PIT_STOPS).collect()}
    assert rows[100].duration == pytest.approx(23.456)
    assert rows[101].duration is None and rows[101].milliseconds == 62500


def test_qualifying_keeps_its_id_column_and_cleans_tokens(spark, tmp_dir):
    df = curated(spark, tmp_dir, specs.QUALIFYING)
    assert df.columns[0] == "qualifyId"
    rows = {r.qualifyId: r for r in df.collect()}
    assert rows[2].q3 is None and rows[1].q3 == "1:19.000"


def test_lap_times_keep_repeated_rows(spark, tmp_dir):
    assert curated(spark, tmp_dir, specs.LAP_TIMES).count() == 4


def test_sprint_results_keep_letter_codes(spark, tmp_dir):
    rows = {r.result_id: r for r in curated(spark, tmp_dir, specs.SPRINT_RESULTS).collect()}
    assert rows[2].position_text == "R" and rows[2].position is None and rows[1].status_id == 1


def test_refresh_curated_counts_and_one_stamp(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    out = os.path.join(tmp_dir, "curated")
    counts = dict(curation.refresh_curated(spark, landing, out, as_of=STAMP).collect())
    assert counts == {"circuits": 3, "races": 3, "constructors": 3, "drivers": 4, "results": 9,
                      "pitstops": 2, "laptimes": 4, "qualifying": 2}
    assert not os.path.exists(os.path.join(out, "sprint_results"))


def test_refresh_curated_fails_before_writing_when_a_file_is_missing(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    os.remove(os.path.join(landing, "qualifying.csv"))
    out = os.path.join(tmp_dir, "curated")
    with pytest.raises(Exception):
        curation.refresh_curated(spark, landing, out, as_of=STAMP)
    assert not os.path.exists(out)


def test_smaller_snapshot_removes_stale_partitions(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    out = os.path.join(tmp_dir, "curated")
    curation.curate_table(spark, landing, out, specs.RACES, as_of=STAMP)
    second = write_landing(os.path.join(tmp_dir, "landing2"), {
        "races.csv": "\n".join(open(os.path.join(landing, "races.csv")).read().splitlines()[:3]) + "\n"})
    df = curation.curate_table(spark, second, out, specs.RACES, as_of=STAMP)
    assert sorted(r.race_year for r in df.select("race_year").distinct().collect()) == [2020]
    assert not os.path.exists(os.path.join(out, "races", "race_year=2021"))


def test_header_only_results_give_an_empty_typed_table(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"), {"results.csv": RESULTS_HEADER})
    df = curation.curate_table(spark, landing, os.path.join(tmp_dir, "curated"), specs.RESULTS)
    assert df.count() == 0
    expected = curation.curated_schema(spark, specs.RESULTS)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in expected.fields]


def test_same_input_in_one_or_many_partitions_gives_the_same_rows(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    df = curation.scan_landing(spark, landing, specs.RESULTS)
    one = curation.curate(df.coalesce(1), specs.RESULTS, STAMP).collect()
    many = curation.curate(df.repartition(7), specs.RESULTS, STAMP).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_two_refreshes_with_a_fixed_clock_give_equal_tables(spark, tmp_dir):
    landing = write_landing(os.path.join(tmp_dir, "landing"))
    tables = []
    for run in ("a", "b"):
        out = os.path.join(tmp_dir, run)
        curation.refresh_curated(spark, landing, out, as_of=STAMP)
        tables.append({spec.name: sorted(map(tuple, curation.read_curated(spark, out, spec).collect()), key=repr)
                       for spec in specs.CURATED_ZONE})
    assert tables[0] == tables[1]


def test_quotes_line_breaks_and_padding_stay(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "circuits.csv"), "w", newline="") as out:
        out.write('circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
                  '1,ring,"The ""Old"" Ring, North"," Two\nLines ",X,1.5,2.5,7,u\n')
    row = curation.scan_landing(spark, tmp_dir, specs.CIRCUITS).collect()[0]
    assert (row.name, row.location, row.alt) == ('The "Old" Ring, North', " Two\nLines ", 7)
