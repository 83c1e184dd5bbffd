"""Jobs over many laps use more tasks instead of larger ones."""

import pytest

from paddock.plans import laps, models


@pytest.fixture()
def lap_times(spark, monkeypatch):
    monkeypatch.setattr(laps, "TASK_LAPS", 100)
    return spark.range(1200).selectExpr("id % 40 AS raceId", "id DIV 40 % 3 AS driverId", "CAST(id DIV 120 + 1 AS int) AS lap",
                                        "1 AS position", "'1:20.000' AS time", "80000 AS milliseconds")


def test_gap_to_leader(lap_times):
    found = laps.gap_to_leader(lap_times)
    assert found.rdd.getNumPartitions() == 12 and found.where("gap_ms = 0").count() == 1200


def test_position_changes(lap_times):
    found = laps.position_changes(lap_times)
    assert found.rdd.getNumPartitions() == 12 and found.count() == 120


def test_lap_features(spark, lap_times):
    races = spark.range(40).selectExpr("id AS raceId", "1 AS circuitId", "2020 AS year", "'2020-01-01' AS date")
    results = lap_times.selectExpr("raceId", "driverId", "7 AS constructorId").distinct()
    stops = lap_times.where("lap = 5").selectExpr("raceId", "driverId", "1 AS stop", "lap")
    found = models.lap_features(lap_times, races, results, stops)
    assert not {"time", "position"} & set(found.columns)
    assert found.rdd.getNumPartitions() == 12
    assert {(r.pit, r.lap == 5, r["count"]) for r in found.groupBy("pit", "lap").count().collect()} == {(0, False, 120), (1, True, 120)}


def test_car_paces(lap_times):
    found = models.car_paces(lap_times)
    assert found.rdd.getNumPartitions() == 12 and found.where("own_mean = 80000 AND sd = 0").count() == 120
