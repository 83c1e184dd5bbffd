import math

import pandas as pd

from paddock import jobs


def _within(values, x, q):
    n = len(values)
    places = [i + 1 for i, v in enumerate(values) if v == x]
    # The exact nearest-rank place always counts as within the allowed error.
    return any((q - 0.01) * n <= k <= (q + 0.01) * n or k == math.ceil(q * n) for k in places)


def test_lap_quantiles_are_values_near_the_exact_rank(spark, sf01):
    laps = pd.read_parquet(f"{sf01}/lap_times.parquet").drop_duplicates(["raceId", "driverId", "lap"])
    races = pd.read_parquet(f"{sf01}/races.parquet")[["raceId", "circuitId"]]
    exact = laps.merge(races, on="raceId").groupby("circuitId").milliseconds.apply(sorted)
    got = {r.circuit_id: r for r in jobs.approx_lap_time_quantiles(spark, sf01).collect()}
    assert set(got) == set(exact.index)
    for cid, values in exact.items():
        assert got[cid].laps == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within(values, getattr(got[cid], name), q)


def test_pit_quantiles(spark, sf01):
    stops = pd.read_parquet(f"{sf01}/pit_stops.parquet").drop_duplicates(["raceId", "driverId", "stop"])
    races = pd.read_parquet(f"{sf01}/races.parquet")[["raceId", "year"]]
    exact = stops.merge(races, on="raceId").groupby("year").milliseconds.apply(sorted)
    got = {r.race_year: r for r in jobs.approx_pit_duration_median(spark, sf01).collect()}
    for year, values in exact.items():
        assert got[year].stops == len(values)
        assert _within(values, got[year].p50_ms, 0.5) and _within(values, got[year].p95_ms, 0.95)


def test_distinct_counts_within_tolerance(spark, sf01):
    res = pd.read_parquet(f"{sf01}/results.parquet").merge(
        pd.read_parquet(f"{sf01}/races.parquet")[["raceId", "year"]], on="raceId")
    exact = res.groupby("year").agg(d=("driverId", "nunique"), t=("constructorId", "nunique"))
    got = {r.race_year: r for r in jobs.approx_distinct_drivers_per_season(spark, sf01).collect()}
    for year, row in exact.iterrows():
        for est, true in ((got[year].drivers, row.d), (got[year].teams, row.t)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_heavy_hitters(spark, sf01):
    laps = pd.read_parquet(f"{sf01}/lap_times.parquet")
    n = len(laps)
    counts = laps.groupby("driverId").size()
    got = {r.driver_id: r for r in jobs.approx_lap_heavy_hitters(spark, sf01).collect()}
    assert all(d in got for d, c in counts.items() if c >= 0.01 * n)
    assert all(counts[d] >= 0.009 * n for d in got)
    assert all(abs(got[d].laps - counts[d]) <= 0.001 * n for d in got)
