"""Held-out quality of the learned models on the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from paddock import jobs


@pytest.fixture(scope="module")
def test_rows(sf01):
    res = pd.read_parquet(f"{sf01}/results.parquet").drop_duplicates("resultId")
    races = pd.read_parquet(f"{sf01}/races.parquet")[["raceId", "date"]]
    r = res.merge(races, on="raceId")
    r["n"] = r.groupby("raceId").resultId.transform("count")
    return r[r.date >= "2015-01-01"]


def test_finish_position_beats_the_grid(spark, sf01, test_rows):
    m = test_rows.merge(jobs.finish_position_model(spark, sf01).toPandas(), left_on="resultId", right_on="result_id")
    assert len(m) == len(test_rows)
    baseline = np.where(m.grid > 0, m.grid, m.n)
    assert np.mean(np.abs(m.predicted - m.positionOrder)) <= np.mean(np.abs(baseline - m.positionOrder))


def test_dnf_classifier_ranks_and_is_calibrated(spark, sf01, test_rows):
    m = test_rows.merge(jobs.dnf_classifier(spark, sf01).toPandas(), left_on="resultId", right_on="result_id")
    assert len(m) == len(test_rows)
    y = m.position.isna().astype(int).to_numpy()
    p = m.p_not_classified.to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    ranks = pd.Series(p).rank().to_numpy()
    auc = (ranks[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))
    assert auc >= 0.58
    assert abs(p.mean() - y.mean()) <= 0.03


def test_win_probability_sums_to_one_and_beats_uniform(spark, sf01, test_rows):
    m = test_rows.merge(jobs.win_probability_model(spark, sf01).toPandas(), left_on="resultId", right_on="result_id")
    sums = m.groupby("raceId").p_win.sum()
    assert (sums - 1).abs().max() < 1e-6
    winners = m[m.position == 1]
    field = m.groupby("raceId").resultId.count()
    assert -np.log(winners.p_win).mean() <= 0.8 * np.log(field.loc[winners.raceId]).mean()


def test_lap_time_model_beats_circuit_means(spark, sf01):
    laps = pd.read_parquet(f"{sf01}/lap_times.parquet").drop_duplicates(["raceId", "driverId", "lap"])
    laps = laps.merge(pd.read_parquet(f"{sf01}/races.parquet")[["raceId", "date", "circuitId"]], on="raceId")
    train, test = laps[laps.date < "2020-01-01"], laps[laps.date >= "2020-01-01"]
    means = train.groupby("circuitId").milliseconds.mean()
    m = test.merge(jobs.lap_time_model(spark, sf01).toPandas(), left_on=["raceId", "driverId", "lap"],
                   right_on=["race_id", "driver_id", "lap"])
    assert len(m) == len(test)
    baseline = m.circuitId.map(means).fillna(train.milliseconds.mean())
    assert np.mean(np.abs(m.predicted_ms - m.milliseconds)) <= 0.9 * np.mean(np.abs(baseline - m.milliseconds))


def test_driver_clusters_cover_every_driver_with_results(spark, sf01):
    res = pd.read_parquet(f"{sf01}/results.parquet")
    races = pd.read_parquet(f"{sf01}/races.parquet")
    drivers = set(res[res.raceId.isin(races.raceId)].driverId)
    got = jobs.driver_style_clusters(spark, sf01).toPandas()
    assert set(got.driver_id) == drivers and got.cluster.between(0, 3).all()
