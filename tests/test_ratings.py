"""Ratings and graph jobs against direct re-computations over the same rows."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from paddock import jobs


@pytest.fixture(scope="module")
def placed(odd):
    res = pd.read_parquet(f"{odd}/results.parquet")
    return res, res.dropna(subset=["positionOrder"]).groupby(["raceId", "driverId"]).positionOrder.min().reset_index()


def test_pagerank_matches_power_iteration(spark, odd, placed):
    _, pl = placed
    nodes = sorted(pl.driverId.unique())
    ix = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in pl.groupby("raceId"):
        ids, po = g.driverId.map(ix).to_numpy(), g.positionOrder.to_numpy()
        for a in range(len(ids)):
            for b in range(len(ids)):
                if po[a] < po[b]:
                    w[ids[b], ids[a]] += 1
    out = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(5000):
        flow = (s[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        new = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        done = np.abs(new - s).sum() < 1e-13
        s = new
        if done:
            break
    got = {r.driver_id: r for r in jobs.driver_pagerank(spark, odd).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[d].score - s[ix[d]]) for d in nodes) < 1e-9
    assert abs(sum(r.score for r in got.values()) - 1) < 1e-9
    assert min(r.rank for r in got.values()) == 1


def test_components_match_union_find(spark, odd, placed):
    res, _ = placed
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d in res.driverId.unique():
        find(d)
    for _, g in res.dropna(subset=["constructorId", "raceId"]).groupby(["raceId", "constructorId"]):
        ds = list(g.driverId.unique())
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in res.driverId.unique():
        members[find(d)].append(d)
    want = {d: (min(m), len(m)) for m in members.values() for d in m}
    got = {r.driver_id: (r.component_id, r.component_size) for r in jobs.teammate_components(spark, odd).collect()}
    assert got == want


def test_elo_matches_a_direct_loop(spark, odd, placed):
    _, pl = placed
    races = pd.read_parquet(f"{odd}/races.parquet")[["raceId", "date"]]
    fields = pl.merge(races, on="raceId").sort_values(["date", "raceId"])
    rating, count = {}, defaultdict(int)
    for _, g in fields.groupby(["date", "raceId"], sort=True):
        if len(g) < 2:
            continue
        ids, po = g.driverId.tolist(), g.positionOrder.tolist()
        old = {d: rating.get(d, 1500.0) for d in ids}
        for i, di in enumerate(ids):
            total = sum((1.0 if po[i] < po[j] else 0.5 if po[i] == po[j] else 0.0)
                        - 1 / (1 + 10 ** ((old[dj] - old[di]) / 400))
                        for j, dj in enumerate(ids) if j != i)
            rating[di] = old[di] + 32 / (len(ids) - 1) * total
            count[di] += 1
    got = {r.driver_id: r for r in jobs.driver_elo_ratings(spark, odd).collect()}
    assert set(got) == set(rating)
    assert max(abs(got[d].rating - rating[d]) for d in rating) < 1e-6
    assert all(got[d].races == count[d] for d in rating)


def test_bradley_terry_matches_minorisation_maximisation(spark, odd):
    res = pd.read_parquet(f"{odd}/results.parquet")
    tp = res.dropna(subset=["positionOrder", "constructorId"]).groupby(
        ["raceId", "constructorId"]).positionOrder.min().reset_index()
    teams = sorted(tp.constructorId.unique())
    ix = {t: i for i, t in enumerate(teams)}
    w = np.zeros((len(teams), len(teams)))
    for _, g in tp.groupby("raceId"):
        ids, po = g.constructorId.map(ix).to_numpy(), g.positionOrder.to_numpy()
        for a in range(len(ids)):
            for b in range(len(ids)):
                if po[a] < po[b]:
                    w[ids[a], ids[b]] += 1
    games, wins, s = w + w.T, w.sum(1), np.ones(len(teams))
    for _ in range(100000):
        new = (wins + 1) / ((games / (s[:, None] + s[None, :])).sum(1) + 2 / (s + 1))
        done = np.max(np.abs(new - s) / new) < 1e-13
        s = new
        if done:
            break
    got = {r.constructor_id: r for r in jobs.constructor_bradley_terry(spark, odd).collect()}
    assert set(got) == set(teams)
    assert max(abs(got[t].strength - s[ix[t]]) / s[ix[t]] for t in teams) < 1e-5
    assert all(got[t].games == games[ix[t]].sum() and got[t].wins == wins[ix[t]] for t in teams)
