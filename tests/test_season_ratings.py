"""Season-wise team ratings and the driver-car split against direct computations."""

from collections import defaultdict

import numpy as np
import pytest

from paddock import jobs
from paddock.plans import titles


def entries(spark, root):
    years = {r.raceId: r.year for r in spark.read.parquet(f"{root}/races.parquet").collect()}
    rows = {r.resultId: r for r in spark.read.parquet(f"{root}/results.parquet").collect() if r.raceId in years}
    by_race = defaultdict(list)
    for row in rows.values():
        by_race[row.raceId].append(row)
    return years, by_race


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_driver_car_split_equals_a_direct_solution(spark, request, folder):
    root = request.getfixturevalue(folder)
    years, races = entries(spark, root)
    rows = [(r.driverId, (r.constructorId, years[race]), 0.5 - sum(o.positionOrder < r.positionOrder for o in field) / (len(field) - 1))
            for race, field in races.items() if len(field) > 1 for r in field]
    names = [sorted({row[k] for row in rows}) for k in (0, 1)]
    places = [{name: i for i, name in enumerate(own)} for own in names]
    design, drivers = np.zeros((len(rows), len(names[0]) + len(names[1]))), len(names[0])
    for line, (driver, car, _) in zip(design, rows):
        line[places[0][driver]] = line[drivers + places[1][car]] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ np.array([row[2] for row in rows]))
    cars = defaultdict(list)
    for driver, car, _ in rows:
        cars[driver].append(effects[drivers + places[1][car]])
    got = {r.driver_id: r for r in jobs.driver_car_split(spark, root).collect()}
    assert set(got) == set(names[0])
    for driver, row in got.items():
        assert row.rating == pytest.approx(0.5 + effects[places[0][driver]], abs=1e-9)
        assert row.car_rating == pytest.approx(0.5 + np.mean(cars[driver]), abs=1e-9) and row.results == len(cars[driver])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_season_elo_equals_a_direct_loop(spark, request, folder):
    root = request.getfixturevalue(folder)
    years, races = entries(spark, root)
    ratings, peaks, counts = {}, {}, defaultdict(int)
    for year in sorted(set(years.values())):
        scores = defaultdict(list)
        for race, field in races.items():
            teams = defaultdict(lambda: 10 ** 9)
            for row in field if years[race] == year else []:
                teams[row.constructorId] = min(teams[row.constructorId], row.positionOrder)
            for team, place in teams.items() if len(teams) > 1 else []:
                scores[team].append(np.mean([
                    (place < other) + 0.5 * (place == other) - 1 / (1 + 10 ** ((ratings.get(rival, 1500) - ratings.get(team, 1500)) / 400))
                    for rival, other in teams.items() if rival != team]))
        for team, own in scores.items():
            ratings[team] = ratings.get(team, 1500) + 200 * np.mean(own)
            peaks[team] = max(peaks.get(team, -1e9), ratings[team])
            counts[team] += len(own)
    got = {r.constructor_id: (r.rating, r.races, r.peak) for r in jobs.constructor_elo_ratings(spark, root).collect()}
    assert got == {team: (pytest.approx(rating, abs=1e-6), counts[team], pytest.approx(peaks[team], abs=1e-6)) for team, rating in ratings.items()}


def test_titles_settled_early_late_or_never(spark):
    """Made-up seasons: settled one race early, tied to the end, and with a lone driver."""
    races = [(y * 10 + k, y, f"{y}-0{k}-01") for y in (2001, 2002, 2003) for k in (1, 2, 3)]
    points = [(2001, 1, 1, "10"), (2001, 1, 2, "6"), (2001, 2, 1, "10"), (2001, 2, 2, "3"), (2001, 3, 2, "x"),
              (2002, 1, 1, "10"), (2002, 2, 2, "10"), (2003, 2, 7, "4.5")]
    results = [(i, y * 10 + k, driver, text) for i, (y, k, driver, text) in enumerate(points)]
    found = titles.title_deciders(spark.createDataFrame(results + results[:1], "resultId long, raceId long, driverId long, points string"),
                                  spark.createDataFrame(races, "raceId long, year int, date string"))
    assert sorted(map(tuple, found.collect())) == [(2001, 20012, 1, 11.0, 1), (2002, None, None, None, None), (2003, 20032, 7, 4.5, 1)]
