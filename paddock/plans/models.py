"""Learned models over race results and lap times, trained and scored with Spark ML.

Every feature is known before the race starts: the entry list's size, grid slot and
qualifying place, and records of earlier seasons.  Training and scoring are split by
race date.  Feature tables are built with joins and grouped aggregates; the models are
Spark ML estimators (distributed fits), or grouped medians where a robust location
estimate is the better model.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.common import unique_results
from paddock.plans.laps import LAP_KEY, dealt_laps, unique_laps, unique_stops
from paddock.sources.workspace import written

RESULTS_CUTOFF = "2015-01-01"
LAPS_CUTOFF = "2020-01-01"


def entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame | None = None) -> DataFrame:
    """One row per distinct result with its race date, season and pre-race features.

    field_size = entries in the race; grid_adj = grid slot, or the back of the field for a
    pit-lane start; quali_adj = best qualifying place, or grid_adj when there is none.
    """
    r = (unique_results(results)
         .join(races.select("raceId", F.col("year").alias("race_year"), F.col("date").alias("race_date")),
               "raceId"))
    r = r.withColumn("field_size", F.count(F.lit(1)).over(Window.partitionBy("raceId")))
    r = r.withColumn("grid_adj", F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("field_size")))
    if qualifying is not None:
        q = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("quali"))
        r = r.join(q, ["raceId", "driverId"], "left")
    else:
        r = r.withColumn("quali", F.lit(None).cast("int"))
    return r.withColumn("quali_adj", F.coalesce("quali", "grid_adj").cast("double"))


def _split(df: DataFrame, cutoff: str):
    return df.where(F.col("race_date") < cutoff), df.where(F.col("race_date") >= cutoff)


#: How often a row of the latest season counts in weighted medians.
RECENCY_UNIT = 10_000


def _recency(train: DataFrame, yearly: float) -> Column:
    """Whole-number weight of a row: less by the factor ``yearly`` for each season of age, 1 at least."""
    last = train.agg(F.max("race_year")).collect()[0][0] or 0
    age = F.lit(last) - F.col("race_year")
    return F.greatest(F.lit(1), F.round(RECENCY_UNIT * F.pow(F.lit(yearly), age))).cast("long")


def finish_position_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                          cutoff: str = RESULTS_CUTOFF, yearly: float = 0.85, shrink: float = 20.0) -> DataFrame:
    """Predicted finishing order of every result of races on or after ``cutoff``.

    The model is the conditional median of the finishing order given the (grid slot,
    qualifying place) cell, learned from all races before the cutoff; a season counts
    ``yearly`` times as much as the one after it.  A cell's median is shrunk towards its
    grid slot's with ``shrink`` pseudo-entries; grid slots never seen predict themselves.
    Medians minimise absolute error, the measure the predictions are scored by.
    """
    feats = entry_features(results, races, qualifying)
    train, test = _split(feats, cutoff)
    train = train.withColumn("counts", _recency(train, yearly))
    med = F.percentile("positionOrder", F.lit(0.5), F.col("counts"))
    cell = (train.groupBy("grid_adj", "quali_adj")
            .agg(med.alias("cell_med"), (F.sum("counts") / RECENCY_UNIT).alias("cell_n")))
    by_grid = train.groupBy("grid_adj").agg(med.alias("grid_med"))
    scored = (test.join(cell, ["grid_adj", "quali_adj"], "left").join(by_grid, "grid_adj", "left")
              .withColumn("predicted",
                          F.coalesce((F.col("cell_n") * F.col("cell_med") + shrink * F.col("grid_med"))
                                     / (F.col("cell_n") + shrink),
                                     F.col("grid_med"), F.col("grid_adj").cast("double"))))
    return scored.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                         "predicted")


def _previous_season_rates(feats: DataFrame, yearly: float = 0.7, prior: float = 10.0) -> DataFrame:
    """Per result: not-classified rates over all seasons before its own, overall, for its
    team and for its driver; team and driver rates are shrunk towards the overall rate with
    ``prior`` pseudo-entries.  A season counts ``yearly`` times as much as the one after it.

    Each rate is a running sum over a small per-season table (one row per season, per
    team-season or per driver-season), never over the results themselves.
    """
    dnf = F.col("position").isNull().cast("double")
    earlier = Window.unboundedPreceding
    span = Window.orderBy("race_year").rangeBetween(earlier, -1)
    # Weights grow with the year; a season's own factor is divided out of what came before it.
    growth = F.pow(F.lit(1 / yearly), F.col("race_year") - 2000)
    overall = (feats.groupBy("race_year").agg((F.sum(dnf) * growth).alias("s_dnf"), (F.count(F.lit(1)) * growth).alias("s_n"))
               .select("race_year", (F.sum("s_dnf").over(span) / F.sum("s_n").over(span)).alias("prev_rate")))

    def shrunk(key: str, name: str) -> DataFrame:
        w = Window.partitionBy(key).orderBy("race_year").rangeBetween(earlier, -1)
        per = feats.groupBy("race_year", key).agg((F.sum(dnf) * growth).alias("k_dnf"), (F.count(F.lit(1)) * growth).alias("k_n"))
        return per.select("race_year", key, F.coalesce(F.sum("k_dnf").over(w) / growth, F.lit(0.0)).alias(f"{name}_dnf"),
                          F.coalesce(F.sum("k_n").over(w) / growth, F.lit(0.0)).alias(f"{name}_n"))

    out = (feats.join(overall, "race_year", "left")
           .join(shrunk("constructorId", "t"), ["race_year", "constructorId"], "left")
           .join(shrunk("driverId", "d"), ["race_year", "driverId"], "left"))
    base = F.coalesce(F.col("prev_rate"), F.lit(0.2))
    k = F.lit(prior)
    return (out.withColumn("prev_rate", base)
            .withColumn("team_rate", (F.coalesce("t_dnf", F.lit(0.0)) + k * base) / (F.coalesce("t_n", F.lit(0)) + k))
            .withColumn("driver_rate", (F.coalesce("d_dnf", F.lit(0.0)) + k * base) / (F.coalesce("d_n", F.lit(0)) + k)))


def _logit(c):
    p = F.least(F.greatest(c, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (F.lit(1.0) - p))


def dnf_classifier(results: DataFrame, races: DataFrame, constructors: DataFrame,
                   cutoff: str = RESULTS_CUTOFF) -> DataFrame:
    """Probability that each result of races on or after ``cutoff`` is not classified.

    Logistic regression on the log-odds of the prior seasons' overall, team and driver
    rates, the relative grid slot, a pit-lane start and whether the team is a known one; the season-level rate lets the model follow the
    long-run fall in retirements instead of repeating the training era's average.
    """
    feats = entry_features(results, races)
    known = constructors.select("constructorId").distinct().withColumn("team_known", F.lit(1.0))
    feats = feats.join(known, "constructorId", "left").na.fill({"team_known": 0.0})
    feats = _previous_season_rates(feats).withColumn(
        "label", F.col("position").isNull().cast("double"))
    feats = feats.select("*", _logit(F.col("prev_rate")).alias("f_season"),
                         _logit(F.col("team_rate")).alias("f_team"),
                         _logit(F.col("driver_rate")).alias("f_driver"),
                         (F.col("grid_adj") / F.col("field_size")).alias("f_grid"),
                         (F.col("grid") == 0).cast("double").alias("f_pitlane"),
                         F.col("team_known").alias("f_team_known"))
    cols = ["f_season", "f_team", "f_driver", "f_grid", "f_pitlane", "f_team_known"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    train, test = _split(assembled, cutoff)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4,
                               maxIter=200).fit(train)
    scored = model.transform(test)
    return scored.select(F.col("resultId").alias("result_id"),
                         vector_to_array("probability")[1].alias("p_not_classified"))


def win_probability_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                          cutoff: str = RESULTS_CUTOFF) -> DataFrame:
    """Each entrant's chance of winning, for races on or after ``cutoff`` with one winner.

    A logistic regression on grid and qualifying place (and their logs) scores every
    entrant; the scores are then normalised within each race so they sum to one.
    """
    feats = entry_features(results, races, qualifying).withColumn(
        "label", (F.col("position") == 1).cast("double"))
    feats = feats.withColumn("label", F.coalesce("label", F.lit(0.0)))
    feats = feats.select("*", F.log("grid_adj").alias("f_lgrid"), F.log("quali_adj").alias("f_lquali"),
                         F.col("grid_adj").cast("double").alias("f_grid"),
                         F.col("quali_adj").alias("f_quali"),
                         F.log("field_size").alias("f_lfield"))
    cols = ["f_lgrid", "f_lquali", "f_grid", "f_quali", "f_lfield"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    train, test = _split(assembled, cutoff)
    winners = test.groupBy("raceId").agg(F.sum("label").alias("winners"))
    test = test.join(winners.where(F.col("winners") == 1), "raceId", "left_semi")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4,
                               maxIter=200).fit(train)
    raw = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    total = F.sum("p").over(Window.partitionBy("raceId"))
    return raw.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      (F.col("p") / total).alias("p_win"))


def lap_features(lap_times: DataFrame, races: DataFrame, results: DataFrame,
                 pit_stops: DataFrame) -> DataFrame:
    """Each distinct lap with circuit, season, date, team and whether the car pitted."""
    # Laps are dealt out by car once: copies meet there, and so do the car's team and pit laps.
    laps = unique_laps(dealt_laps(lap_times.select(*LAP_KEY, "milliseconds"), "raceId", "driverId"))
    team = results.groupBy("raceId", "driverId").agg(F.min("constructorId").alias("constructorId"))
    pits = unique_stops(pit_stops).groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("pit_laps"))
    return (laps.join(team, ["raceId", "driverId"], "left").join(pits, ["raceId", "driverId"], "left")
            .withColumn("pit", F.coalesce(F.array_contains("pit_laps", F.col("lap")), F.lit(False)).cast("int")).drop("pit_laps")
            .join(races.select("raceId", "circuitId", F.col("year").alias("race_year"), F.col("date").alias("race_date")),
                  "raceId"))


def lap_time_model(lap_times: DataFrame, races: DataFrame, results: DataFrame, pit_stops: DataFrame,
                   cutoff: str = LAPS_CUTOFF, yearly: float = 0.5, shrink: float = 500.0) -> DataFrame:
    """Predicted time of every lap of races on or after ``cutoff``.

    An additive model: the circuit's median clean lap, plus the median extra time of a pit
    lap and of an opening lap, plus the team's and the driver's shrunk mean offset from the
    circuit's clean lap.  All laps before the cutoff count, each season ``yearly`` times as
    much as the one after it, since pace drifts between eras.  Medians keep pit and incident
    laps from dragging the estimates.
    """
    # The feature table feeds three aggregates and the scoring: build it once.
    feats = written(lap_features(lap_times, races, results, pit_stops), "lap-features")
    train, test = _split(feats, cutoff)

    def med(c):
        return F.percentile_approx(c, 0.5, 10000).cast("double")

    train = train.withColumn("counts", _recency(train, yearly))
    is_clean = (F.col("pit") == 0) & (F.col("lap") > 1)
    clean = train.where(is_clean)
    base = (clean.groupBy("circuitId")
            .agg(F.percentile("milliseconds", F.lit(0.5), F.col("counts")).alias("base")))
    resid = train.join(base, "circuitId", "left").withColumn("res", F.col("milliseconds") - F.col("base"))
    # The global constants come from one pass over the training laps.
    overall, pit_delta, lap1_delta = resid.agg(
        med(F.when(is_clean, F.col("milliseconds")).cast("double")),
        med(F.when(F.col("pit") == 1, F.col("res"))),
        med(F.when((F.col("lap") == 1) & (F.col("pit") == 0), F.col("res")))).collect()[0]
    pit_delta, lap1_delta = pit_delta or 0.0, lap1_delta or 0.0
    # Offsets are shrunk towards zero by ``shrink`` pseudo-laps.
    clean_res = resid.where(is_clean & F.col("res").isNotNull())
    weight = F.col("counts") / RECENCY_UNIT
    offset = F.sum(F.col("res") * weight) / (F.sum(weight) + shrink)
    team = clean_res.groupBy("constructorId").agg(offset.alias("team_off"))
    drv = clean_res.groupBy("driverId").agg(offset.alias("drv_off"))
    scored = (test.join(base, "circuitId", "left").join(team, "constructorId", "left")
              .join(drv, "driverId", "left"))
    pred = (F.coalesce("base", F.lit(overall)) + F.col("pit") * F.lit(pit_delta)
            + F.when(F.col("lap") == 1, F.lit(lap1_delta)).otherwise(F.lit(0.0))
            + F.coalesce("team_off", F.lit(0.0)) + F.coalesce("drv_off", F.lit(0.0)))
    return scored.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         "lap", pred.alias("predicted_ms"))


def car_paces(lap_times: DataFrame) -> DataFrame:
    """Mean and spread of the lap times per race and car, from one shuffle of the laps."""
    laps = unique_laps(dealt_laps(lap_times.select(*LAP_KEY, "milliseconds"), "raceId", "driverId"))
    return laps.groupBy("raceId", "driverId").agg(F.avg("milliseconds").alias("own_mean"), F.stddev_pop("milliseconds").alias("sd"))


def driver_style_clusters(results: DataFrame, lap_times: DataFrame, races: DataFrame,
                          k: int = 4, seed: int = 7) -> DataFrame:
    """Group drivers by career profile into ``k`` clusters (k-means on standardised features).

    pace: median over races of the car's mean lap relative to the race's median car (below
    1 is faster); consistency: mean over races of the spread of the car's lap times relative
    to its mean lap; reliability: share of entries classified; overtaking: mean places
    gained from grid to finish (grid slot > 0, classified finishes).  The laps are read in
    one pass: everything after the per-car aggregate works on one row per car and race.
    """
    per_car = car_paces(lap_times)
    race_ref = per_car.groupBy("raceId").agg(F.percentile_approx("own_mean", 0.5, 10000).alias("race_ref"))
    lap_profile = (per_car.join(race_ref, "raceId")
                   .groupBy("driverId")
                   .agg(F.percentile_approx(F.col("own_mean") / F.col("race_ref"), 0.5, 10000).alias("pace"),
                        F.avg(F.col("sd") / F.col("own_mean")).alias("consistency")))
    res = unique_results(results).join(races.select("raceId"), "raceId", "left_semi")
    res_profile = (res.groupBy("driverId")
                   .agg(F.avg(F.col("position").isNotNull().cast("double")).alias("reliability"),
                        F.avg(F.when((F.col("grid") > 0) & F.col("position").isNotNull(),
                                     F.col("grid") - F.col("position"))).alias("overtaking"),
                        F.count(F.lit(1)).alias("entries")))
    profile = (res_profile.join(lap_profile, "driverId", "left")
               .na.fill({"pace": 1.0, "consistency": 0.0, "overtaking": 0.0})
               .checkpoint(eager=True))
    cols = ["pace", "consistency", "reliability", "overtaking"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(profile)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(F.col("driverId").alias("driver_id"), "cluster", *cols, "entries")
