"""Elo ratings that change once per season."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.workspace import written


def season_elo(placings: DataFrame, start: float = 1500.0, gain: float = 200.0, scale: float = 400.0) -> DataFrame:
    """(entrant, rating, events, peak) from (season, event, entrant, place), one row per entrant of an event.

    All events of a season use the ratings from before it.  In an event an entrant scores
    the mean, over the others, of its result (1 ahead, 0.5 level, 0 behind) less the result
    that the ratings expect; after the season it gains ``gain`` times its mean score.
    ``peak`` is the highest rating after a season it took part in.  Events with one entrant
    don't count.

    Expectations depend on the season and the two entrants only, so events are first added
    up per season and pair.  Each season is then one grouped sum over its pairs; the driver
    holds one rating per entrant.
    """
    spark = placings.sparkSession
    fields = (placings.withColumn("others", F.count("*").over(Window.partitionBy("event")) - 1).where("others > 0")
              .withColumn("share", 1 / F.col("others")))
    rivals = fields.select("event", F.col("entrant").alias("rival"), F.col("place").alias("rival_place"))
    result = F.when(F.col("place") < F.col("rival_place"), 1.0).when(F.col("place") == F.col("rival_place"), 0.5).otherwise(0.0)
    pairs = written(fields.join(rivals, "event").where("entrant != rival").groupBy("season", "entrant", "rival")
                    .agg(F.sum("share").alias("share"), F.sum(result * F.col("share")).alias("scored")), "season-pairs")
    entries = written(fields.groupBy("season", "entrant").agg(F.count("*").alias("events")), "season-entries")
    pairs = pairs.join(entries, ["season", "entrant"]).persist()

    ratings, peaks = {}, {}
    for season in sorted(row.season for row in entries.select("season").distinct().collect()):
        known = spark.createDataFrame(pd.DataFrame({"id": list(ratings), "known": list(ratings.values())}), "id long, known double")
        own, other = (known.select(F.col("id").alias(name), F.col("known").alias(f"{name}_rating")) for name in ("entrant", "rival"))
        lead = F.coalesce("rival_rating", F.lit(start)) - F.coalesce("entrant_rating", F.lit(start))
        expected = F.col("share") / (1 + F.pow(F.lit(10.0), lead / scale))
        gains = (pairs.where(F.col("season") == season).join(own, "entrant", "left").join(other, "rival", "left")
                 .groupBy("entrant").agg((gain * F.sum(F.col("scored") - expected) / F.first("events")).alias("gained")).collect())
        for row in gains:
            ratings[row.entrant] = ratings.get(row.entrant, start) + row.gained
            peaks[row.entrant] = max(peaks.get(row.entrant, float("-inf")), ratings[row.entrant])
    pairs.unpersist()
    final = pd.DataFrame({"entrant": list(ratings), "rating": list(ratings.values()), "peak": [peaks[entrant] for entrant in ratings]})
    return (spark.createDataFrame(final, "entrant long, rating double, peak double")
            .join(entries.groupBy("entrant").agg(F.sum("events").alias("events")), "entrant").select("entrant", "rating", "events", "peak"))
