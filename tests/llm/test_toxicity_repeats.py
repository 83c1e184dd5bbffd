"""Toxicity scores do not depend on how the rows are dealt out."""

from paddock.llm.toxicity import toxicity_scores


def test_scores_stay_after_repartitioning(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    first, second = ({r.doc_id: round(r.score, 9) for r in toxicity_scores(dealt, own).collect()}
                     for dealt, own in ((docs, labels), (docs.repartition(7, "source"), labels.repartition(5))))
    assert first == second
