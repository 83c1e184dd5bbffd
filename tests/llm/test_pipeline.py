"""All stages in a row over a table with repeated rows and ids.  All texts are made up."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeats_do_not_multiply(spark, tmp_dir):
    rng = random.Random(4)

    def prose():
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(80, 160)))

    kind, other = [prose() for _ in range(60)], prose()
    mean = [prose() + " dreadful vile horrid" * 9 for _ in range(20)]
    rows = [(i, text, "en", "abc"[i % 3], 1) for i, text in enumerate(kind + mean)]
    rows += [rows[0]] * 2 + [(1, other, "en", "b", 1), (1, mean[0], "en", "b", 1), (None, None, None, None, None), (500, "", "en", "a", 0)]
    rows += [(900 + i, kind[5], "en", "c", 1) for i in range(4)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, int(i >= 60)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, tmp_dir), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = [r.text for r in docs.collect()]
    assert sorted(text for text in left if text) == sorted([*kind, other]) and len(left) == 62
    mixed = corpus_pipeline.mix_sources(spark, docs, tmp_dir).collect()
    assert max(Counter(r.text for r in mixed).values()) <= 2
    assert {r.doc_id for r in mixed if r.text == other} <= {1}
    assert corpus_pipeline.run(spark, tmp_dir).where("start = 0").count() == len(mixed)


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
