"""The corpus pipeline from raw documents to packed sequences."""

import os
import random

from pyspark.sql import functions as F


def test_pipeline_on_odd_texts(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    words = {"en": "the of and to in is that it was for on are with as his they at be this from".split(),
             "de": "der die und das ist nicht ein zu den mit sich auf für des dem im eine auch es an".split()}
    prose = {k: " ".join(rng.choices(words["en" if k % 2 else "de"], k=80)) for k in range(60)}
    docs = [(k, t, None if k in (3, 4) else "en" if k % 2 else "de", "web", len(t)) for k, t in prose.items()]
    docs += [(100, None, None, None, None), (101, "", "en", "web", 0), (102, "12 34 --", "en", "web", 8), (103, prose[5], "en", "web", 1),
             (104, prose[7] + "\n" + prose[8], "en", "web", 1), (105, "the end " * 5000, "en", "web", 40_000)]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    stage = corpus_pipeline.STAGES[0][1]
    named = {r.doc_id: r.lang for r in stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
    assert (named[3], named[4]) == ("en", "de") and not {100, 101, 102} & set(named)

    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not kept & {100, 101, 102, 103, 104} and kept >= set(range(60)) and 105 in kept
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
    results = os.path.dirname(packed.inputFiles()[0].removeprefix("file://"))
    assert os.listdir(os.path.dirname(results)) == [str(len(corpus_pipeline.STAGES) - 1)]
