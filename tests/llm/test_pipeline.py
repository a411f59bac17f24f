"""The whole way from documents to token files, on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_end_once_each_time_they_are_taken(spark, tmp_path):
    """Bad documents, copies and benchmark passages go; the others come out whole, each end marked once."""
    rng = random.Random(8)
    words = [f"w{n}" for n in range(3000)]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(60, 200))) for i in range(300)}
    texts |= {i: texts[i - 300] + " more" for i in range(300, 310)}
    passage = " ".join(rng.choices(words, k=40))
    texts |= {310: texts[0][:200] + " " + passage, 311: " ".join(rng.choices(words, k=9000))}
    texts |= {i: "junk " * rng.randrange(20, 90) + "!!! $$$" for i in range(400, 500)}
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()] + [(999, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 400), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixes = []
    stages = corpus_pipeline.STAGES
    current = docs
    for name, stage in stages[:-1]:
        current = stage(spark, current, str(tmp_path))
        current.write.parquet(f"{tmp_path}/{name}")
        current = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(docs.columns) <= set(current.columns)
        mixes.append({r.doc_id for r in current.select("doc_id").distinct().collect()})
    assert mixes[0] == {i for i in texts if i < 400}
    assert mixes[1] == mixes[0] - set(range(300, 310)) and mixes[2] == mixes[1] - {310}
    mix = current.toPandas()
    tokens = stages[-1][1](spark, current, str(tmp_path)).toPandas()
    words_out = mix["n_words"].sum()
    assert len(tokens) == len(mix) and tokens["n_tokens"].sum() >= words_out + mix["ends"].sum()
    assert (mix["ends"].groupby(mix["doc_id"]).sum() <= 3).all()
    assert set(mix.loc[mix["doc_id"] == 311, "first"]) <= {0, 4096, 8192}
