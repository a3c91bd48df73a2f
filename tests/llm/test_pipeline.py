"""The whole pipeline over documents made up here."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    say = lambda n: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))
    clean = [(i, say(80), "en", f"s{i % 3}", 0) for i in range(30)]
    passage = say(15)
    other = [(100, clean[0][1], "en", "s0", 0), (101, clean[1][1] + " more", "en", "s1", 0), (102, "short", "en", "s1", 0),
             (103, say(40) + " " + passage + " " + say(40), "en", "s2", 0), (104, None, None, None, None), clean[2]]
    spark.createDataFrame(clean + other, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == sorted([*range(30), 2, 100, 101, 103])
    assert left[1] == [*range(30), 103] and left[2] == list(range(30))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= set(range(30)) and {r.shard for r in result} == {""}
    assert sum(len(r.text.split()) for r in result) in range(3598, 3603)
