"""The corpus pipeline on a few made-up documents, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline

ITEM = "a farmer sells apples at the market and keeps the rest for winter so how many are left at home now"


def test_stages_keep_clean_documents(spark, out_dir):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices(["ba", "lo", "mi", "ter", "sun", "ga", "ri", "pol", "ne", "cu"], k=rng.randrange(1, 5)))
    clean = lambda: [word() for _ in range(rng.randrange(60, 120))]
    texts, toxic = [], []
    for i in range(600):
        words = clean()
        if i % 4 == 0:
            for _ in range(12):
                words[rng.randrange(len(words))] = "zwirxkvo" + word()
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    near = texts[1] + " ending"
    rows = [(i, t, "s", i) for i, t in enumerate(texts)]
    rows += [(700, near, "s", 0), (701, " ".join(clean()) + " " + ITEM, "s", 0), (1, texts[1], "s", 1), (None, None, None, None), (702, "", None, 0)]
    schema = "doc_id long, text string, source string, mix long"
    spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{out_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, out_dir), name)
        kept[name] = [r["doc_id"] for r in docs.collect()]
        assert docs.columns == ["doc_id", "text", "source", "mix"] + ["shard"] * (name == "sharding")
    wrong = sum(toxic[i] for i in kept["toxicity"] if i is not None and i < 600)
    missing = sum(not toxic[i] for i in set(range(600)) - set(kept["toxicity"]))
    assert wrong <= 8 and missing <= 4
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {700}
    assert kept["near_duplicates"].count(1) == 1 and None in kept["near_duplicates"]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {701}
    assert set(kept["source_mix"]) <= set(kept["decontamination"])
    assert sorted(map(str, kept["source_mix"])) == sorted(map(str, kept["sharding"]))
