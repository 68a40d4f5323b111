"""Which documents leave the filtering stages of the pipeline."""

from __future__ import annotations

import random

import corpus_pipeline


def test_filtering_stages_keep_one_clean_text_of_each_kind(spark, scratch_dir):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    texts = {i: " ".join(pick.choices(words, k=80)) for i in range(400)}
    # "zorg" is a made-up insult that marks every fourth text as toxic.
    toxic = {i for i in texts if i % 4 == 0}
    texts |= {i: f"you zorg {texts[i]} zorg" for i in toxic}
    clean = set(texts) - toxic
    texts |= {1001: texts[1].replace(" ", "  "), 1002: texts[2] + " more", 1003: None, 1004: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert left == [sorted(clean | {1001, 1002, 1003, 1004}), sorted(clean | {1002, 1003}),
                    sorted(clean | {1003})]
