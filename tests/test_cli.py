"""The command line runs a report into a new folder and loads a corpus file."""

from __future__ import annotations

import os

from feedlens.__main__ import main


def test_report_to_folder(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/out"
    main(["report", "corpus_row_count", "--base", sf0001, "--out", out])
    assert spark.read.parquet(out).first()["rows"] > 0


def test_load_corpus(spark, scratch_dir):
    # Made-up corpus lines for the test, one of them malformed.
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "wb") as f:
        f.write('"0","1","d","NONE","u","t"\n"zz","2","d","NONE","u","t"\n'.encode("iso-8859-1"))
    main(["load-corpus", f"{scratch_dir}/csv", "--out", f"{scratch_dir}/loaded"])
    assert spark.read.parquet(f"{scratch_dir}/loaded/rows").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/loaded/malformed").count() == 1


def test_stream_scoring_job(spark, sf001, scratch_dir):
    from feedlens.operators import posts as ops
    from feedlens.operators import sentiment as model_ops
    from feedlens.plans import sentiment
    from feedlens.sources.tables import feed_records
    model_ops.save_model(sentiment.trained_model(spark, sf001), f"{scratch_dir}/model")
    feed_records(spark, sf001).write.parquet(f"{scratch_dir}/topic")
    main(["stream", "scoring", "--folder", f"{scratch_dir}/topic", "--model",
          f"{scratch_dir}/model", "--sink-root", f"{scratch_dir}/sinks",
          "--checkpoint-root", f"{scratch_dir}/cp", "--available-now"])
    scores = spark.read.parquet(f"{scratch_dir}/sinks/scores")
    keyword = ops.keyword_posts(ops.parse_records(feed_records(spark, sf001)))
    assert scores.count() == keyword.count()
    assert {r[0] for r in scores.select("prediction").distinct().collect()} <= {0, 1}


def test_stream_live_job_waits_for_both_queries(spark, sf001, scratch_dir):
    from feedlens.plans import feed
    from feedlens.sources.tables import feed_records
    from feedlens.streaming.sinks import read_snapshot
    feed_records(spark, sf001).write.parquet(f"{scratch_dir}/topic")
    main(["stream", "live", "--folder", f"{scratch_dir}/topic", "--sink-root",
          f"{scratch_dir}/sinks", "--checkpoint-root", f"{scratch_dir}/cp", "--available-now"])
    posts = feed.parsed_posts(spark, sf001)
    counts = read_snapshot(spark, f"{scratch_dir}/sinks/window_counts")
    means = read_snapshot(spark, f"{scratch_dir}/sinks/avg_post_length")
    assert counts.exceptAll(feed.hourly_keyword_counts_of(posts)).count() == 0
    assert means.count() == feed.avg_post_length_of(posts).count()


def test_report_parameters(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/top3"
    main(["report", "top_hashtags", "--base", sf0001, "--out", out, "--param", "k=3"])
    assert spark.read.parquet(out).count() == 3
