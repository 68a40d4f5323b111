"""Tokens, hashtags, corpus dates and the corpus CSV reader on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.functions.text import hashtags_in_text, tokens
from feedlens.functions.time import corpus_wall_time, utc_iso_text
from feedlens.sources.corpus_csv import read_corpus_csv


def test_tokens(spark):
    rows = [("  Two  Leading\tTab ",), ("  ",), (None,), ("NaN",), ("ÉCOLE Été",),
            ("a\x0bb\x0cc\rd\ne",)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string")
           .select(tokens("text")).collect()]
    assert got == [["", "", "two", "", "leading", "tab"], [], None, ["nan"], ["école", "été"],
                   ["a", "b", "c", "d", "e"]]


def test_hashtags(spark):
    # Made-up post text for the test.
    text = "#café #हिन्दी ##a_1 # #Rain #rain end#x"
    got = spark.createDataFrame([(text,), (None,)], "t string").select(
        hashtags_in_text(F.col("t"))).collect()
    assert got[0][0] == ["#café", "#ह", "#a_1", "#Rain", "#rain", "#x"]
    assert got[1][0] == []


def test_corpus_dates(spark):
    texts = ["Mon Apr 06 22:19:45 PDT 2009", "Tue Apr 06 22:19:45 PDT 2009",
             "Xxx Apr 06 22:19:45 PDT 2009", "Mon Apr 6 01:02:03 PDT 2009", "junk", None,
             "Wed Apr 31 10:00:00 UTC 2025", "2025-04-06T10:00:00", "",
             "Sun Jun 01 23:59:59 PST 2025"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string")
           .select(corpus_wall_time(F.col("d"))).collect()]
    assert got == [dt.datetime(2009, 4, 6, 22, 19, 45), dt.datetime(2009, 4, 6, 22, 19, 45),
                   None, dt.datetime(2009, 4, 6, 1, 2, 3), None, None, None, None, None,
                   dt.datetime(2025, 6, 1, 23, 59, 59)]


def test_iso_text(spark):
    rows = [(dt.datetime(2026, 3, 2, 0, 42, 43, 668000),), (dt.datetime(2026, 3, 2, 0, 42, 43),)]
    got = [r[0] for r in spark.createDataFrame(rows, "ts timestamp")
           .select(utc_iso_text(F.col("ts"))).collect()]
    assert got == ["2026-03-02T00:42:43.668000+00:00", "2026-03-02T00:42:43+00:00"]


def test_corpus_csv_reader(spark, scratch_dir):
    # Made-up corpus lines in ISO-8859-1, including one malformed line.
    lines = [
        '"0","1","Mon Apr 06 22:19:45 PDT 2009","NONE","ann","caf\xe9, ""q"" \xa3"',
        '"4","2","Mon Apr 06 22:19:45 PDT 2009","NONE","bob","NaN"',
        '"4","3","","NONE","cy","  "',
        '"x","4","d","NONE","dee","bad label"',
        '"0","5",,"NONE","eve","\ttab and trailing "',
    ]
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/part.csv", "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("iso-8859-1"))
    load = read_corpus_csv(spark, f"{scratch_dir}/csv")
    rows = {r["ids"]: r for r in load.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[1]["text"] == 'café, "q" £'
    assert rows[2]["text"] == "NaN"
    assert rows[3]["text"] == "  "
    assert rows[5]["text"] == "\ttab and trailing " and rows[5]["date"] is None
    assert load.malformed.count() == 1


def test_corpus_csv_reader_sets_aside_bad_lines_whatever_is_read(spark, scratch_dir):
    # Made-up lines: a bad label, too many fields, and two good lines.
    lines = ['"x","1","d","NONE","u","t"', '"0","2","d","NONE","u","t","extra"',
             '"0","3","d","NONE","u","t"', '"4","4","d","NONE","u","t"']
    os.makedirs(f"{scratch_dir}/csv2")
    with open(f"{scratch_dir}/csv2/part.csv", "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("iso-8859-1"))
    load = read_corpus_csv(spark, f"{scratch_dir}/csv2")
    assert sorted(r[0] for r in load.rows.select("ids").collect()) == [3, 4]
    assert load.rows.count() == 2
    assert load.malformed.count() == 2


def test_term_counts_in_row(spark):
    from feedlens.functions.text import with_term_counts
    rows = [(["b", "a", "b", "", "a", "b"],), ([],), (None,), (["x"],)]
    df = spark.createDataFrame(rows, "w array<string>")
    got = [r["term_counts"] for r in with_term_counts(df, F.col("w")).collect()]
    as_pairs = [None if g is None else [(x["term"], x["tf"]) for x in g] for g in got]
    assert as_pairs == [[("", 1), ("a", 2), ("b", 3)], [], None, [("x", 1)]]
