"""Rule-based quality filter, written with DataFrame operations only.

Plain counts come first: a document with few words, or made up mostly of
repeated three-word windows, fails. The others are judged by three kinds of
n-grams: whole words, pairs of neighbouring words, and the characters that end each
word, which also tell of words seen once. Each kind is hashed into buckets of its
own, and two multinomials over them are compared, one of documents trusted to be
good and one of the whole corpus. A document is kept if its log-likelihood ratio per
n-gram reaches a fixed threshold in every kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import SPACES, documents, labels

#: Buckets of each kind of hashed n-grams; bounds the table of weights.
BUCKETS = 1 << 15

#: Kinds of n-grams: words, pairs and endings.
KINDS = 3

#: Characters of the n-gram that ends each word.
NGRAM = 3

#: Least log-likelihood ratio per n-gram of a kept document, in each kind.
THRESHOLD = -0.5

#: Trusted documents used at most; they are looked up by broadcast.
TRUSTED_ROWS = 20_000

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def _words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, words, hashes`` of every row; a null text is empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
            .withColumn("words", F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))


def _ngrams() -> F.Column:
    """The buckets of a row's words, pairs and endings, as one array of each kind."""
    bucket = lambda kind, x: (F.pmod(x, F.lit(BUCKETS)) + kind * BUCKETS).cast("int")
    return F.array(
        F.transform("hashes", lambda word: bucket(0, word)),
        F.zip_with(F.expr("slice(hashes, 1, greatest(size(hashes) - 1, 0))"),
                   F.expr("slice(hashes, 2, size(hashes))"),
                   lambda word, following: bucket(1, F.xxhash64(word, following))),
        F.transform("words", lambda word: bucket(2, F.xxhash64(F.right(word, F.lit(NGRAM))))))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a three-word window found at least twice.

    Each window becomes one number, its hash above and its position in the low
    ``bits``, as many as the text needs; sorting puts equal windows side by side.
    Every array is a column of its own, so that none is computed per element.
    """
    return (rows.withColumn("bits", F.length(F.bin(F.size("words"))))
            .withColumn("windows", F.sort_array(F.expr(
                "transform(slice(hashes, 3, greatest(size(hashes) - 2, 0)), (third, i) ->"
                " shiftleft(xxhash64(hashes[i], hashes[i + 1], third), bits) | i)")))
            .withColumn("starts", F.expr(
                "array_sort(transform(filter(windows, (w, i) ->"
                " shiftright(w, bits) = shiftright(get(windows, i - 1), bits)"
                " or shiftright(w, bits) = shiftright(get(windows, i + 1), bits)),"
                " w -> w & (shiftleft(1L, bits) - 1)))"))
            .withColumn("n_repeat_words", F.expr(
                "aggregate(zip_with(starts, slice(starts, 2, size(starts)),"
                " (a, b) -> least(coalesce(b - a, 3L), 3L)),"
                " 0L, (total, covered) -> total + covered)"))
            .drop("windows", "starts", "bits"))


def _with_counts(rows: DataFrame) -> DataFrame:
    """Adds the counts of words, characters, symbols and repeated lines."""
    has_word = lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != ""
    return (rows.withColumn("lines", F.filter(F.split("text", "\n"), has_word))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.length(
                F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(
                F.array_distinct("lines"))).cast("long"))
            .drop("text", "lines"))


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``ngram, weight``: log-likelihood ratio of every bucket, trusted over corpus.

    Counts every document of ``docs``; ``trusted`` lists ``doc_id`` of at most
    ``TRUSTED_ROWS`` documents known to be good. (A plain ``explode`` would have the
    optimizer compute all arrays once more, in a filter for empty ones.)
    """
    good = trusted.select("doc_id").distinct().withColumn("good", F.lit(1))
    counted = (_words(docs, id_col, text_col).withColumn("ngrams", F.flatten(_ngrams()))
               .join(F.broadcast(good), "doc_id", "left")
               .select("good", F.explode_outer("ngrams").alias("ngram"))
               .groupBy("ngram").agg(F.count("ngram").alias("all"),
                                     F.count(F.col("good") + F.col("ngram")).alias("good")))
    # At most KINDS * BUCKETS rows from here on.
    buckets = docs.sparkSession.range(KINDS * BUCKETS).select(F.col("id").cast("int").alias("ngram"))
    kind = Window.partitionBy(F.floor(F.col("ngram") / BUCKETS))
    share = lambda n: (F.col(n) + 1) / (F.sum(n).over(kind) + BUCKETS)
    return (buckets.join(counted, "ngram", "left").na.fill(0, ["all", "good"])
            .select("ngram", F.log(share("good") / share("all")).alias("weight")))


def rate_documents(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` of every row.

    The score is the least of the three kinds' mean weights. Null and empty texts
    have no words, fail the base rule and have no score. Repeated rows are rated
    each; other columns of ``docs`` are ignored.
    """
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # One array in the order of the buckets, looked up by position. It is read in one
    # place only, so that the optimizer moves it there and no row carries a copy.
    table = weights.agg(F.transform(F.array_sort(F.collect_list(F.struct("ngram", "weight"))),
                                    lambda w: w["weight"]).alias("weights")).scalar()
    mean = lambda ngrams, by: F.when(F.size(ngrams) > 0, F.aggregate(
        ngrams, F.lit(0.0), lambda total, n: total + F.get(by, n)) / F.size(ngrams))
    least = F.transform("tables", lambda by: F.array_min(
        F.transform("ngrams", lambda ngrams: mean(ngrams, by))))
    return (_with_counts(_with_repeats(_words(docs, id_col, text_col)))
            .select(*counts, _ngrams().alias("ngrams"), F.array(table).alias("tables"))
            .select(*counts, F.get(least, F.lit(0)).alias("score"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(
                F.col("score") >= threshold, F.lit(False))))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule-based verdict on every document, trusting those labelled good."""
    docs = documents(spark, base)
    trusted = (labels(spark, base).where("quality = 1 and doc_id is not null")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS))
    return rate_documents(docs, ngram_weights(docs, trusted))
