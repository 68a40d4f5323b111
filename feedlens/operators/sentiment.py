"""The text sentiment model: token counts and logistic regression in Spark ML.

Pipeline: tokens (a SQL transformer built on the shared tokenizer), term
counts over a vocabulary of at most ``vocab_size`` terms learned from the
training rows only, and an unregularised binary logistic regression. The
vocabulary is chosen with the distributed top-k of
:mod:`feedlens.operators.vocabulary`, so ties at the cut-off are broken by
term and the model is reproducible. The fitted pipeline is saved and loaded
by path, so scoring jobs (batch and streaming) never retrain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, StringType, StructField, StructType,
)

from feedlens.config import path_exists, shared_root
from feedlens.functions.text import tokens_sql
from feedlens.operators.logistic import fit_classifiers
from feedlens.operators.vocabulary import term_totals, top_terms

VOCAB_SIZE = 262_144
MAX_ITER = 100
TOLERANCE = 1e-6


def tokenizer(input_col: str = "text", output_col: str = "words") -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {tokens_sql(input_col)} AS `{output_col}` FROM __THIS__")


def fit_sentiment_models(train: DataFrame, reg_params: Sequence[float],
                         vocab_size: int = VOCAB_SIZE, text_col: str = "text",
                         label_col: str = "label") -> list[PipelineModel]:
    """Fit tokens -> term counts -> logistic regression on ``train``, once for each L2
    regularisation strength, over one vocabulary.

    The vocabulary (at most ``vocab_size`` terms, a proven bound) and the final weights
    are all that is brought to the driver, as any count-vector model does; the
    optimizer's vectors stay in the tasks (see :mod:`feedlens.operators.logistic`).
    """
    tok = tokenizer(text_col)
    words = tok.transform(train.select(text_col, label_col))
    vocab = [r["term"] for r in top_terms(term_totals(words), vocab_size)
             .orderBy("term_index").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab or [""], inputCol="words", outputCol="features")
    rows = vectorizer.transform(words).select(
        "features", label_col, F.size("words").alias("length"))
    lr = LogisticRegression(featuresCol="features", labelCol=label_col,
                            maxIter=MAX_ITER, regParam=0.0, elasticNetParam=0.0,
                            tol=TOLERANCE, family="binomial")
    classifiers = fit_classifiers(lr, rows, len(vectorizer.vocabulary), reg_params)
    return [PipelineModel(stages=[tok, vectorizer, c]) for c in classifiers]


def fit_sentiment_model(train: DataFrame, vocab_size: int = VOCAB_SIZE,
                        text_col: str = "text", label_col: str = "label") -> PipelineModel:
    """The model without regularisation."""
    return fit_sentiment_models(train, [0.0], vocab_size, text_col, label_col)[0]


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` plus an integer ``prediction`` (1 positive, 0 negative)."""
    if text_col != "text":
        df = df.withColumn("text", F.col(text_col))
    scored = model.transform(df)
    return scored.drop("words", "features", "rawPrediction", "probability").withColumn(
        "prediction", F.col("prediction").cast("int"))


def model_location(spark: SparkSession, corpus_path: str) -> str:
    """Where the model trained on ``corpus_path`` is kept: below the shared
    folder, keyed by the path, size and modification time of every file of the
    corpus, so a changed corpus gets a new model."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(corpus_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, stamps = fs.listFiles(hpath, True), []
    while files.hasNext():
        file = files.next()
        stamps.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(stamps)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/models/sentiment-{digest}"


def save_model(model: PipelineModel, path: str) -> None:
    """Save ``model`` at ``path``, which must not exist yet."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``term_index, term, weight``: the model's coefficient of each term.

    The vocabulary and coefficients already live on the driver as part of
    the model (at most ``VOCAB_SIZE`` entries); they are handed to Spark once.
    """
    vectorizer = model.stages[1]
    classifier = model.stages[2]
    weights = classifier.coefficients.toArray().tolist()
    rows = [(i, term, float(weights[i])) for i, term in enumerate(vectorizer.vocabulary)]
    schema = StructType([StructField("term_index", IntegerType()),
                         StructField("term", StringType()),
                         StructField("weight", DoubleType())])
    return spark.createDataFrame(rows, schema)
