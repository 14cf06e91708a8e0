"""Predicting a log record's level from its message.

Training labels are the stored levels trimmed and upper-cased, used only when
they are one of the four canonical levels; variants ('WARNING', 'ERR') and NULL
levels are left out of training but still labelled. The model is a Spark ML
pipeline: message words (letters and digits, lower-cased, digit runs folded to
one token so ids and durations do not spread over many features), word pairs,
hashed term counts and a multinomial naive Bayes classifier. Training is one
distributed aggregation over all labelled rows, scoring is a map-only pass, and
the fitted model (classes x hashed features) is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import normalize_level

LEVELS = ["INFO", "WARN", "ERROR", "DEBUG"]

NUM_FEATURES = 1 << 16


def _label(level: F.Column) -> F.Column:
    norm = normalize_level(level)
    expr = None
    for i, name in enumerate(LEVELS):
        expr = (F.when(norm == F.lit(name), F.lit(float(i))) if expr is None
                else expr.when(norm == F.lit(name), F.lit(float(i))))
    return expr


def level_pipeline(smoothing: float = 0.5) -> Pipeline:
    """Unfitted pipeline from a ``message`` column to a ``prediction`` column."""
    prepare = SQLTransformer(statement=(
        "SELECT *, regexp_replace(message, '[0-9]+', ' 0 ') AS _text FROM __THIS__"))
    words = RegexTokenizer(inputCol="_text", outputCol="_words", gaps=False,
                           pattern=r"[\p{L}\p{M}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=NUM_FEATURES)
    model = NaiveBayes(featuresCol="_features", labelCol="label", modelType="multinomial",
                       smoothing=smoothing)
    return Pipeline(stages=[prepare, words, pairs, merge, tf, model])


def training_rows(logs: DataFrame) -> DataFrame:
    """(message, label) for records with a canonical level and a message."""
    return (logs.where(F.col("message").isNotNull())
            .select("message", _label(F.col("level")).alias("label"))
            .where(F.col("label").isNotNull()))


def fit_level_model(logs: DataFrame) -> PipelineModel:
    return level_pipeline().fit(training_rows(logs))


def predict_levels(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """(doc_id, predicted_level) for every record; NULL when the message is NULL."""
    names = F.array(*[F.lit(n) for n in LEVELS])
    scored = model.transform(logs.where(F.col("message").isNotNull()).select("doc_id", "message"))
    predicted = scored.select("doc_id", F.element_at(names, F.col("prediction").cast("int") + 1)
                              .alias("predicted_level"))
    unscored = (logs.where(F.col("message").isNull())
                .select("doc_id", F.lit(None).cast("string").alias("predicted_level")))
    return predicted.unionByName(unscored)


def label_logs(logs: DataFrame) -> DataFrame:
    """Fit on the labelled records and label every record."""
    return predict_levels(fit_level_model(logs), logs)


def accuracy(model: PipelineModel, logs: DataFrame) -> dict[str, float]:
    """Share of labelled records predicted right, overall and for ERROR (one small job)."""
    rows = training_rows(logs)
    scored = model.transform(rows)
    err = float(LEVELS.index("ERROR"))
    row = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("all"),
        F.avg(F.when(F.col("label") == err, (F.col("prediction") == err).cast("double")))
        .alias("error")).first()
    return {"all": float(row["all"] or 0.0), "error": float(row["error"] or 0.0)}
