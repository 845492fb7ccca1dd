"""Text classifiers trained on tagged postings to suggest labels without term lists.

The model is naive Bayes over word features, with chi-squared feature selection. It is stored as a
table of (feature, label, weight). Training is an aggregation and prediction is a join, so neither
the training data nor the vocabulary has to fit on one machine.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    transform,
)

from hirelake.functions.text import or_empty, words
from hirelake.operators.relational import null_safe_join

# Bias feature present in every posting. Its weights are the labels' log prior probabilities.
_PRIOR_FEATURE = ""
# Store weights as fixed-point integers so that their sums don't depend on row order.
_WEIGHT_SCALE = 1_000_000


class Accuracy(NamedTuple):
    correct: int
    tested: int

    @property
    def share(self) -> float:
        return self.correct / max(self.tested, 1)


def _extract_features() -> Column:
    """Return a posting's distinct words and the bias feature. Title words also get a ``title:`` feature."""
    title_words, description_words = (
        words(or_empty(name)) for name in ("title", "clean_description")
    )
    title_features = transform(title_words, lambda word: concat(lit("title:"), word))
    return array_distinct(
        concat(
            array(lit(_PRIOR_FEATURE)), title_features, title_words, description_words
        )
    )


def train(
    examples: DataFrame,
    label_col: str,
    smoothing: float = 2.0,
    min_examples: int = 3,
    min_chi_squared: float = 4.0,
) -> DataFrame:
    """Train a model to predict ``label_col``. ``min_chi_squared`` is per degree of freedom."""
    examples = examples.withColumnRenamed(label_col, "label").filter(
        "label IS NOT NULL"
    )
    priors = (
        examples.groupBy("label")
        .count()
        .agg(
            expr("collect_list(struct(label, count)) AS labels"),
            expr("sum(count) AS examples"),
        )
        .selectExpr("inline(labels)", "examples", "size(labels) - 1 AS freedom")
        .selectExpr("label", "count / examples AS prior", "examples", "freedom")
    )
    counts = (
        examples.select("label", explode(_extract_features()).alias("feature"))
        .groupBy("feature", "label")
        .count()
    )
    per_feature = "OVER (PARTITION BY feature)"
    is_prior = f"feature = '{_PRIOR_FEATURE}'"
    weight = f"IF({is_prior}, ln(prior), ln(1 + count / ({smoothing} * prior)))"
    return (
        null_safe_join(counts, priors, ["label"])
        .selectExpr(
            "*",
            f"sum(count) {per_feature} AS uses",
            f"sum(count / prior * count) {per_feature} AS spread",
        )
        .withColumn(
            "chi_squared", expr("(spread / uses - uses) / (1 - uses / (examples + 1))")
        )
        .filter(
            f"{is_prior} OR (uses >= {min_examples} AND chi_squared > {min_chi_squared} * freedom)"
        )
        .selectExpr("feature", "label", f"bigint({weight} * {_WEIGHT_SCALE}) AS weight")
    )


def predict(
    postings: DataFrame,
    model: DataFrame,
    label_col: str,
    prediction_col: str,
    fallback: str | int,
) -> DataFrame:
    """Return each posting's id, stored label and predicted label (``fallback`` if the model is empty)."""
    features = postings.select(
        "posting_id", label_col, explode(_extract_features()).alias("feature")
    )
    best_label = max_by("label", struct("evidence", "label"))
    return (
        null_safe_join(features, model, ["feature"], "left")
        .groupBy("posting_id", label_col, "label")
        .agg(F.sum("weight").alias("evidence"))
        .groupBy("posting_id", label_col)
        .agg(
            coalesce(
                best_label, lit(fallback).cast(model.schema["label"].dataType)
            ).alias(prediction_col)
        )
    )


def compute_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> Accuracy:
    return Accuracy(
        *predictions.agg(
            count_if(col(label_col) == col(prediction_col)), count("*")
        ).first()
    )
