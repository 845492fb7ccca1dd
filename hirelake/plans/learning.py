"""Jobs that train models on the clean layer and persist the results."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.functions.labels import UNKNOWN_SENIORITY
from hirelake.operators import classifiers, segments
from hirelake.operators.analytics import current_postings
from hirelake.operators.tagging import GENERAL_AREA, SENIORITY_BY_LIST_NAME
from hirelake.plans.lake import Lake
from hirelake.sources.scratch import materialize
from hirelake.sources.table import Table

log = logging.getLogger(__name__)


class PredictionResult(NamedTuple):
    predictions: DataFrame
    accuracy: classifiers.Accuracy


def suggest_areas(lake: Lake, cutoff: datetime) -> PredictionResult:
    """Train an area classifier on labeled postings ingested before ``cutoff`` and predict on the rest."""
    is_labeled = isnotnull("main_area")
    return _predict_and_evaluate(
        lake,
        lake.area_model,
        cutoff,
        is_labeled,
        "main_area",
        "predicted_area",
        GENERAL_AREA,
    )


def suggest_seniority(lake: Lake, cutoff: datetime) -> PredictionResult:
    """Train a seniority classifier on labeled postings ingested before ``cutoff`` and predict on the rest."""
    is_labeled = col("seniority").isin(*SENIORITY_BY_LIST_NAME.values())
    return _predict_and_evaluate(
        lake,
        lake.seniority_model,
        cutoff,
        is_labeled,
        "seniority",
        "predicted_seniority",
        UNKNOWN_SENIORITY,
    )


def _predict_and_evaluate(
    lake: Lake,
    model_table: Table,
    cutoff: datetime,
    is_labeled: Column,
    label_col: str,
    prediction_col: str,
    fallback: str | int,
) -> PredictionResult:
    postings = current_postings(lake.clean.read())
    is_train = coalesce(
        is_labeled & (col("ingested_at") < timestamp_ntz_literal(cutoff)), lit(False)
    )
    model_table.overwrite(classifiers.train(postings.filter(is_train), label_col))
    predictions = materialize(
        classifiers.predict(
            postings.filter(~is_train),
            model_table.read(),
            label_col,
            prediction_col,
            fallback,
        )
    )
    accuracy = classifiers.compute_accuracy(
        predictions.filter(is_labeled), label_col, prediction_col
    )
    log.info(
        "%s is right for %.1f%% of %d held-out postings",
        prediction_col,
        100 * accuracy.share,
        accuracy.tested,
    )
    return PredictionResult(predictions, accuracy)


def discover_segments(lake: Lake) -> DataFrame:
    """Cluster the current postings by skills, write the segment profiles and return the assignments."""
    assignments = segments.assign_segments(current_postings(lake.clean.read()))
    assignments = materialize(assignments.select("posting_id", "skills", "segment"))
    lake.segments.overwrite(segments.segment_profiles(assignments))
    return assignments
