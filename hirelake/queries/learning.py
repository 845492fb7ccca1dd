"""Queries that train models on postings or match resumes to postings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import resumes
from hirelake.operators.market import open_on
from hirelake.plans import learning
from hirelake.plans.lake import Lake
from hirelake.queries.setting import (
    TODAY,
    dictionary,
    create_scratch_lake,
    postings,
    read,
)

TRAINING_CUTOFF = datetime(2025, 12, 1)


def _create_clean_lake(spark: SparkSession, sf_dir: str) -> Lake:
    return create_scratch_lake(spark, clean=read(spark, sf_dir, "clean_postings"))


def area_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on postings ingested before the cutoff and predict the area of later ones."""
    return learning.suggest_areas(
        _create_clean_lake(spark, sf_dir), TRAINING_CUTOFF
    ).predictions


def seniority_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on postings ingested before the cutoff and predict the seniority of later and unlabeled ones."""
    return learning.suggest_seniority(
        _create_clean_lake(spark, sf_dir), TRAINING_CUTOFF
    ).predictions


def posting_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a market segment to each posting with at least one technical skill."""
    assignments = learning.discover_segments(_create_clean_lake(spark, sf_dir))
    return assignments.selectExpr(
        "posting_id", "size(skills) AS skill_count", "segment"
    )


def resume_skill_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 open postings for each resume, ranked by technical skill match."""
    open_postings = open_on(postings(spark, sf_dir), TODAY)
    return resumes.match_by_skills(
        read(spark, sf_dir, "resumes"), open_postings, dictionary(spark, sf_dir)
    )


def resume_text_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 open postings for each resume, ranked by full-text similarity."""
    return resumes.match_by_text(
        read(spark, sf_dir, "resumes"), open_on(postings(spark, sf_dir), TODAY)
    )
