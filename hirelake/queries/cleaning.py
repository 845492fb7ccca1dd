"""Queries that clean, cast and tag raw postings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions import text
from hirelake.operators import cleaning, tagging, terms
from hirelake.plans.clean import clean_day, merge_clean, rebuild_clean
from hirelake.queries.setting import (
    RUN_TIME,
    TODAY,
    dictionary,
    create_scratch_lake,
    read,
)
from hirelake.sources.inputs import Inputs

_FETCH_KEY = ("posting_id", "ingested_at")


def _tag_raw_postings(spark: SparkSession, sf_dir: str, *list_kinds: str) -> DataFrame:
    raw_df = read(spark, sf_dir, "raw_postings")
    return tagging.with_skills_and_seniority(
        raw_df, dictionary(spark, sf_dir).only(*list_kinds)
    )


def term_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the term lists and flag terms that can never match."""
    return terms.term_dictionary(read(spark, sf_dir, "term_lists"))


def posting_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's search text and cleaned description."""
    return read(spark, sf_dir, "raw_postings").select(
        *_FETCH_KEY,
        text.search_text("title", "description").alias("search_text"),
        text.clean_description("description").alias("clean_description"),
    )


def description_without_markup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's description without HTML tags or entities."""
    return read(spark, sf_dir, "raw_postings").select(
        *_FETCH_KEY,
        text.plain_description("description").alias("plain_description"),
        text.count_tags("description").alias("tags_removed"),
    )


def skill_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the technical and soft skills mentioned in each raw posting."""
    tagged_df = _tag_raw_postings(spark, sf_dir, *terms.SKILL_KINDS)
    return tagged_df.select(
        *_FETCH_KEY, "skills_tech", "skills_soft", "total_skills", "is_tech"
    )


def skill_extraction_unicode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each raw posting's skills, preserving accents and symbols."""
    tagged_df = tagging.with_exact_skills(
        read(spark, sf_dir, "raw_postings"), dictionary(spark, sf_dir)
    )
    return tagged_df.select(*_FETCH_KEY, "skills_tech", "skills_soft")


def seniority_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest seniority level mentioned in each raw posting."""
    return _tag_raw_postings(spark, sf_dir, "level").select(*_FETCH_KEY, "seniority")


def area_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's score for every subject area it matches."""
    scored_df = tagging.with_area_scores(
        read(spark, sf_dir, "raw_postings"), dictionary(spark, sf_dir)
    )
    # Use inline_outer: with plain inline, Spark infers a filter that would score each text twice.
    return scored_df.selectExpr(*_FETCH_KEY, "inline_outer(area_scores)").filter(
        "area IS NOT NULL"
    )


def area_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw posting's main area and all matching areas."""
    tagged_df = tagging.tag(
        read(spark, sf_dir, "raw_postings"), dictionary(spark, sf_dir)
    )
    return tagged_df.select(*_FETCH_KEY, "main_area", "top_score", "areas")


def typed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw posting's employer, work mode, location, publication time and deadline."""
    typed_df = cleaning.with_typed_fields(read(spark, sf_dir, "raw_postings"))
    date_cols = ("published_at", "pub_year", "pub_month", "expires_on")
    return typed_df.select(
        *_FETCH_KEY,
        "company",
        "company_logo",
        "company_url",
        "work_mode",
        "place",
        *date_cols,
    )


def strict_type_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find raw values that fail strict type conversion."""
    return cleaning.find_type_violations(read(spark, sf_dir, "raw_postings"))


def latest_per_load_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest raw version of each posting per load date."""
    return cleaning.latest_per_load_day(read(spark, sf_dir, "raw_postings"))


def clean_day_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaning status (success, skipped, no data or failure) per source and load date."""
    raw_df = read(spark, sf_dir, "raw_postings")
    sources_df = read(spark, sf_dir, "feed_sources")
    return cleaning.batch_status(
        cleaning.check_batches(raw_df), sources_df, cleaning.collect_load_dates(raw_df)
    )


def clean_day_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily cleaning job and return the rows appended to the clean layer."""
    lake = create_scratch_lake(spark, raw=read(spark, sf_dir, "raw_postings"))
    clean_day(lake, Inputs(spark, sf_dir), TODAY, RUN_TIME)
    return lake.clean.read()


def clean_rebuild_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the clean layer from the latest version of every posting and return it."""
    lake = create_scratch_lake(spark, raw=read(spark, sf_dir, "raw_postings"))
    rebuild_clean(lake, Inputs(spark, sf_dir), RUN_TIME)
    return lake.clean.read()


def clean_merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newly cleaned postings and return the clean layer, with one row per source and posting."""
    lake = create_scratch_lake(
        spark,
        raw=read(spark, sf_dir, "raw_postings"),
        clean=read(spark, sf_dir, "clean_postings"),
    )
    merge_clean(lake, Inputs(spark, sf_dir), RUN_TIME)
    return lake.clean.read()
