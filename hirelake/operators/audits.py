"""Data quality audits: stale tags, unused terms, duplicate rows, layer reconciliation and load latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor, struct

from hirelake.functions.dates import seconds_between
from hirelake.functions.lists import skill_set
from hirelake.operators import tagging
from hirelake.operators.analytics import current_postings, explode_skills
from hirelake.operators.cleaning import SOURCE_POSTING_KEY
from hirelake.operators.relational import (
    null_safe_join,
    latest_per_key,
    union_all,
    with_costly_column,
)
from hirelake.operators.terms import SKILL_KINDS, Dictionary, term_dictionary
from hirelake.schemas import PUBLICATION_MONTH

LATENCY_TARGET_SECONDS = 120


def retag_changes(postings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the clean postings whose technical skills or seniority would change if retagged with ``dictionary``."""
    stored = postings.withColumn("old_skills", skill_set("skills_tech")).selectExpr(
        "posting_id",
        "title",
        "clean_description AS description",
        "old_skills",
        "seniority AS old_seniority",
    )
    retagged = tagging.with_skills_and_seniority(
        stored, dictionary.only("tech", "level")
    )
    return (
        with_costly_column(retagged, "new", struct("skills_tech", "seniority"))
        .filter(
            "new.skills_tech <> old_skills OR new.seniority IS DISTINCT FROM old_seniority"
        )
        .selectExpr(
            "posting_id",
            "array_except(new.skills_tech, old_skills) AS added_skills",
            "array_except(old_skills, new.skills_tech) AS removed_skills",
            "old_seniority",
            "new.seniority AS new_seniority",
        )
    )


def term_usage(raw: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Count the latest raw postings and the employers tagged with each configured skill; 0 if it never matches."""
    latest = latest_per_key(raw, SOURCE_POSTING_KEY, ["ingested_at"])
    matches = explode_skills(
        tagging.with_skills_and_seniority(latest, Dictionary.from_table(term_lists))
    ).selectExpr(
        "skill_kind AS list_kind",
        "skill AS term",
        "company_id",
        "load_date",
        "true AS used",
    )
    configured_skills = term_dictionary(term_lists).filter(
        col("list_kind").isin(*SKILL_KINDS)
    )
    return (
        union_all([matches, configured_skills.select("list_kind", "term")])
        .groupBy("list_kind", "term")
        .agg(
            count("used").alias("postings"),
            count_distinct("company_id").alias("employers"),
            F.max("load_date").alias("last_loaded"),
        )
    )


def measure_rerun_inflation(clean: DataFrame) -> DataFrame:
    """Compare each month's stored row count with its counts of distinct versions and current postings."""
    stored = clean.groupBy(*PUBLICATION_MONTH).agg(
        count("*").alias("stored_rows"),
        count_distinct(struct("posting_id", "ingested_at")).alias("versions"),
    )
    current = (
        current_postings(clean)
        .groupBy(*PUBLICATION_MONTH)
        .agg(count("*").alias("current_postings"))
    )
    return (
        null_safe_join(stored, current, PUBLICATION_MONTH, "left")
        .withColumn("inflation", expr("stored_rows / current_postings"))
        .fillna(0, ["current_postings"])
    )


def reconcile_layers(raw: DataFrame, clean: DataFrame, served: DataFrame) -> DataFrame:
    """Return each posting's latest raw and clean ingestion times and its reconciliation status across layers."""
    layers = [
        raw.selectExpr("posting_id", "ingested_at AS raw_ingested_at"),
        clean.selectExpr("posting_id", "ingested_at AS clean_ingested_at"),
        served.selectExpr("posting_id", "true AS served"),
    ]
    finding = """CASE WHEN clean_ingested_at IS NULL AND raw_ingested_at IS NULL THEN 'served_only'
                      WHEN clean_ingested_at IS NULL THEN 'not_cleaned'
                      WHEN raw_ingested_at > clean_ingested_at THEN 'clean_outdated'
                      WHEN NOT served THEN 'not_served'
                      ELSE 'present' END"""
    return (
        union_all(layers)
        .filter("posting_id IS NOT NULL")
        .groupBy("posting_id")
        .agg(
            expr("max(raw_ingested_at) AS raw_ingested_at"),
            expr("max(clean_ingested_at) AS clean_ingested_at"),
            expr("count(served) > 0 AS served"),
        )
        .withColumn("finding", expr(finding))
    )


def load_latency(
    clean: DataFrame, target_seconds: int = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Compute exact latency percentiles per load date, from a version's ingestion to its first clean row.

    To avoid sorting a whole day in one task, a histogram with one-second buckets locates each
    percentile. Only the distinct latencies in that bucket, at most a million, are then sorted.
    """
    latencies = (
        clean.groupBy("load_date", "posting_id", "ingested_at")
        .agg(F.min("processed_at").alias("processed_at"))
        .select(
            "load_date", seconds_between("ingested_at", "processed_at").alias("delay")
        )
        .withColumn("second", floor("delay"))
    )
    day_window = Window.partitionBy("load_date")
    percentile_buckets = (
        latencies.groupBy("load_date", "second")
        .agg(count("*").alias("in_second"), F.max("delay").alias("longest"))
        .select(
            "*",
            F.sum("in_second").over(day_window).alias("versions"),
            expr(f"sum(IF(second < {target_seconds}, in_second, 0))")
            .over(day_window)
            .alias("within_target"),
            F.max("longest").over(day_window).alias("max_delay"),
            (
                F.sum("in_second").over(day_window.orderBy("second")) - col("in_second")
            ).alias("before"),
        )
        .selectExpr(
            "*",
            "(versions + 1) DIV 2 - before AS median_place",
            "(95 * versions + 99) DIV 100 - before AS p95_place",
        )
        .filter(
            "median_place BETWEEN 1 AND in_second OR p95_place BETWEEN 1 AND in_second"
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("load_date", "second").orderBy("delay")
    )
    return (
        null_safe_join(latencies, percentile_buckets, ["load_date", "second"])
        .groupBy(*percentile_buckets.columns, "delay")
        .count()
        .withColumn("place", cumulative_count)
        .groupBy("load_date", "versions", "within_target")
        .agg(
            expr(
                "double(min(delay) FILTER (WHERE place >= median_place)) AS median_seconds"
            ),
            expr("double(min(delay) FILTER (WHERE place >= p95_place)) AS p95_seconds"),
            expr("double(max(max_delay)) AS max_seconds"),
        )
    )
