"""Build the analytics tables: the posting dimension, the skills monitor and the market trends."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from hirelake.functions.dates import timestamp_ntz_literal
from hirelake.functions.lists import concat_labelled_entries
from hirelake.operators.relational import latest_per_key
from hirelake.schemas import DIMENSION, PUBLICATION_MONTH

# Order by ingestion time first, so reprocessing an old version doesn't make it current again.
CLEAN_VERSION = ("ingested_at", "processed_at")
SKILL_GROUP = ("main_area", "seniority", "skill_kind", "skill")
MARKET_GROUP = (*PUBLICATION_MONTH, "main_area", "seniority", "work_mode")


def monitor_order() -> list[Column]:
    return [desc_nulls_first(name) for name in ("main_area", "total_postings")]


def trends_order() -> list[Column]:
    return [desc_nulls_first(name) for name in (*PUBLICATION_MONTH, "new_postings")]


def current_postings(clean: DataFrame) -> DataFrame:
    """Return the latest record for each posting in the clean layer, across all job boards."""
    return latest_per_key(clean, ["posting_id"], CLEAN_VERSION)


def posting_dimension(clean: DataFrame) -> DataFrame:
    """Build the dimension from each posting's latest record, breaking ties deterministically by source name."""
    return latest_per_key(
        clean, ["posting_id"], [*CLEAN_VERSION, "source_name"]
    ).select(*DIMENSION)


def dimension_as_of(clean: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the dimension; ``superseded`` flags postings with a later ingestion."""
    attributes = [name for name in DIMENSION if name != "posting_id"]
    eligible_version = when(
        col("processed_at") <= timestamp_ntz_literal(as_of), struct(*CLEAN_VERSION)
    )
    return (
        clean.groupBy("posting_id")
        .agg(
            max_by(struct(*attributes, "ingested_at"), eligible_version).alias("known"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            "posting_id",
            "known.*",
            "last_ingested_at > known.ingested_at AS superseded",
        )
        .drop("ingested_at")
    )


def explode_skills(postings: DataFrame) -> DataFrame:
    """Explode both skill arrays to one row per non-null entry, adding ``skill_kind`` and ``skill``."""
    entries = concat_labelled_entries(tech="skills_tech", soft="skills_soft")
    return postings.select("*", inline(entries).alias("skill_kind", "skill")).filter(
        "skill IS NOT NULL"
    )


def skills_monitor(clean: DataFrame, run_date: date) -> DataFrame:
    """Count mentions of each skill by area and seniority across all rows, including historical versions."""
    counts = (
        explode_skills(clean)
        .groupBy(*SKILL_GROUP)
        .agg(count("*").alias("total_postings"))
    )
    return counts.withColumn("reference_date", lit(run_date))


def postings_per_company(clean: DataFrame) -> DataFrame:
    """Count rows by market group and company. Unlike the market trends, these counts are additive."""
    return clean.groupBy(*MARKET_GROUP, "company").agg(count("*").alias("new_postings"))


def trends_of_companies(company_counts: DataFrame) -> DataFrame:
    return company_counts.groupBy(*MARKET_GROUP).agg(
        F.sum("new_postings").alias("new_postings"),
        count("*").alias("hiring_companies"),
    )


def market_trends(clean: DataFrame) -> DataFrame:
    """Count rows and distinct companies (null counts as one) by month, area, seniority and work mode."""
    return trends_of_companies(postings_per_company(clean))
