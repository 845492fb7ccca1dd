"""Approximate metrics using mergeable sketches, which keep shuffle size independent of row count."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    trim,
    xxhash64,
)

from hirelake.functions.dates import utc_date
from hirelake.functions.text import collapse_white_space
from hirelake.operators.relational import with_costly_column
from hirelake.schemas import PUBLICATION_MONTH

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 512


def hiring_companies(clean: DataFrame) -> DataFrame:
    """Count rows and estimate distinct companies and postings by month and area, by month, and overall."""
    group_cols = [*PUBLICATION_MONTH, "main_area"]
    input_cols = {"companies_estimate": "company", "postings_estimate": "posting_id"}
    # The HLL sketch ignores nulls and empty strings, so hash first to count each as a distinct value.
    sketches = (
        hll_sketch_agg(xxhash64(col), _HLL_LOG_REGISTERS).alias(name)
        for name, col in input_cols.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in input_cols
    )
    return (
        clean.groupBy(*group_cols)
        .agg(count("*").alias("stored_rows"), *sketches)
        .groupingSets([group_cols, list(PUBLICATION_MONTH), []], *group_cols)
        .agg(F.sum("stored_rows").alias("stored_rows"), *estimates)
    )


def estimate_application_window(
    postings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of days from publication to deadline per area, with relative rank error 1/``accuracy``."""
    return (
        postings.withColumn("days", datediff("expires_on", utc_date("published_at")))
        .filter("days >= 0")
        .groupBy("main_area")
        .agg(
            count("*").alias("postings"),
            percentile_approx("days", [0.1, 0.5, 0.9], accuracy).alias("days"),
        )
        .selectExpr(
            "main_area",
            "postings",
            "days[0] AS p10_days",
            "days[1] AS p50_days",
            "days[2] AS p90_days",
        )
    )


def estimate_frequent_titles(
    raw: DataFrame, min_support: float = 0.0025, max_items: int = 10_000
) -> DataFrame:
    """Estimate which titles make up at least ``min_support`` of rows with a title, normalizing case and whitespace.

    The frequent-items sketch has a maximum error of 3.5/``max_items`` times the row count.
    """
    titles = with_costly_column(
        raw, "title", trim(collapse_white_space(lower("title")))
    )
    return (
        titles.filter("title <> ''")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(title, {max_items}) AS sketch"),
            expr("count(*) AS titled"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, causing Spark to fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            expr("sum(titled) AS titled"),
        )
        .selectExpr(
            "titled",
            f"inline(approx_top_k_estimate(sketch, {min(max_items, ceil(2 / min_support))}))",
        )
        .filter(F.col("count") >= min_support * F.col("titled"))
        .selectExpr("item AS common_title", "count AS rows_estimate")
    )
