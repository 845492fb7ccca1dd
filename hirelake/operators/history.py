"""Posting version history (SCD Type 2), built from repeated fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from hirelake.operators.cleaning import SOURCE_POSTING_KEY

TRACKED_COLUMNS = ("title", "description", "workplace_type", "application_deadline")
DISPLAY_COLUMNS = ("title", "workplace_type")

_POSTING_HOUR_KEY = (*SOURCE_POSTING_KEY, "hour")


def build_version_history(
    raw: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    display_columns: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Collapse consecutive fetches with equal ``tracked_columns`` into one version with a validity period.

    Fetches per posting are unbounded, so they are windowed by hour and only the hourly aggregates
    share a per-posting window. Content is compared by SHA-256 hash to avoid shuffling descriptions.
    """
    content_hash = unhex(sha2(to_json(struct(*tracked_columns)), 256))
    fetches = (
        raw.withColumn(
            "hour", expr("unix_date(date(ingested_at)) * 24 + hour(ingested_at)")
        )
        .filter(
            "source_name IS NOT NULL AND posting_id IS NOT NULL AND hour IS NOT NULL"
        )
        .select(
            *_POSTING_HOUR_KEY,
            "ingested_at",
            *display_columns,
            content_hash.alias("content"),
        )
        .distinct()
    )
    hour_window = Window.partitionBy(*_POSTING_HOUR_KEY).orderBy("ingested_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep the first fetch of each hour and every content change within that hour.
    run_starts = fetches.select(
        "*",
        row_number().over(hour_window).alias("place"),
        lag("content").over(hour_window).alias("content_before"),
        count("*").over(full_hour_window).alias("hour_fetches"),
    ).filter("content IS DISTINCT FROM content_before")

    version_start = expr("struct(ingested_at, fetches_before + place AS fetch_no)")
    return (
        run_starts.join(_compute_hour_boundaries(run_starts), list(_POSTING_HOUR_KEY))
        .filter("place > 1 OR NOT continues")
        .withColumn("start", version_start)
        .withColumn(
            "version_no", col("versions_before") + row_number().over(hour_window)
        )
        .withColumn("next", coalesce(lead("start").over(hour_window), "next_start"))
        .selectExpr(
            *SOURCE_POSTING_KEY,
            "int(version_no) AS version_no",
            "ingested_at AS valid_from",
            "next.ingested_at AS valid_to",
            "coalesce(next.fetch_no, all_fetches + 1) - start.fetch_no AS fetches",
            *display_columns,
        )
    )


def _compute_hour_boundaries(run_starts: DataFrame) -> DataFrame:
    """Return each hour's version continuation flag, prior fetch and version counts, and next version start."""
    hourly_stats = run_starts.groupBy(*_POSTING_HOUR_KEY).agg(
        expr("count(*) AS runs"),
        expr("max(hour_fetches) AS fetches"),
        expr("min(struct(ingested_at, place, content)) AS first_run"),
        expr(
            "min(struct(ingested_at, place, content)) FILTER (WHERE place > 1) AS second_run"
        ),
        expr("max_by(content, place) AS last_content"),
    )
    posting_window = Window.partitionBy(*SOURCE_POSTING_KEY)
    running_window = posting_window.orderBy("hour")
    later_hours_window = posting_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_start_sql = "IF(opener IS NULL, NULL, struct(opener.ingested_at, fetches_before + opener.place AS fetch_no))"
    return (
        hourly_stats.withColumn(
            "continues",
            lag("last_content")
            .over(running_window)
            .eqNullSafe(col("first_run.content")),
        )
        .selectExpr(
            "*",
            "runs - int(continues) AS starts",
            "IF(continues, second_run, first_run) AS opener",
        )
        .withColumn(
            "fetches_before", F.sum("fetches").over(running_window) - col("fetches")
        )
        .select(
            *_POSTING_HOUR_KEY,
            "continues",
            "fetches_before",
            (F.sum("starts").over(running_window) - col("starts")).alias(
                "versions_before"
            ),
            F.min(expr(first_start_sql)).over(later_hours_window).alias("next_start"),
            F.sum("fetches").over(posting_window).alias("all_fetches"),
        )
    )
