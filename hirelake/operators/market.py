"""Job market aggregations. Each takes current postings, one row per posting, and scans them once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lit,
    struct,
    trunc,
)

from hirelake.functions.dates import utc_date
from hirelake.functions.labels import work_mode_group
from hirelake.functions.lists import concat_labelled_entries, skill_set


def _count_skills_by_group(
    postings: DataFrame, group_column: str, **skills_by_kind: Column
) -> DataFrame:
    """Count ``postings`` per group, skill kind and skill, with the group total in ``group_postings``.

    An empty sentinel skill is added to every posting, so its count gives the group total.
    """
    skill_entries = concat_labelled_entries(marker=array(lit("")), **skills_by_kind)
    return (
        postings.select(
            group_column, inline(skill_entries).alias("skill_kind", "skill")
        )
        .groupBy(group_column, "skill_kind", "skill")
        .agg(count("*").alias("postings"))
        .withColumn(
            "group_postings", F.max("postings").over(Window.partitionBy(group_column))
        )
        .filter("skill_kind <> 'marker'")
    )


def skill_penetration(postings: DataFrame) -> DataFrame:
    """Compute the percentage of postings in each area that require each skill."""
    skill_counts = _count_skills_by_group(
        postings,
        "main_area",
        tech=skill_set("skills_tech"),
        soft=skill_set("skills_soft"),
    )
    return skill_counts.selectExpr(
        "* EXCEPT (group_postings)",
        "group_postings AS area_postings",
        "100 * postings / group_postings AS penetration_pct",
    )


def skill_monthly_change(postings: DataFrame) -> DataFrame:
    """Compute monthly posting counts and month-over-month growth for each technical skill."""
    dated_postings = postings.filter("published_at IS NOT NULL")
    dated_postings = dated_postings.withColumn(
        "month_start", trunc(utc_date("published_at"), "month")
    )
    previous_row = lag(struct("month_start", "postings")).over(
        Window.partitionBy("skill").orderBy("month_start")
    )
    return (
        _count_skills_by_group(
            dated_postings, "month_start", tech=skill_set("skills_tech")
        )
        .withColumn("earlier", previous_row)
        .selectExpr(
            "month_start",
            "skill",
            "postings",
            "100 * postings / group_postings AS share_pct",
            "IF(add_months(earlier.month_start, 1) = month_start, earlier.postings, 0) AS previous_postings",
        )
        .withColumn(
            "growth_pct",
            expr("try_divide(100 * (postings - previous_postings), previous_postings)"),
        )
    )


def company_profiles(postings: DataFrame) -> DataFrame:
    """Summarize each company's total, technical and remote postings, distinct skills, top area and date range."""
    facets = concat_labelled_entries(
        area=array("main_area"), skill=skill_set("skills_tech")
    )
    return (
        postings.withColumn("is_remote", work_mode_group("work_mode") == "remote")
        .select("*", inline(facets).alias("facet", "value"))
        .groupBy("company_id", "facet", "value")
        .agg(
            expr("count_if(facet = 'area') AS in_area"),
            expr("count_if(facet = 'area' AND is_tech) AS tech"),
            expr("count_if(facet = 'area' AND is_remote) AS remote"),
            expr("min(published_at) AS earliest"),
            expr("max(published_at) AS latest"),
        )
        .groupBy("company_id")
        .agg(
            expr("sum(in_area) AS postings"),
            expr("sum(tech) AS tech_postings"),
            expr("sum(remote) AS remote_postings"),
            expr("count_if(facet = 'skill') AS distinct_skills"),
            expr("min_by(value, struct(-in_area, value)) AS top_area"),
            expr("min(earliest) AS first_published"),
            expr("max(latest) AS last_published"),
        )
    )


def place_distribution(postings: DataFrame) -> DataFrame:
    """Count postings and employers per location. Locations with only commas and spaces are treated as null."""
    total_postings = postings.agg(count("*")).scalar()
    return (
        postings.groupBy(expr("IF(btrim(place, ', ') <> '', place, NULL) AS place"))
        .agg(
            count("*").alias("postings"),
            count_if("is_tech").alias("tech_postings"),
            count_distinct("company_id").alias("employers"),
        )
        .withColumn("share_pct", 100 * col("postings") / total_postings)
    )


def open_on(postings: DataFrame, as_of_date: date) -> DataFrame:
    """Return the postings that have no deadline or expire on or after ``as_of_date``."""
    return postings.filter(isnull("expires_on") | (col("expires_on") >= as_of_date))


def open_postings_per_day(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open, newly opened and closing postings per day and area.

    Each posting emits an open and a close event instead of one row for every day it is open, so the
    running sum covers at most one row per area and calendar day.
    """
    start_sql = f"DATE '{start_date}'"
    end_sql = f"DATE '{end_date}'"
    return (
        postings.withColumn("published_on", utc_date("published_at"))
        .withColumn("counted_from", expr(f"greatest(published_on, {start_sql})"))
        .filter(
            f"published_on <= {end_sql} AND counted_from <= coalesce(expires_on, {end_sql})"
        )
        .selectExpr(
            "main_area",
            """stack(2, counted_from, 1, int(published_on = counted_from), 0,
                        expires_on,   0, 0,                                1) AS (day, enters, opens, closes)""",
        )
        .filter(f"day <= {end_sql}")
        .groupBy("main_area", "day")
        .agg(*(F.sum(name).alias(name) for name in ("enters", "opens", "closes")))
        .selectExpr(
            "*",
            "sum(enters - closes) OVER (PARTITION BY main_area ORDER BY day) AS open_after",
            f"coalesce(lead(day - 1) OVER (PARTITION BY main_area ORDER BY day), {end_sql}) AS unchanged_until",
        )
        .withColumn("open_on", expr("explode(sequence(day, unchanged_until))"))
        .selectExpr(
            "open_on",
            "main_area",
            "open_after + IF(open_on = day, closes, 0) AS open_postings",
            "IF(open_on = day, opens, 0) AS opened",
            "IF(open_on = day, closes, 0) AS closing",
        )
        .filter("open_postings > 0")
    )
