"""Dashboard metrics.

These aggregations take postings with a ``filter_id`` and compute results for all filters at once.
Map-side partial aggregation keeps a filter that matches every row from becoming a hot key. The
seniority, work mode, day and area breakdowns also accept pre-aggregated rows from
``count_saved_filter_matches``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
)

from hirelake.functions.dates import utc_date
from hirelake.functions.labels import seniority_label, work_mode_group
from hirelake.functions.lists import concat_labelled_entries
from hirelake.operators.filters import COUNT_COLUMN
from hirelake.operators.relational import conform_to_schema, top_per_group, union_all
from hirelake.schemas import CLEAN_POSTINGS


def _count_by(filtered: DataFrame, column: str, count: str = "postings") -> DataFrame:
    count_expr = (
        F.sum(COUNT_COLUMN) if COUNT_COLUMN in filtered.columns else F.count("*")
    )
    return filtered.groupBy("filter_id", column).agg(count_expr.alias(count))


def _top_k_by_count(
    filtered: DataFrame, column: str, k: int, rank: str, count: str = "postings"
) -> DataFrame:
    return top_per_group(
        _count_by(filtered, column, count),
        ["filter_id"],
        [desc(count), column],
        k,
        rank,
    )


def compute_kpis(filtered: DataFrame, filters: DataFrame, today: date) -> DataFrame:
    """Return one row of KPIs per row of ``filters``. Metrics based on missing columns are 0.

    Each posting is exploded into facets for its company, its area and each of its skills. One
    aggregation then yields all four distinct counts, and the ``all`` facet provides the totals.
    """
    available_cols = filtered.columns
    facets = {
        "all": array(work_mode_group("work_mode")),
        **{
            name: array(name)
            for name in ("company", "main_area")
            if name in available_cols
        },
        "tech": "skills_tech",
        "soft": "skills_soft",
    }
    facet_counts = (
        conform_to_schema(filtered, {"filter_id": "bigint", **CLEAN_POSTINGS})
        .withColumn("day", utc_date("published_at"))
        .select("*", inline(concat_labelled_entries(**facets)).alias("facet", "value"))
        .groupBy("filter_id", "facet", "value")
        .agg(
            expr("count_if(facet = 'all') AS postings"),
            expr(f"count_if(facet = 'all' AND day = DATE '{today}') AS today"),
            expr("count_if(facet = 'all' AND disabilities) AS inclusive"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )
    kpi_exprs = [
        "sum(postings) AS total_postings",
        "sum(today) AS today_postings",
        "count_if(facet = 'company') AS company_count",
        "count_if(facet = 'tech' AND value <> '') AS tech_skills",
        "count_if(facet = 'soft' AND value <> '') AS soft_skills",
        "date_format(min(first_day), 'dd/MM/yyyy') AS first_published",
        "date_format(max(last_day), 'dd/MM/yyyy') AS last_published",
        "sum(postings) FILTER (WHERE value = 'remote') AS remote_postings",
        "sum(postings) FILTER (WHERE value = 'onsite') AS onsite_postings",
        "sum(postings) FILTER (WHERE value = 'hybrid') AS hybrid_postings",
        "sum(inclusive) AS disability_postings",
        "count_if(facet = 'main_area') AS area_count",
    ]
    return (
        filters.select("filter_id")
        .unionByName(facet_counts, allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(*map(expr, kpi_exprs))
        .fillna(0)
        .fillna("N/A")
        .withColumn(
            "remote_pct", expr("100 * remote_postings / greatest(total_postings, 1)")
        )
    )


def seniority_distribution(filtered: DataFrame) -> DataFrame:
    label = seniority_label("seniority").alias("seniority_label")
    return _count_by(filtered, "seniority").select(
        "filter_id", "seniority", label, "postings"
    )


def work_mode_distribution(filtered: DataFrame) -> DataFrame:
    share_pct = expr("100 * postings / sum(postings) OVER (PARTITION BY filter_id)")
    return _count_by(filtered, "work_mode").withColumn("share_pct", share_pct)


def daily_postings(filtered: DataFrame) -> DataFrame:
    dated = filtered.filter("published_at IS NOT NULL").withColumn(
        "published_on", utc_date("published_at")
    )
    return _count_by(dated, "published_on")


def top_areas(filtered: DataFrame, k: int = 10) -> DataFrame:
    return _top_k_by_count(filtered, "main_area", k, "area_rank")


def top_companies(filtered: DataFrame, k: int = 50) -> DataFrame:
    return _top_k_by_count(filtered, "company", k, "company_rank")


def top_tech_skills(filtered: DataFrame, k: int = 15) -> DataFrame:
    mentions = filtered.selectExpr("filter_id", "explode(skills_tech) AS skill").filter(
        "skill <> ''"
    )
    return _top_k_by_count(mentions, "skill", k, "skill_rank", "mentions")


def top_skills(skill_monitor: DataFrame, k: int = 15) -> DataFrame:
    """Return the skill monitor's top ``k`` skills by posting count, across technical and soft skills."""
    sort_cols = [desc("total_postings"), "skill", "skill_kind"]
    return (
        skill_monitor.filter("skill <> ''")
        .groupBy("skill_kind", "skill")
        .agg(F.sum("total_postings").alias("total_postings"))
        .orderBy(*sort_cols)
        .limit(k)
        .withColumn("skill_rank", row_number().over(Window.orderBy(*sort_cols)))
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column's data type and null rate in a single scan. Empty input yields no rows."""
    profiles = [
        struct(lit(name), lit(data_type), count_if(isnull(f"`{name}`"))).cast(
            "struct<column_name: string, data_type: string, null_rows: bigint>"
        )
        for name, data_type in rows.dtypes
    ]
    return (
        rows.agg(F.count("*").alias("all_rows"), array(*profiles).alias("profiles"))
        .filter("all_rows > 0")
        .selectExpr("inline(profiles)", "all_rows")
        .selectExpr("* EXCEPT (all_rows)", "100 * null_rows / all_rows AS null_pct")
    )


def panels(
    dimension: DataFrame, filtered: DataFrame, match_counts: DataFrame
) -> DataFrame:
    """Union all breakdowns. The column profile covers the whole dimension, so its ``filter_id`` is null."""
    breakdowns = {
        "seniority_distribution": (
            seniority_distribution(match_counts),
            "seniority",
            "postings",
        ),
        "work_mode_distribution": (
            work_mode_distribution(match_counts),
            "work_mode",
            "postings",
        ),
        "top_areas": (top_areas(match_counts), "main_area", "postings", "area_rank"),
        "top_tech_skills": (
            top_tech_skills(filtered),
            "skill",
            "mentions",
            "skill_rank",
        ),
        "daily_postings": (daily_postings(match_counts), "published_on", "postings"),
        "company_ranking": (
            top_companies(filtered),
            "company",
            "postings",
            "company_rank",
        ),
        "column_profile": (column_profile(dimension), "column_name", "null_rows"),
    }
    value_cols = {"label": "string", "amount": "bigint", "label_rank": "int"}
    schema = {"filter_id": "bigint", "panel": "string", **value_cols}
    return union_all(
        conform_to_schema(
            df.withColumnsRenamed(dict(zip(names, value_cols))).withColumn(
                "panel", lit(panel)
            ),
            schema,
        )
        for panel, (df, *names) in breakdowns.items()
    )
