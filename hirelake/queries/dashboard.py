"""Queries for the dashboard and its explorer."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import analytics, dashboard, explorer, phrases
from hirelake.operators.filters import (
    PostingFilter,
    match_saved_filters,
    count_saved_filter_matches,
)
from hirelake.operators.relational import move_columns_to_front
from hirelake.plans.analytic import build_analytic_tables, dashboard_panels
from hirelake.plans.clean import clean_day
from hirelake.queries.setting import (
    RUN_TIME,
    TODAY,
    create_scratch_lake,
    postings,
    read,
)
from hirelake.schemas import DIMENSION
from hirelake.sources.csv_files import export_csv
from hirelake.sources.inputs import Inputs
from hirelake.sources.scratch import ScratchFolder, materialize

EXAMPLE_SEARCH_PATTERN = "sistemas|dados.*(jr|júnior)"

# Criteria for the entry-level data postings shortlist: publication month, and description and title keywords.
SHORTLIST_MONTH = 12
INCLUDE_KEYWORDS = (
    "python",
    "sql",
    "pipeline",
    "etl",
    "data engineering",
    "data engineer",
)
EXCLUDE_KEYWORDS = (
    "pl",
    "estágio",
    "intern",
    "internship",
    "sênior",
    "pleno",
    "senior",
    "sr",
    "lead",
    "coordenador",
    "estagiário",
    "jovem aprendiz",
)


def _get_filtered_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return match_saved_filters(
        postings(spark, sf_dir), read(spark, sf_dir, "saved_filters")
    )


def _get_filter_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_saved_filter_matches(
        postings(spark, sf_dir), read(spark, sf_dir, "saved_filters")
    )


def filter_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that match each saved filter."""
    return _get_filtered_postings(spark, sf_dir).select("filter_id", "posting_id")


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    return dashboard.compute_kpis(
        _get_filtered_postings(spark, sf_dir),
        read(spark, sf_dir, "saved_filters"),
        TODAY,
    )


def seniority_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings by seniority for each saved filter."""
    return dashboard.seniority_distribution(_get_filter_counts(spark, sf_dir))


def work_mode_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of postings by work mode for each saved filter."""
    return dashboard.work_mode_distribution(_get_filter_counts(spark, sf_dir))


def daily_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings by publication date for each saved filter."""
    return dashboard.daily_postings(_get_filter_counts(spark, sf_dir))


def top_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 areas by posting count for each saved filter."""
    return dashboard.top_areas(_get_filter_counts(spark, sf_dir))


def top_tech_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most frequent technical skills for each saved filter."""
    return dashboard.top_tech_skills(_get_filtered_postings(spark, sf_dir))


def company_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 companies by posting count for each saved filter."""
    return dashboard.top_companies(_get_filtered_postings(spark, sf_dir))


def top_skills_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most in-demand skills in the skills monitor, technical or soft."""
    return dashboard.top_skills(
        analytics.skills_monitor(read(spark, sf_dir, "clean_postings"), TODAY)
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type and null rate of each dimension column."""
    return dashboard.column_profile(postings(spark, sf_dir).select(*DIMENSION))


def dashboard_lake_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the day's postings, build the analytic tables and return all panels for every saved filter."""
    lake = create_scratch_lake(
        spark,
        raw=read(spark, sf_dir, "raw_postings"),
        clean=read(spark, sf_dir, "clean_postings"),
    )
    clean_day(lake, Inputs(spark, sf_dir), TODAY, RUN_TIME)
    build_analytic_tables(lake, TODAY)
    return dashboard_panels(lake, read(spark, sf_dir, "saved_filters"))


def explorer_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that match the example pattern in any of the explorer's text columns."""
    return explorer.select_display_columns(
        explorer.search(postings(spark, sf_dir), EXAMPLE_SEARCH_PATTERN)
    )


def explorer_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dashboard's default view to CSV and read it back."""
    view = explorer.select_display_columns(
        PostingFilter.default_view(TODAY).apply(postings(spark, sf_dir))
    )
    return export_csv(view, f"{ScratchFolder(spark).path}/postings")


def keyword_shortlist_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return December's entry-level data postings with their key phrases."""
    leading_cols = (
        "title",
        "company",
        "job_url",
        "place",
        "published_at",
        "clean_description",
    )
    month_postings = postings(spark, sf_dir).filter(f"pub_month = {SHORTLIST_MONTH}")
    shortlist = explorer.filter_by_keywords(
        month_postings, INCLUDE_KEYWORDS, EXCLUDE_KEYWORDS
    )
    shortlist = materialize(
        shortlist.select(
            "posting_id", "work_mode", "seniority", "main_area", *leading_cols
        )
    )
    stop_words = read(spark, sf_dir, "stop_words")
    return move_columns_to_front(
        phrases.with_keywords(shortlist, stop_words), leading_cols
    )
