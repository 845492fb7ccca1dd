"""Queries that build the analytic tables and the serving layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import analytics, search, serving
from hirelake.plans.analytic import summarize_analytic_partitions, build_analytic_tables
from hirelake.plans.end_to_end import run_end_to_end
from hirelake.plans.lake import Lake
from hirelake.plans.sync import (
    build_search_index,
    refresh_stem_index,
    sync_lake,
    sync_serving,
)
from hirelake.queries.setting import RUN_TIME, TODAY, create_scratch_lake, read
from hirelake.sources.inputs import Inputs

START_OF_YEAR = datetime(TODAY.year, 1, 1)


def _build_and_read_table(
    spark: SparkSession, sf_dir: str, table_name: str
) -> DataFrame:
    lake = create_scratch_lake(spark, clean=read(spark, sf_dir, "clean_postings"))
    build_analytic_tables(lake, TODAY, [table_name])
    return lake.tables[table_name].read()


def posting_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the posting dimension table, with one current row per posting."""
    return _build_and_read_table(spark, sf_dir, "posting_dimension")


def skills_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the table of skill demand by area and seniority."""
    return _build_and_read_table(spark, sf_dir, "skills_monitor").orderBy(
        analytics.monitor_order()
    )


def market_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the counts of new postings and hiring companies by month, area, seniority and work mode."""
    return _build_and_read_table(spark, sf_dir, "market_trends").orderBy(
        analytics.trends_order()
    )


def analytic_layer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all three analytic tables and summarize their partitions."""
    lake = create_scratch_lake(spark, clean=read(spark, sf_dir, "clean_postings"))
    build_analytic_tables(lake, TODAY)
    return summarize_analytic_partitions(lake)


def dimension_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of the dimension as of the start of the year, flagging postings that changed since."""
    return analytics.dimension_as_of(
        read(spark, sf_dir, "clean_postings"), START_OF_YEAR
    )


def serving_sync_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the dimension into the serving table and return the updated table."""
    lake = create_scratch_lake(spark, serving=read(spark, sf_dir, "served_postings"))
    sync_serving(
        analytics.posting_dimension(read(spark, sf_dir, "clean_postings")),
        lake.serving,
        lake.set_aside,
    )
    return lake.serving.read()


def serving_sync_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that the next sync would insert, update or quarantine."""
    dimension = analytics.posting_dimension(read(spark, sf_dir, "clean_postings"))
    return serving.get_pending_changes(
        dimension, read(spark, sf_dir, "served_postings")
    )


def serving_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return the word index of the serving table."""
    lake = create_scratch_lake(spark, serving=read(spark, sf_dir, "served_postings"))
    build_search_index(lake, Inputs(spark, sf_dir))
    return lake.search_index.read()


def serving_stemmed_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all served postings that match each search request after stemming."""
    lake = create_scratch_lake(spark, serving=read(spark, sf_dir, "served_postings"))
    inputs = Inputs(spark, sf_dir)
    refresh_stem_index(lake, inputs)
    hits = search.stemmed_search(
        lake.stem_index.read(),
        inputs.read("stop_words"),
        inputs.read("search_requests"),
    )
    hits_with_titles = hits.join(lake.serving.read(), "posting_id")
    return hits_with_titles.select(
        "search_id", "posting_id", "title", "matched_words", "score"
    )


def search_index_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stem index entries after a serving sync and an incremental index refresh."""
    dimension = analytics.posting_dimension(read(spark, sf_dir, "clean_postings"))
    lake = create_scratch_lake(
        spark,
        serving=read(spark, sf_dir, "served_postings"),
        posting_dimension=dimension,
    )
    refresh_stem_index(lake, Inputs(spark, sf_dir))
    sync_lake(lake, Inputs(spark, sf_dir), lake.serving)
    return search.build_index_entries(lake.stem_index.read(), "stem")


def _create_full_lake(spark: SparkSession, sf_dir: str) -> Lake:
    table_by_layer = {
        "raw": "raw_postings",
        "clean": "clean_postings",
        "serving": "served_postings",
    }
    return create_scratch_lake(
        spark,
        **{
            layer: read(spark, sf_dir, table_name)
            for layer, table_name in table_by_layer.items()
        }
    )


def end_to_end_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline end to end and return the serving table."""
    lake = _create_full_lake(spark, sf_dir)
    run_end_to_end(
        lake, Inputs(spark, sf_dir), RUN_TIME, target=lake.serving
    ).raise_on_failure()
    return lake.serving.read()


def end_to_end_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline with full loads and a clean layer rebuild, and return the skills monitor."""
    lake = _create_full_lake(spark, sf_dir)
    run_end_to_end(
        lake, Inputs(spark, sf_dir), RUN_TIME, mode="full", skip_sync=True
    ).raise_on_failure()
    return lake.skills_monitor.read().orderBy(analytics.monitor_order())
