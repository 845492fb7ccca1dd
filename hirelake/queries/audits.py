"""Queries that audit the state of the lake."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import audits, history
from hirelake.queries.setting import dictionary, postings, read


def retag_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored postings whose skills or seniority would change under the current term lists."""
    return audits.retag_changes(postings(spark, sf_dir), dictionary(spark, sf_dir))


def term_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw postings matching each configured skill, including skills with no matches."""
    return audits.term_usage(
        read(spark, sf_dir, "raw_postings"), read(spark, sf_dir, "term_lists")
    )


def rerun_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicate appends and superseded versions inflate each month of the clean layer."""
    return audits.measure_rerun_inflation(read(spark, sf_dir, "clean_postings"))


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile every posting across the raw, clean and serving layers."""
    layers = (
        read(spark, sf_dir, table_name)
        for table_name in ("raw_postings", "clean_postings", "served_postings")
    )
    return audits.reconcile_layers(*layers)


def load_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily latency from ingestion to the clean layer against the two-minute target."""
    return audits.load_latency(read(spark, sf_dir, "clean_postings"))


def posting_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's version history with validity periods."""
    return history.build_version_history(read(spark, sf_dir, "raw_postings"))
