"""Shared setup for the predefined queries: the fixed as-of date, input readers and scratch lakes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.analytics import current_postings
from hirelake.operators.terms import Dictionary
from hirelake.plans.lake import Lake
from hirelake.sources.inputs import Inputs
from hirelake.sources.scratch import ScratchFolder

RUN_TIME = datetime(2026, 1, 15, 23)
TODAY = RUN_TIME.date()


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return Inputs(spark, sf_dir).read(table_name)


def postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return current_postings(read(spark, sf_dir, "clean_postings"))


def dictionary(spark: SparkSession, sf_dir: str) -> Dictionary:
    return Dictionary.from_table(read(spark, sf_dir, "term_lists"))


def create_scratch_lake(spark: SparkSession, **initial: DataFrame) -> Lake:
    return Lake(spark, ScratchFolder(spark).path, **initial)
