"""Merge independently written Parquet extracts of the clean layer whose column types differ."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from hirelake.operators.analytics import CLEAN_VERSION
from hirelake.operators.relational import union_all


def merge_extracts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the latest row per posting across the named extracts, widening column types as needed.

    ``<name>_rows`` counts the posting's rows in each extract. The extracts are read separately
    because Parquet schema merging fails on mismatched types.
    """
    combined_df = union_all(
        spark.read.parquet(path).withColumn("_extract", lit(name))
        for name, path in paths.items()
    )
    row_struct = struct(*combined_df.drop("posting_id", "_extract").columns)
    row_counts = {f"{name}_rows": count_if(col("_extract") == name) for name in paths}
    return (
        combined_df.groupBy("posting_id")
        .agg(
            max_by(row_struct, struct(*CLEAN_VERSION)).alias("latest"),
            *(count.alias(name) for name, count in row_counts.items()),
        )
        .select("posting_id", "latest.*", *row_counts)
    )
