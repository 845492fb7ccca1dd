"""Size and freshness metrics for stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, timestamp_millis

from hirelake.operators.relational import conform_to_schema, union_all
from hirelake.sources.files import Location
from hirelake.sources.table import Table

_BYTES_PER_MB = 1_048_576
_TABLE_STATS_SCHEMA = {
    "layer_name": "string",
    "present": "boolean",
    "count": "bigint",
    "files": "bigint",
    "length": "bigint",
    "changed": "timestamp",
}


def _get_table_stats(name: str, table: Table) -> DataFrame:
    """Return one row of file statistics plus one row count per partition.

    Files are listed directly because Spark's readers skip hidden files.
    """
    spark = table.spark
    path_exists = Location(spark, table.path).exists()
    stats_dfs = [spark.range(1, numPartitions=1).select()]
    if path_exists:
        file_count = total_bytes = last_modified_ms = 0
        for size, modified_ms in Location(spark, table.path).walk():
            file_count = file_count + 1
            total_bytes = total_bytes + size
            last_modified_ms = max(last_modified_ms, modified_ms)
        file_stats = {
            "files": lit(file_count),
            "length": lit(total_bytes),
            "changed": timestamp_millis(lit(last_modified_ms or None)),
        }
        stats_dfs[0] = stats_dfs[0].withColumns(file_stats)
    if table.is_stored():
        stats_dfs.append(
            table.read().groupBy(*table.version().partition_by).count().select("count")
        )
    return conform_to_schema(
        union_all(stats_dfs).withColumns(
            {"layer_name": lit(name), "present": lit(path_exists)}
        ),
        _TABLE_STATS_SCHEMA,
    )


def build_health_report(tables: Mapping[str, Table]) -> DataFrame:
    """Report each table's row, partition and file counts, size and last modification time.

    Missing tables report zeros. File metrics cover the whole directory, including old versions and hidden files.
    """
    return (
        union_all(_get_table_stats(name, table) for name, table in tables.items())
        .groupBy("layer_name", "present")
        .agg(
            expr("coalesce(sum(count), 0) AS stored_rows"),
            expr("count_if(count > 0) AS partition_count"),
            expr("coalesce(sum(files), 0) AS file_count"),
            expr(f"coalesce(sum(length), 0) / {_BYTES_PER_MB} AS size_mb"),
            expr("max(changed) AS last_modified"),
        )
    )
