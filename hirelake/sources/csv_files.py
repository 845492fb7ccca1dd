"""Read and write CSV exports without trimming or truncating values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.operators.serving import join_array_columns

# RFC 4180 quoting. Spark's defaults would trim whitespace and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so limit their size.
_ROWS_PER_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export with an explicit schema. Empty strings read as null, as CSV cannot distinguish them."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV to a new directory, with arrays joined into strings, and read the result back."""
    flattened_df = join_array_columns(df)
    flattened_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, quoteAll=True
    )
    return read_csv(df.sparkSession, path, flattened_df.schema)
