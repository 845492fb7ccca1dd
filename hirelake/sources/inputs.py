"""Readers for the input tables in the landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from hirelake.functions.dates import to_utc_ntz
from hirelake.schemas import INPUT_TABLES, to_ddl
from hirelake.sources.files import Location
from hirelake.sources.table import create_empty_df


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read feed pages stored as one response body per file under ``load_id=.../page_offset=...``.

    Each file is treated as an HTTP 200 response, with its modification time as ``fetched_at``.
    """
    responses = spark.read.schema(
        "value string, load_id bigint, page_offset bigint"
    ).text(folder, wholetext=True)
    return responses.select(
        xxhash64("_metadata.file_path").alias("page_id"),
        "load_id",
        "page_offset",
        to_utc_ntz("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("payload"),
    )


def _file_uri() -> Column:
    """Return the row's source file URI, normalized to match Spark's file listings and error messages."""
    return regexp_replace("_metadata.file_path", r"^(\w+):/(?!/)", "$1:///")


@dataclass(frozen=True)
class Inputs:
    """Input tables at ``<folder>/<name>.<format>``, each a single file or a directory.

    Declared schemas are applied on read: unknown columns are dropped and missing columns are null.
    If ``response_folder`` is set, batch jobs read feed pages from raw response files instead.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    response_folder: str | None = None

    def _is_bare(self, name: str) -> bool:
        return name == "feed_pages" and self.response_folder is not None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        if self._is_bare(name):
            return read_response_files(self.spark, self.response_folder)
        reader = self.spark.read.format(self.file_format).schema(
            to_ddl(INPUT_TABLES[name])
        )
        # A truncated feed line is read as a response with a null load_id, so it doesn't block any source.
        return reader.load(
            self.path(name), mode="PERMISSIVE" if name == "feed_pages" else "FAILFAST"
        )

    def read_optional(self, name: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist."""
        path_exists = Location(self.spark, self.path(name)).exists()
        return (
            self.read(name)
            if path_exists
            else create_empty_df(self.spark, INPUT_TABLES[name])
        )

    def read_sound(
        self, name: str, materialize_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[str]]:
        """Apply ``materialize_fn`` to a table, retrying without any files that fail to read.

        Return its result and the paths of the fully or partially corrupt files.
        """
        df, corrupt_files = self.read(name), self._files_with_cut_off_lines(name)
        while True:
            try:
                return materialize_fn(df), corrupt_files
            except Py4JJavaError as error:
                message = str(error)
                failed_files = [
                    path
                    for path in df.inputFiles()
                    if path in message and path not in corrupt_files
                ]
                if "FAILED_READ_FILE" not in message or not failed_files:
                    raise
                df, corrupt_files = (
                    df.filter(~_file_uri().isin(failed_files)),
                    corrupt_files + failed_files,
                )

    def _files_with_cut_off_lines(self, name: str) -> list[str]:
        if (name, self.file_format) != ("feed_pages", "json") or self._is_bare(name):
            return []
        lines = self.spark.read.json(
            self.path(name),
            "page_id bigint, cut string",
            columnNameOfCorruptRecord="cut",
        )
        return [
            file
            for file, _ in lines.filter("cut IS NOT NULL")
            .groupBy(_file_uri())
            .max("page_id")
            .collect()
        ]
