"""Helpers for reading landed files as a stream and starting streaming jobs.

Every job takes ``interval``: the trigger interval in seconds, or None to process all available data and stop.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hirelake.schemas import INPUT_TABLES, Columns, to_ddl
from hirelake.sources.inputs import Inputs
from hirelake.sources.scratch import ScratchFolder, freeing_intermediates
from hirelake.sources.table import CommitMarkers

RUN_INTERVAL_SECONDS = 1800


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: Columns,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a folder with an explicit schema, reading each file once."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(folder, file_format, to_ddl(schema), **options)


def replay_table(inputs: Inputs, table_name: str, batches: int = 3) -> DataFrame:
    """Replay an input table in roughly ``batches`` micro-batches to backfill a streaming job.

    The file source reads whole files, so a table with too few files is first rewritten as smaller ones.
    """
    spark = inputs.spark
    folder = inputs.path(table_name)
    df = inputs.read(table_name)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        folder = f"{ScratchFolder(spark).path}/{table_name}"
        rows_per_file = ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.save(folder, inputs.file_format, maxRecordsPerFile=rows_per_file)
        num_files = len(
            spark.read.load(folder, inputs.file_format, df.schema).inputFiles()
        )
    return read_file_stream(
        spark,
        folder,
        INPUT_TABLES[table_name],
        inputs.file_format,
        ceil(num_files / batches),
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: int | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, CommitMarkers], None],
    checkpoint: str,
    interval: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and the commit markers that identify it.

    Spark may replay the last batch after a restart. Non-idempotent writes should commit the markers
    with their rows and be skipped if the table has already applied them. Column pruning does not cross
    ``foreachBatch``, so ``stream`` should contain only the columns that ``process_batch`` needs.
    Materialized intermediates are released after each batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with freeing_intermediates(batch_df.sparkSession):
            process_batch(batch_df, {query_id: batch_id})

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        checkpoint,
        interval,
    )
