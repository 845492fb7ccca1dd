"""Per-source checkpoints for incremental loads, and tracking of completed loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, to_json, when

from hirelake.functions import documents
from hirelake.operators.loads import with_checkpoint
from hirelake.operators.relational import (
    conform_to_schema,
    null_safe_join,
    latest_per_key,
    union_all,
)
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.table import DamagedTableError, Table, create_empty_df

ENTRY_KIND_COLUMN = "entry"
_STATE, _FINISHED = "state", "finished"
_ENTRY_SCHEMA = {
    "source_name": "string",
    "checkpoint_json": "string",
    "load_id": "bigint",
    ENTRY_KIND_COLUMN: "string",
}
_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class CheckpointStore:
    """Stores each source's current checkpoint and the completed load IDs in separate partitions.

    Both are committed atomically, so a load's status and its checkpoint cannot diverge. An unreadable
    checkpoint is treated as missing, with no fallback to older ones. If the load IDs or the version file
    are corrupt, the whole store reads as empty, so all loads rerun and replace their previous output.
    """

    log: Table

    def pending(self, loads: DataFrame) -> DataFrame:
        """Return the loads that are not yet marked as completed."""
        return loads.join(
            self._entries(_FINISHED, self._finished_count()), "load_id", "left_anti"
        )

    def record(self, summary: DataFrame) -> None:
        """Mark loads as completed and checkpoint each source's latest load that kept any records."""
        checkpoint = expr(
            """named_struct(
                 'source', source_name, 'last_published', newest_seen, 'total_postings', kept,
                 'metadata', named_struct('mode', load_mode, 'partition', CAST(started_at AS DATE)))"""
        )
        checkpoint_json = when(
            col("kept") > 0, to_json(checkpoint, _ISO_UTC_OPTIONS)
        ).alias("checkpoint_json")
        with scratch_folder(self.log.spark) as scratch:
            completed_loads = scratch.keep(
                summary.select("source_name", "started_at", "load_id", checkpoint_json)
            )
            checkpoints = completed_loads.filter("checkpoint_json IS NOT NULL")
            self._store(
                latest_per_key(checkpoints, ["source_name"], ["started_at", "load_id"]),
                completed_loads,
            )

    def save_all(self, checkpoints: DataFrame) -> None:
        """Manually set checkpoints, given one row per ``source_name`` with its ``checkpoint_json``."""
        self._store(checkpoints, create_empty_df(self.log.spark, _ENTRY_SCHEMA))

    def save(self, source_name: str, checkpoint_json: str) -> None:
        """Manually set the checkpoint for one source."""
        entry = {
            "source_name": lit(source_name),
            "checkpoint_json": lit(checkpoint_json),
        }
        self.save_all(self.log.spark.range(1).withColumns(entry))

    def clear(self, source_name: str) -> None:
        """Reset a source's checkpoint so that its next run is a full load."""
        self.save(source_name, "{}")

    def read(self) -> DataFrame:
        """Return one row per source with a checkpoint, skipping missing or corrupt checkpoints."""
        return (
            with_checkpoint(self._entries(_STATE, self._finished_count()))
            .filter("has_checkpoint")
            .select(
                "source_name",
                "last_published",
                documents.get_field("document", ".total_postings", "bigint").alias(
                    "total_postings"
                ),
                documents.get_field("document", ".metadata.mode", "string").alias(
                    "load_mode"
                ),
                documents.get_field("document", ".metadata.partition", "date").alias(
                    "load_date"
                ),
                "checkpoint_json",
            )
        )

    def attach(self, loads: DataFrame) -> DataFrame:
        """Join each pending load to its source's stored checkpoint."""
        checkpoints = self.read().select("source_name", "checkpoint_json")
        return null_safe_join(
            loads.drop("checkpoint_json"), checkpoints, ["source_name"], "left"
        )

    def _finished_count(self) -> int | None:
        """Return the number of completed loads, or None if the store is missing or any are unreadable."""
        try:
            expected_count = self.log.version().marks.get(_FINISHED)
        except DamagedTableError:
            return None
        is_intact = (
            not expected_count
            or self._entries(_FINISHED, expected_count).agg(count("load_id")).first()[0]
            == expected_count
        )
        return expected_count if is_intact else None

    def _entries(self, kind: str, finished_count: int | None) -> DataFrame:
        if finished_count is None:
            return create_empty_df(self.log.spark, _ENTRY_SCHEMA)
        return self.log.read({(kind,)}, ignoreCorruptFiles="true")

    def _store(self, checkpoints: DataFrame, loads: DataFrame) -> None:
        finished_count = self._finished_count()
        new_load_ids = loads.select("load_id").join(
            self._entries(_FINISHED, finished_count), "load_id", "left_anti"
        )
        checkpoints = checkpoints.select("source_name", "checkpoint_json")
        unchanged_df = null_safe_join(
            self._entries(_STATE, finished_count),
            checkpoints,
            ["source_name"],
            "left_anti",
        )
        new_entries = [
            checkpoints.withColumn(ENTRY_KIND_COLUMN, lit(_STATE)),
            new_load_ids.withColumn(ENTRY_KIND_COLUMN, lit(_FINISHED)),
        ]
        markers = {_FINISHED: (finished_count or 0) + new_load_ids.count()}
        self.log.replace(
            None if finished_count is None else {(_STATE,)},
            conform_to_schema(union_all([unchanged_df, *new_entries]), _ENTRY_SCHEMA),
            markers,
        )
