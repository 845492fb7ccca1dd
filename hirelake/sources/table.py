"""Partitioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and an interrupted overwrite corrupts the
table. Each write therefore goes to a new directory and is then committed by a small version file
(a manifest) that lists the table's partition directories::

    <table>/data/write=v3-1f0c.../pub_year=2025/pub_month=11/part-*.parquet
    <table>/versions/3.json

Unchanged partitions are shared with the previous version. A job deletes only the directories that
it wrote itself, and only once neither of the two latest versions references them.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.schemas import Columns, to_ddl
from hirelake.sources.files import Location

# Partition column values, as strings.
Partition = tuple[str | None, ...]
# The last position committed to a table from each upstream (a stream or another table).
CommitMarkers = Mapping[str, int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The version file marks a write as complete, so Spark's _SUCCESS file is disabled.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class MissingTableError(FileNotFoundError):
    """The table has never been written."""


class DamagedTableError(ValueError):
    """The table's version file is unreadable. Recovery requires a full overwrite."""


@dataclass(frozen=True)
class Version:
    """The metadata in a version file. Version 0 represents a table that has never been written."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


def _parse_partition_path(folder: str) -> Partition:
    values = (segment.split("=", 1)[1] for segment in folder.split("/")[1:])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table that supports a single writer and concurrent readers.

    ``sort_by`` sets the sort order of stored rows. ``initial`` holds seed data, which is served as
    the table's content until the first write persists it along with that write's changes.

    Writes shuffle rows to minimize the file count. Pass ``direct`` to skip the shuffle when rows are already
    evenly distributed: each task then sorts locally and writes one file per table partition that it holds.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[Column | str] = ()
    initial: DataFrame | None = None
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for the given version, defaulting to the latest."""
        number = self._newest_number() if number is None else number
        try:
            return (
                Version(**json.loads(self._version_file(number).read_text()))
                if number
                else Version()
            )
        except (ValueError, TypeError, Py4JJavaError) as error:
            if isinstance(error, Py4JJavaError) and "ChecksumException" not in str(
                error
            ):
                raise
            raise DamagedTableError(
                f"version {number} of {self.path} is unreadable"
            ) from error

    def is_stored(self) -> bool:
        return self._version_file(1).exists()

    def has_applied(self, markers: CommitMarkers) -> bool:
        """Return whether a write with these markers, or later ones, has already been committed."""
        committed_markers = self.version().marks
        return all(
            committed_markers.get(upstream, -1) >= position
            for upstream, position in markers.items()
        )

    def read(
        self, partitions: set[Partition] | None = None, **options: str
    ) -> DataFrame:
        """Read the given partitions, or all by default. Columns added by schema evolution are null in older rows."""
        current_version = self.version()
        if not current_version.number:
            if self.initial is None:
                raise MissingTableError(f"there is no table at {self.path}")
            return self.initial
        paths = [
            f"{self.path}/data/{folder}"
            for folder in current_version.folders
            if partitions is None or _parse_partition_path(folder) in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, current_version.columns)
        reader = self.spark.read.schema(to_ddl(current_version.columns)).options(
            basePath=f"{self.path}/data", **options
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in current_version.columns)
        )

    def read_or_empty(
        self, schema: Columns, partitions: set[Partition] | None = None, **options: str
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table does not exist."""
        try:
            return self.read(partitions, **options)
        except MissingTableError:
            return create_empty_df(self.spark, schema)

    def partitions_of(self, *dfs: DataFrame) -> set[Partition] | None:
        """Return the distinct partitions in ``dfs``, or None (all) if the table is unpartitioned or not yet written."""
        if not self.partition_by or not self.is_stored():
            return None
        partition_exprs = [
            f"nullif(CAST(`{name}` AS STRING), '')" for name in self.partition_by
        ]
        return {
            tuple(row)
            for df in dfs
            for row in df.selectExpr(*partition_exprs).distinct().collect()
        }

    def partitions_changed_since(self, number: int) -> set[Partition]:
        """Return the partitions with files added or removed since the given version."""
        return set(
            map(
                _parse_partition_path,
                set(self.version().folders) ^ set(self.version(number).folders),
            )
        )

    def overwrite(
        self,
        df: DataFrame,
        markers: CommitMarkers | None = None,
        *,
        direct: bool = False,
    ) -> None:
        """Replace all rows and the schema."""
        try:
            base_version = self.version()
        except DamagedTableError:
            base_version = Version(self._newest_number())
        self._publish(
            base_version, self._arranged(df, direct), dict(df.dtypes), [], markers
        )

    def append(
        self,
        df: DataFrame,
        markers: CommitMarkers | None = None,
        *,
        direct: bool = False,
    ) -> None:
        """Append rows without rewriting existing files. New columns are added to the schema."""
        if self.initial is not None and not self.is_stored():
            df = self.initial.unionByName(df, allowMissingColumns=True)
        self.replace(set(), df, markers, direct=direct)

    def replace(
        self,
        partitions: set[Partition] | None,
        df: DataFrame,
        markers: CommitMarkers | None = None,
        carried: DataFrame | None = None,
        *,
        direct: bool = False,
    ) -> None:
        """Atomically truncate the given partitions (None means all) and insert ``df``.

        ``carried`` holds the rows to retain from those partitions. They are rewritten without a shuffle.
        """

        def union_retained_rows(new_df: DataFrame) -> DataFrame:
            return (
                new_df
                if carried is None
                else carried.unionByName(new_df, allowMissingColumns=True)
            )

        if partitions is None or not self.is_stored():
            self.overwrite(union_retained_rows(df), markers, direct=direct)
            return
        base_version = self.version()
        df = union_retained_rows(self._arranged(df, direct))
        merged_schema = {**base_version.columns, **dict(df.dtypes)}
        if mismatched_cols := [
            name
            for name, dtype in base_version.columns.items()
            if merged_schema[name] != dtype
        ]:
            raise ValueError(
                f"{self.path} stores {', '.join(mismatched_cols)} with another type"
            )
        if base_version.partition_by != list(self.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {base_version.partition_by}"
            )
        retained_folders = [
            folder
            for folder in base_version.folders
            if _parse_partition_path(folder) not in partitions
        ]
        self._publish(base_version, df, merged_schema, retained_folders, markers)

    def _publish(
        self,
        base_version: Version,
        df: DataFrame,
        schema: Columns,
        retained_folders: list[str],
        markers: CommitMarkers | None,
    ) -> None:
        number = base_version.number + 1
        new_folders = self._write(df, f"write=v{number}-{uuid4().hex}")
        self._own_folders.update(new_folders)
        merged_markers = {**base_version.marks, **(markers or {})}
        new_version = Version(
            number,
            dict(schema),
            list(self.partition_by),
            retained_folders + new_folders,
            merged_markers,
        )
        self._version_file(number).publish_text(
            json.dumps(asdict(new_version), indent=1)
        )
        for folder in self._own_folders.difference(
            new_version.folders, base_version.folders
        ):
            Location(self.spark, f"{self.path}/data/{folder}").remove()
            self._own_folders.remove(folder)

    def _arranged(self, df: DataFrame, direct: bool) -> DataFrame:
        """Repartition and sort ``df`` for writing, skipping the shuffle if ``direct`` is set.

        Both rebalancing and range partitioning split skewed partitions across tasks and write small ones to one file.
        """
        if not self.sort_by:
            return df if direct else df.hint("rebalance", *map(col, self.partition_by))
        sort_cols = [*self.partition_by, *self.sort_by]
        return (
            df if direct else df.repartitionByRange(*sort_cols)
        ).sortWithinPartitions(*sort_cols)

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` to a new directory and return its partition directories."""
        df.write.options(**_WRITE_OPTIONS).partitionBy(*self.partition_by).parquet(
            f"{self.path}/data/{folder}"
        )
        glob_segments = [folder, *(f"{name}=*" for name in self.partition_by)]
        return Location(self.spark, f"{self.path}/data").find("/".join(glob_segments))

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{number}.json")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(1, upper_bound)
        return bisect_left(
            candidates,
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._version_file(n).exists(),
        )
