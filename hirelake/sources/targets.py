"""Serving targets that upsert postings by key into a lake table or a SQL database."""

import sqlite3
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from importlib import import_module
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import trunc

from hirelake.functions.dates import utc_date, to_utc_ntz
from hirelake.operators.relational import conform_to_schema, row_hash
from hirelake.operators.serving import REQUIRED_COLUMNS, SERVING_KEY
from hirelake.schemas import SERVED_POSTINGS
from hirelake.sources import merges
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.table import Table

SERVING_PARTITION = "published_month"

_SQLITE = "sqlite:///"
_SQL_TYPES = {
    "string": "TEXT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
    "date": "DATE",
}


class ServingTarget(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Create the table or add any missing columns, then upsert the rows by key."""


@dataclass(frozen=True)
class TableTarget:
    """A serving table in the lake, partitioned by month so that updates to recent rows rewrite little data."""

    table: Table

    def upsert(self, df: DataFrame, version_cols: Sequence[str] = ()) -> None:
        """Upsert rows by key. Without ``version_cols``, unchanged rows are detected by hash and skipped."""
        if self.table.is_stored() and not version_cols:
            existing_df = conform_to_schema(
                self.table.read(), dict(df.dtypes)
            ).withColumn("digest", row_hash(df.columns))
            df = merges.filter_changed_rows(df, existing_df, [SERVING_KEY])
        df = df.withColumn(SERVING_PARTITION, trunc(utc_date("published_at"), "month"))
        merges.upsert(self.table, df, [SERVING_KEY], version_cols, direct=True)

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.table.read_or_empty(SERVED_POSTINGS), SERVED_POSTINGS
        )


@dataclass(frozen=True)
class DatabaseTarget:
    """A serving table in a database that supports ``INSERT ... ON CONFLICT``, such as PostgreSQL or SQLite.

    ``connect`` opens a DB-API connection and is called on the executors; ``placeholder`` is that
    module's parameter marker. Spark's JDBC writer is not used because it cannot upsert.
    If ``sent`` is set, it tracks the hash of each row in the database so that only changed rows are written.
    """

    connect: Callable[[], Any]
    table_name: str = "postings"
    placeholder: str = "%s"
    rows_per_commit: int = 1000
    connections: int = 8
    sent: Table | None = None

    @classmethod
    def from_url(cls, url: str, hash_store: Table | None = None) -> "DatabaseTarget":
        """Create a target from a ``postgresql://...`` URL, or from ``sqlite:///<file>`` in local mode."""
        if url.startswith(_SQLITE):
            return cls(
                partial(sqlite3.connect, url.removeprefix(_SQLITE)),
                placeholder="?",
                connections=1,
                sent=hash_store,
            )
        # psycopg is an optional dependency, so import it lazily on connect.
        return cls(lambda: import_module("psycopg").connect(url), sent=hash_store)

    def upsert(self, df: DataFrame) -> None:
        has_rows = self._prepare_table()
        if self.sent is None:
            self._send(df)
            return
        is_incremental = has_rows and self.sent.is_stored()
        with scratch_folder(df.sparkSession) as scratch:
            changed_df = (
                scratch.keep(
                    merges.filter_changed_rows(df, self.sent.read(), [SERVING_KEY])
                )
                if is_incremental
                else df
            )
            self._send(changed_df)
            hashes_df = changed_df.select(
                SERVING_KEY, row_hash(df.columns).alias("digest")
            )
            if is_incremental:
                merges.upsert(self.sent, hashes_df, [SERVING_KEY])
            else:
                self.sent.overwrite(hashes_df)

    def _send(self, df: DataFrame) -> None:
        connect = self.connect
        statement = self._upsert_statement()
        rows_per_commit = self.rows_per_commit

        def write_partition(partition: Iterable[Row]) -> None:
            with closing(connect()) as connection:
                for batch in batched(map(tuple, partition), rows_per_commit):
                    connection.cursor().executemany(statement, batch)
                    connection.commit()

        # Send timestamps as UTC strings; Python datetimes would use the executor's local time zone.
        df = df.withColumn("published_at", to_utc_ntz("published_at"))
        df = conform_to_schema(
            df, {**SERVED_POSTINGS, "published_at": "string", "expires_on": "string"}
        )
        # Repartition so that each key is written by one connection. Task retries are idempotent.
        df.repartition(self.connections, SERVING_KEY).foreachPartition(write_partition)

    @property
    def _quoted_name(self) -> str:
        return ".".join(
            '"' + part.replace('"', '""') + '"' for part in self.table_name.split(".")
        )

    def _prepare_table(self) -> bool:
        """Create the table or add any missing columns, and return whether it has rows."""
        required_cols_ddl = ", ".join(
            f"{name} TEXT NOT NULL" for name in REQUIRED_COLUMNS
        )
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(
                f"CREATE TABLE IF NOT EXISTS {self._quoted_name} ({required_cols_ddl}, PRIMARY KEY ({SERVING_KEY}))"
            )
            cursor.execute(f"SELECT * FROM {self._quoted_name} LIMIT 0")
            existing_cols = {column[0] for column in cursor.description}
            for name, dtype in SERVED_POSTINGS.items():
                if name not in existing_cols:
                    cursor.execute(
                        f"ALTER TABLE {self._quoted_name} ADD COLUMN {name} {_SQL_TYPES[dtype]}"
                    )
            connection.commit()
            cursor.execute(f"SELECT 1 FROM {self._quoted_name} LIMIT 1")
            return cursor.fetchone() is not None

    def _upsert_statement(self) -> str:
        placeholders = ", ".join([self.placeholder] * len(SERVED_POSTINGS))
        set_clause = ", ".join(
            f"{name} = excluded.{name}"
            for name in SERVED_POSTINGS
            if name != SERVING_KEY
        )
        return (
            f"INSERT INTO {self._quoted_name} ({', '.join(SERVED_POSTINGS)}) VALUES ({placeholders}) "
            f"ON CONFLICT ({SERVING_KEY}) DO UPDATE SET {set_clause}"
        )
