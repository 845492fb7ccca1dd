"""Test data builders and assertion helpers. All boards, employers and postings in the tests are fictional."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.operators.terms import Dictionary
from hirelake.schemas import INPUT_TABLES, TERM_LISTS, Columns, to_ddl
from hirelake.sources.inputs import Inputs
from hirelake.sources.table import Table

NOON = datetime(2026, 1, 15, 12)
DAY = NOON.date()


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def at(minutes: float = 0, days: int = 0) -> datetime:
    return NOON + timedelta(days=days, minutes=minutes)


def _make_arrow_table(columns: Columns | str, rows) -> tuple[pa.Table, StructType]:
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else to_ddl(columns)
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema


def make_df(spark, columns: Columns | str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing keys become null and naive datetimes are treated as UTC."""
    return spark.createDataFrame(*_make_arrow_table(columns, rows))


def append_input_files(spark, folder: Path, **tables) -> Inputs:
    """Append a Parquet file to each given input table. For the others, only ensure that the directory exists."""
    for name, columns in INPUT_TABLES.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if name in tables:
            table, _ = _make_arrow_table(columns, tables[name])
            pq.write_table(table, folder / f"{name}.parquet" / f"{uuid4().hex}.parquet")
    return Inputs(spark, str(folder))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in order, converting lists to tuples and timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def values(df: DataFrame, column) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def assert_rows(df: DataFrame, columns: str, expected) -> None:
    """Assert that the space-separated columns contain exactly the expected rows, in any order."""
    assert Counter(collect_tuples(df, *columns.split())) == Counter(
        tuple(map(_normalize_value, row)) for row in expected
    )


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = run_sql(sql, folder)
    assert df.columns == columns
    assert expected, "a comparison of no rows shows nothing"
    assert_rows(df, "*", expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before_write(monkeypatch, table: Table):
    """Simulate a crash after the table's data files are written but before they are committed."""
    original_write = Table._write

    def write_then_crash(self, *args):
        folders = original_write(self, *args)
        if self.path == table.path:
            raise Stopped
        return folders

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", write_then_crash)
        yield


@contextmanager
def planned_writes(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan())
        original_parquet(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def find_shuffles(plan) -> list:
    """Return the shuffle Exchange nodes in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return find_shuffles(plan.executedPlan())
    child_shuffles = [
        node
        for i in range(plan.children().size())
        for node in find_shuffles(plan.children().apply(i))
    ]
    return [plan, *child_shuffles] if plan.nodeName() == "Exchange" else child_shuffles


def term_rows(**terms_by_kind) -> list[tuple]:
    """Build ``term_lists`` rows from keyword arguments, e.g. ``tech=["sql"], area={"dados": ["etl"]}``."""
    entries = [
        (kind, name, term)
        for kind, term_lists in terms_by_kind.items()
        for name, terms in (
            term_lists if isinstance(term_lists, dict) else {kind: term_lists}
        ).items()
        for term in terms
    ]
    return [(i, *entry) for i, entry in enumerate(entries)]


def make_dictionary(spark, **terms_by_kind) -> Dictionary:
    return Dictionary.from_table(make_df(spark, TERM_LISTS, term_rows(**terms_by_kind)))


def raw_row(posting_id, fetched: datetime = NOON, **overrides) -> dict:
    metadata = {
        "ingested_at": fetched,
        "load_date": fetched.date(),
        "load_mode": "full",
        "page_offset": 0,
    }
    content = {
        "title": "Analista",
        "description": "sql",
        "published_date": "2026-01-10T08:00:00Z",
    }
    return {
        "posting_id": posting_id,
        "source_name": "a",
        **metadata,
        **content,
        **overrides,
    }


def clean_row(posting_id, fetched: datetime = NOON, **overrides) -> dict:
    metadata = {
        "ingested_at": fetched,
        "processed_at": fetched,
        "load_date": fetched.date(),
        "source_name": "a",
    }
    derived_fields = {
        "seniority": 0,
        "main_area": "geral",
        "pub_year": 2026,
        "pub_month": 1,
    }
    return {
        "posting_id": posting_id,
        "title": "Analista",
        "clean_description": "",
        **metadata,
        **derived_fields,
        **overrides,
    }


def load_row(
    load_id: int,
    board: str = "a",
    mode: str = "auto",
    mark: datetime | None = None,
    **overrides,
) -> dict:
    checkpoint = mark and json.dumps(
        {"source": board, "last_published": mark.isoformat()}
    )
    row = {
        "load_id": load_id,
        "source_name": board,
        "started_at": at(load_id),
        "requested_mode": mode,
    }
    return {**row, "checkpoint_json": checkpoint, **overrides}


def record(posting_id, published: datetime | None = NOON, **overrides) -> dict:
    content = {"name": "Analista", "description": "sql"}
    return {
        "id": posting_id,
        "publishedDate": published and published.isoformat(),
        **content,
        **overrides,
    }


def page_row(page_id: int, load_id: int, records, offset: int = 0, **overrides) -> dict:
    row = {
        "page_id": page_id,
        "load_id": load_id,
        "page_offset": offset,
        "fetched_at": at(page_id / 60),
    }
    return {
        **row,
        "http_status": 200,
        "payload": json.dumps({"data": records}),
        **overrides,
    }
