import math
import sqlite3
from contextlib import closing
from datetime import date, datetime

import pytest

from hirelake.operators import search
from hirelake.plans.lake import Lake
from hirelake.plans.sync import (
    build_search_index,
    refresh_stem_index,
    sync_lake,
    sync_serving,
)
from hirelake.schemas import DIMENSION, SEARCH_REQUESTS, SERVED_POSTINGS
from hirelake.sources.table import Table
from hirelake.sources.targets import DatabaseTarget
from tests.support import (
    Stopped,
    assert_rows,
    clean_row,
    make_df,
    append_input_files,
    get_executed_plan,
    stopping_before_write,
    values,
)

LEGACY_SCHEMA = (
    "posting_id string, title string, clean_description string, company string"
)
LEGACY_ROWS = [
    ("stays", "Old", "", "X"),
    ("replaced", "Old", "", "X"),
    ("untitled", "Old", "", "X"),
]
PUBLISHED_AT = datetime(2026, 1, 15, 1, 2, 3, 456_789)
UPDATES = [
    clean_row(
        "replaced",
        seniority=3,
        skills_tech=["a", None, "", "a"],
        skills_soft=[],
        published_at=PUBLISHED_AT,
    ),
    clean_row("new", title="", is_tech=True, expires_on=date(2026, 2, 1)),
    clean_row("untitled", title=None),
    clean_row(None),
]
SERVING_COLUMNS = "posting_id title company seniority skills_tech skills_soft"
SYNCED_ROWS = [
    ("new", "", None, "0", None, None),
    ("replaced", "Analista", None, "3", "a, , a", ""),
    ("stays", "Old", "X", None, None, None),
    ("untitled", "Old", "X", None, None, None),
]


def test_lake_sync_adds_columns_and_quarantines_invalid_rows(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path), serving=make_df(spark, LEGACY_SCHEMA, LEGACY_ROWS)
    )
    for _ in range(2):
        assert (
            sync_serving(
                make_df(spark, DIMENSION, UPDATES), lake.serving, lake.set_aside
            )
            == 2
        )
        assert_rows(lake.serving.read(), SERVING_COLUMNS, SYNCED_ROWS)
    assert_rows(lake.set_aside.read(), "posting_id", [("untitled",), (None,)])
    assert lake.serving.table.version().number == 1


def test_sync_creates_target_and_fills_missing_columns_with_nulls(spark, lake):
    sync_serving(
        make_df(spark, LEGACY_SCHEMA, LEGACY_ROWS[:1]), lake.serving, lake.set_aside
    )
    assert dict(lake.serving.read().dtypes) == SERVED_POSTINGS
    assert_rows(lake.serving.read(), "*", [(*LEGACY_ROWS[0], *[None] * 10)])


def test_database_sync_upserts_rows_idempotently(spark, lake, tmp_path):
    db_path = tmp_path / "serving.db"
    with closing(sqlite3.connect(db_path)) as conn:
        conn.execute(
            "CREATE TABLE postings (posting_id TEXT PRIMARY KEY, title, clean_description, company)"
        )
        conn.executemany("INSERT INTO postings VALUES (?, ?, ?, ?)", LEGACY_ROWS)
        conn.commit()
        for _ in range(2):
            sync_serving(
                make_df(spark, DIMENSION, UPDATES),
                DatabaseTarget.from_url(f"sqlite:///{db_path}"),
                lake.set_aside,
            )
        assert (
            conn.execute(
                f"SELECT {', '.join(SERVING_COLUMNS.split())} FROM postings ORDER BY 1"
            ).fetchall()
            == SYNCED_ROWS
        )
        stored_values = conn.execute(
            "SELECT max(published_at), max(expires_on), max(is_tech) FROM postings"
        ).fetchone()
        assert stored_values == (str(PUBLISHED_AT), "2026-02-01", 1)


def test_database_sync_is_incremental_unless_target_is_empty(spark, lake, tmp_path):
    target = DatabaseTarget.from_url(
        f"sqlite:///{tmp_path}/serving.db", Table(spark, str(tmp_path / "sent"))
    )
    updated_rows = [("stays", "Old", "", "X"), ("replaced", "Old", "X", None)]
    with closing(sqlite3.connect(tmp_path / "serving.db", autocommit=True)) as conn:
        sync_serving(
            make_df(spark, LEGACY_SCHEMA, LEGACY_ROWS[:2]), target, lake.set_aside
        )
        external_changes = {
            "UPDATE postings SET title = '?'": ["Old", "?"],
            "DELETE FROM postings": ["Old", "Old"],
        }
        for statement, expected_titles in external_changes.items():
            conn.execute(statement)
            sync_serving(
                make_df(spark, LEGACY_SCHEMA, updated_rows), target, lake.set_aside
            )
            assert [
                title
                for (title,) in conn.execute(
                    "SELECT title FROM postings ORDER BY posting_id"
                )
            ] == expected_titles


def test_database_sync_commits_in_batches_of_1000_rows(spark, lake, tmp_path):
    db_path = str(tmp_path / "serving.db")
    commit_log = tmp_path / "commits"

    class LoggingConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            with commit_log.open("a") as log:
                print(self.total_changes, file=log)

    target = DatabaseTarget(
        lambda: sqlite3.connect(db_path, factory=LoggingConnection),
        placeholder="?",
        connections=1,
    )
    postings_df = spark.range(2500).selectExpr(
        "id AS posting_id", "'t' AS title", "'d' AS clean_description"
    )
    sync_serving(postings_df, target, lake.set_aside)
    assert commit_log.read_text().split() == ["0", "1000", "2000", "2500"]


def test_index_and_search(spark, tmp_path):
    serving_rows = [
        ("1", "Engenheira de Dados", "Organizar DADOS, the dados."),
        ("2", "", "Engenheiros organizam filas"),
        ("3", "Vendedor", ""),
    ]
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        serving=make_df(spark, LEGACY_SCHEMA, serving_rows),
    )
    inputs = append_input_files(
        spark, tmp_path, stop_words=[("DE", "pt"), ("de", "pt"), ("the", "en")]
    )
    build_search_index(lake, inputs)
    index_df = lake.search_index.read()
    expected_entries = [
        ("engenheira", 1, 1),
        ("dados", 3, 3),
        ("organizar", 1, 4),
        ("the", 1, 6),
    ]
    assert_rows(
        index_df.filter("posting_id = '1'"),
        "word occurrences first_position",
        expected_entries,
    )
    assert "EqualTo(word,dados)" in get_executed_plan(
        search.look_up_word(index_df, "Dados")
    )

    refresh_stem_index(lake, inputs)
    requests_df = make_df(
        spark,
        SEARCH_REQUESTS,
        enumerate(["organização", "engenheiro de dado", "de", "x", None]),
    )
    hits_df = search.stemmed_search(
        lake.stem_index.read(), inputs.read("stop_words"), requests_df
    )
    assert "In(stem" in get_executed_plan(hits_df)
    expected = [
        (0, "1", ["organizar"]),
        (0, "2", ["organizam"]),
        (1, "1", ["dados", "engenheira"]),
    ]
    assert_rows(hits_df, "search_id posting_id matched_words", expected)
    assert_rows(
        hits_df, "search_id score", [(0, 1.0), (0, 1.0), (1, round(2 + math.log(3), 9))]
    )


def test_sync_refreshes_stem_index_after_interrupted_run(
    spark, lake, tmp_path, monkeypatch
):
    inputs = append_input_files(spark, tmp_path, stop_words=[("de", "pt")])
    initial_rows = [
        clean_row("stays", title="Vendas"),
        clean_row("edited", title="Filas", published_at=PUBLISHED_AT),
    ]
    lake.posting_dimension.overwrite(make_df(spark, DIMENSION, initial_rows))
    sync_lake(lake, inputs, lake.serving)
    updated_row = clean_row(
        "edited", title="de dados", clean_description="DADO", published_at=PUBLISHED_AT
    )
    lake.posting_dimension.overwrite(make_df(spark, DIMENSION, [updated_row]))
    with stopping_before_write(monkeypatch, lake.stem_index), pytest.raises(Stopped):
        sync_lake(lake, inputs, lake.serving)
    sync_lake(lake, inputs, lake.serving)
    expected = [("vend", "stays", 1, 1), ("dad", "edited", 2, 2)]
    entries_df = search.build_index_entries(lake.stem_index.read(), "stem")
    assert_rows(entries_df, "stem posting_id occurrences first_position", expected)


@pytest.mark.parametrize("common_words", [1, 3, 100])
def test_stem_index_includes_non_broadcast_words(
    spark, lake, tmp_path, monkeypatch, common_words
):
    monkeypatch.setattr(search, "_COMMON_WORDS", common_words)
    lake.serving.upsert(
        make_df(
            spark,
            SERVED_POSTINGS,
            [("1", "Dados", f"de dados em filas de {'x' * 99} dados")],
        )
    )
    refresh_stem_index(
        lake,
        append_input_files(
            spark, tmp_path, stop_words=[("de", "pt"), ("DE", "pt"), ("em", "pt")]
        ),
    )
    expected = [
        *(("dad", "dados", position) for position in (1, 3, 8)),
        ("fil", "filas", 5),
        ("x" * 99, "x" * 99, 7),
    ]
    assert_rows(lake.stem_index.read(), "stem word position", expected)


def test_index_segments_scale_with_text_size_and_are_sorted_by_stem(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "_SEGMENT_BYTES", 100)
    num_segments = spark.sparkContext.defaultParallelism + 4
    lake.serving.upsert(
        make_df(
            spark,
            SERVED_POSTINGS,
            [(str(n), "sql", "go etl") for n in range(10 * num_segments)],
        )
    )
    refresh_stem_index(lake, append_input_files(spark, tmp_path))
    stems_per_file = [
        values(spark.read.parquet(file), "stem")
        for file in lake.stem_index.read().inputFiles()
    ]
    assert (
        len(stems_per_file) >= num_segments
        and sum(map(len, stems_per_file)) == 30 * num_segments
    )
    assert all(
        stems == sorted(stems) and set(stems) == {"etl", "go", "sql"}
        for stems in stems_per_file
    )
