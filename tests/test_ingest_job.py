import json
import os
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest

from hirelake.operators.loads import resolve_load_modes
from hirelake.plans.ingest import ingest
from hirelake.schemas import FEED_LOADS, LOAD_SUMMARY, RAW_POSTINGS
from hirelake.sources.inputs import Inputs
from tests.support import (
    DAY,
    NOON,
    Stopped,
    assert_rows,
    at,
    make_df,
    append_input_files,
    load_row,
    page_row,
    planned_writes,
    raw_row,
    record,
    settings,
    find_shuffles,
    stopping_before_write,
    values,
)

BOARDS = [(name, True, "standard") for name in "abc"] + [
    ("off", False, "standard"),
    ("unset", None, "standard"),
]


def test_full_loads_overwrite_their_board_and_incremental_loads_append(
    spark, lake, tmp_path
):
    lake.raw.overwrite(
        make_df(
            spark,
            RAW_POSTINGS,
            [raw_row("stored", at(days=-2), source_name=name) for name in "abc"],
        )
    )
    loads = [
        load_row(1, "a", mark=at(-60)),
        load_row(2, "a", "full"),
        load_row(3, "a", mark=at(-60)),
        load_row(4, "a", "full"),
        load_row(5, "b", mark=at(-60)),
        *(
            load_row(load_id, board)
            for load_id, board in enumerate(["c", "off", "unset", "unlisted"], 6)
        ),
    ]
    pages = [page_row(n, n, [record(n, at(-n))]) for n in (1, 2, 3, 7, 8, 9)] + [
        page_row(5, 5, [record(None)] * 2)
    ]
    # Board c returns a synthetic error page.
    pages.append(page_row(6, 6, [], payload="<html>down</html>"))
    ingest(
        lake,
        append_input_files(
            spark, tmp_path, feed_sources=BOARDS, feed_loads=loads, feed_pages=pages
        ),
    )
    expected = [
        ("a", "2"),
        ("a", "3"),
        ("b", "stored"),
        ("b", None),
        ("b", None),
        ("c", "stored"),
    ]
    assert_rows(lake.raw.read(), "source_name posting_id", expected)
    checkpoints = [
        ("a", at(-3), 1, "incremental", DAY),
        ("b", NOON, 2, "incremental", DAY),
    ]
    assert_rows(lake.checkpoints.read().drop("checkpoint_json"), "*", checkpoints)


def test_restart_does_not_lose_or_duplicate_records(spark, lake, tmp_path, monkeypatch):
    first_batch = {
        "feed_loads": [load_row(1, mark=at(-60))],
        "feed_pages": [page_row(1, 1, [record(1), record(1)])],
    }
    inputs = append_input_files(spark, tmp_path, feed_sources=BOARDS, **first_batch)
    with stopping_before_write(monkeypatch, lake.raw), pytest.raises(Stopped):
        ingest(lake, inputs)
    assert not lake.raw.is_stored() and lake.checkpoints.read().isEmpty()
    with stopping_before_write(monkeypatch, lake.checkpoints.log), pytest.raises(
        Stopped
    ):
        ingest(lake, inputs)
    assert lake.raw.read().count() == 2 and lake.checkpoints.read().isEmpty()

    append_input_files(
        spark,
        tmp_path,
        feed_loads=[load_row(2, mark=at(-60))],
        feed_pages=[page_row(2, 2, [record(2)])],
    )
    ingest(lake, inputs)
    assert sorted(values(lake.raw.read(), "posting_id")) == ["1", "1", "2"]
    versions = lake.raw.version(), lake.checkpoints.log.version()
    assert ingest(lake, inputs).isEmpty()
    assert (lake.raw.version(), lake.checkpoints.log.version()) == versions


def test_interrupted_load_is_not_duplicated_when_other_boards_run_before_retry(
    spark, lake, tmp_path, monkeypatch
):
    board_inputs = [
        append_input_files(
            spark,
            tmp_path / board,
            feed_sources=BOARDS,
            feed_loads=[load_row(i, board, mark=at(-60))],
        )
        for i, board in enumerate("ab")
    ]
    for i, board in enumerate("ab"):
        append_input_files(
            spark, tmp_path / board, feed_pages=[page_row(i, i, [record(board)])]
        )
    with stopping_before_write(monkeypatch, lake.checkpoints.log), pytest.raises(
        Stopped
    ):
        ingest(lake, board_inputs[0])
    ingest(lake, board_inputs[1])
    ingest(lake, board_inputs[0])
    assert sorted(values(lake.raw.read(), "posting_id")) == ["a", "b"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, "1"), (2, "1"), (2, "2")]),
        ({"chained": True}, [(1, "1"), (2, "2")]),
        ({"mode": "full"}, None),
    ],
)
def test_backlog_ingestion_modes(spark, lake, tmp_path, options, expected):
    loads = [load_row(1, mark=at(-60)), load_row(2, mark=at(-60))]
    pages = [
        page_row(1, 1, [record(1)]),
        page_row(2, 2, [record(2, at(1)), record(1), record(0, at(-90))]),
    ]
    ingest(
        lake,
        append_input_files(
            spark, tmp_path, feed_sources=BOARDS, feed_loads=loads, feed_pages=pages
        ),
        **options,
    )
    assert_rows(
        lake.raw.read(),
        "load_id posting_id",
        expected or [(2, "0"), (2, "1"), (2, "2")],
    )


def test_ingests_json_lines_inputs(spark, lake, tmp_path):
    row_by_table = {
        "feed_sources": {"source_name": "a", "enabled": True, "unknown": 1},
        "feed_loads": load_row(1),
        "feed_pages": page_row(60, 1, [record(1)]),
    }
    for name, row in row_by_table.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps(row, default=lambda ts: ts.isoformat())
        )
    with (tmp_path / "feed_pages.json").open("a") as pages_file:
        # Simulate a truncated line.
        pages_file.write('\n{"page_id": 61, "payload": "{')
    ingest(lake, Inputs(spark, str(tmp_path), "json"))
    assert lake.unreadable_files.read().count() == 1
    assert_rows(
        lake.raw.read(),
        "posting_id ingested_at load_date load_mode",
        [("1", at(1), DAY, "full")],
    )


def test_ingests_raw_response_files(spark, lake, tmp_path):
    # Simulate a truncated response on the first attempt.
    for attempt, body in enumerate(
        ['{"data": [{', json.dumps({"data": [record(1, name="Ação")]}, indent=2)]
    ):
        file = tmp_path / f"responses/load_id=1/page_offset=0/{attempt}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
        os.utime(file, (0, at(attempt).replace(tzinfo=UTC).timestamp()))
    inputs = append_input_files(
        spark, tmp_path, feed_sources=BOARDS, feed_loads=[load_row(1)]
    )
    Path(inputs.path("feed_pages")).rmdir()
    summary = ingest(lake, replace(inputs, response_folder=str(tmp_path / "responses")))
    assert dict(summary.dtypes) == LOAD_SUMMARY
    assert_rows(lake.raw.read(), "posting_id title ingested_at", [("1", "Ação", at(1))])


def test_cleared_or_corrupt_checkpoint_triggers_full_load(spark, lake):
    store = lake.checkpoints
    for board in "abc":
        store.save(board, json.dumps({"last_published": NOON.isoformat()}))
    store.clear("b")
    # Simulate a truncated checkpoint.
    store.save("c", '{"last_publ')
    next_loads = store.attach(
        make_df(spark, FEED_LOADS, [load_row(1, board) for board in "abcd"])
    )
    expected = [("a", "incremental", NOON), *((board, "full", None) for board in "bcd")]
    assert_rows(
        resolve_load_modes(next_loads), "source_name load_mode old_mark", expected
    )


@pytest.fixture
def two_boards(spark, tmp_path):
    loads = [load_row(1, "a", mark=at(-60)), load_row(2, "b", mark=at(-60))]
    pages = [
        page_row(1, 1, [record("new"), record("old", at(-90))]),
        page_row(2, 2, [record("b")]),
    ]
    return append_input_files(
        spark, tmp_path, feed_sources=BOARDS, feed_loads=loads, feed_pages=pages
    )


@pytest.mark.parametrize(
    "files",
    ["data/write=v2*/entry=state/*", "data/*/entry=finished/*", "versions/2.json"],
)
def test_corrupt_checkpoint_log_reads_as_empty_and_ingest_continues(
    spark, lake, two_boards, tmp_path, files
):
    ingest(lake, two_boards)
    lake.checkpoints.clear("a")
    # Truncate the files to simulate corruption.
    assert [
        file.write_bytes(file.read_bytes()[:20])
        for file in Path(lake.checkpoints.log.path).glob(files)
    ]
    assert lake.checkpoints.read().isEmpty()
    append_input_files(
        spark,
        tmp_path,
        feed_loads=[load_row(3, "b", mark=NOON)],
        feed_pages=[page_row(3, 3, [record("b2", at(1))])],
    )
    ingest(lake, two_boards)
    assert sorted(values(lake.raw.read(), "posting_id")) == ["b", "b2", "new"]
    assert_rows(
        lake.checkpoints.read().filter("source_name = 'b'"),
        "last_published",
        [(at(1),)],
    )


def test_full_mode_reprocesses_completed_loads(lake, two_boards):
    ingest(lake, two_boards)
    ingest(lake, two_boards, "full")
    assert_rows(
        lake.raw.read(),
        "posting_id load_mode",
        [("new", "full"), ("old", "full"), ("b", "full")],
    )


def test_resume_uses_stored_checkpoint_and_runs_full_load_after_clear(
    spark, lake, two_boards, tmp_path
):
    later_pages = [
        page_row(n, n, [record("later", at(1)), record("known")]) for n in (3, 4)
    ]
    append_input_files(
        spark,
        tmp_path,
        feed_loads=[load_row(3, "a", mark=NOON), load_row(4, "b")],
        feed_pages=later_pages,
    )
    first_summary = ingest(lake, two_boards, resume=True, started_before=at(3))
    assert_rows(first_summary, "load_id load_mode", [(1, "full"), (2, "full")])
    lake.checkpoints.clear("a")
    assert_rows(
        ingest(lake, two_boards, resume=True),
        "load_id load_mode",
        [(3, "full"), (4, "incremental")],
    )
    assert_rows(
        lake.raw.read(),
        "load_id posting_id",
        [(3, "later"), (3, "known"), (2, "b"), (4, "later")],
    )


def test_unreadable_file_is_reported_and_its_load_stays_pending(spark, lake, tmp_path):
    loads = [load_row(1, "a"), load_row(2, "b")]
    inputs = append_input_files(
        spark,
        tmp_path,
        feed_sources=BOARDS,
        feed_loads=loads,
        feed_pages=[page_row(1, 1, [record("a")])],
    )
    [file] = Path(inputs.path("feed_pages")).iterdir()
    append_input_files(
        spark,
        tmp_path,
        feed_pages=[page_row(2, 2, [record("b")]), page_row(3, 2, [], offset=100)],
    )
    # Truncate the file to simulate corruption.
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[:100])
    ingest(lake, inputs)
    assert (
        values(lake.raw.read(), "posting_id")
        == values(lake.checkpoints.read(), "source_name")
        == ["b"]
    )
    assert values(lake.unreadable_files.read(), "file") == [file.as_uri()]
    file.write_bytes(original_bytes)
    assert values(ingest(lake, inputs), "load_id") == [1]
    assert (
        sorted(values(lake.raw.read(), "posting_id")) == ["a", "b"]
        and lake.unreadable_files.read().isEmpty()
    )


def test_payloads_are_parsed_once_and_never_shuffled(
    spark, lake, two_boards, monkeypatch
):
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with planned_writes(monkeypatch) as plans, settings(spark, no_broadcast):
        ingest(lake, two_boards)
    assert sum(plan.toString().count("parseJson(concat([, if") for plan in plans) == 1
    assert not any(
        "payload" in shuffle.schemaString()
        for plan in plans
        for shuffle in find_shuffles(plan)
    )
