"""Test the load rules against a sequential reference implementation on random feeds."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from hirelake.operators import backlog, feeds, loads
from hirelake.operators.loads import FeedLimits
from hirelake.queries.ingest import load_summary, scheduled_load_replay
from hirelake.schemas import FEED_LOADS, FEED_PAGES
from tests.support import (
    NOON,
    assert_rows,
    at,
    make_df,
    load_row,
    page_row,
    record,
    collect_tuples,
)

LIMITS = FeedLimits(full_pages=5, incremental_pages=3, stale_run=3)
NO_CHECKPOINT = "none"


def make_random_feed(seed: int) -> tuple[list[dict], list[dict]]:
    rng = random.Random(seed)
    load_rows, page_rows = [], []
    for load_id in range(300):
        board = "hot" if rng.random() < 0.6 else f"board{rng.randrange(40)}"
        mode = rng.choices(["auto", "incremental", "full"], [12, 6, 1])[0]
        load = load_row(
            load_id,
            board,
            mode,
            at(load_id + rng.randint(-30, 30)),
            started_at=at(load_id // 3),
        )
        load["checkpoint_json"] = rng.choice(
            [None, "{}", '{"source": "x"}', *[load["checkpoint_json"]] * 5]
        )
        load_rows.append(load)
        dated_fraction = rng.choice([0.1, 0.9, 0.9])
        for offset in [50, -100, *range(0, rng.randrange(800), 100)]:
            for _ in range(rng.choices([0, 1, 2], [1, 12, 6])[0]):
                timestamps = [
                    at(load_id + rng.randint(-40, 40)) for _ in range(rng.randrange(12))
                ]
                records = [
                    record(
                        rng.randrange(9), ts if rng.random() < dated_fraction else None
                    )
                    for ts in timestamps
                ]
                overrides = {
                    "http_status": rng.choices([200, 500], [9, 1])[0],
                    "fetched_at": at(rng.randrange(3)),
                }
                page_rows.append(
                    page_row(len(page_rows), load_id, records, offset, **overrides)
                )
    return load_rows, page_rows


def parse_checkpoint_state(load: dict):
    checkpoint = json.loads(load["checkpoint_json"] or "{}")
    watermark = checkpoint.get("last_published")
    return (
        (watermark and datetime.fromisoformat(watermark))
        if checkpoint
        else NO_CHECKPOINT
    )


def walk(load: dict, state, page_rows: list[dict]) -> dict:
    is_full = load["requested_mode"] == "full" or state == NO_CHECKPOINT
    watermark = None if is_full else state
    responses = defaultdict(list)
    for page in page_rows:
        if page["load_id"] == load["load_id"] and page["http_status"] == 200:
            responses[page["page_offset"]].append(
                (page["fetched_at"], page["page_id"], page["payload"])
            )
    feed = []
    for offset in range(
        0, 100 * (LIMITS.full_pages if is_full else LIMITS.incremental_pages), 100
    ):
        if not responses[offset] or not (
            records := json.loads(min(responses[offset])[2])["data"]
        ):
            break
        feed += [
            ((offset, record_pos), entry["publishedDate"])
            for record_pos, entry in enumerate(records)
        ]
    counts = Counter()
    timestamps = []
    stop_position = (None, None)
    for position, published in feed:
        if published is None:
            counts["rejected"] += 1
            continue
        timestamps.append(datetime.fromisoformat(published))
        counts["stale" if watermark and timestamps[-1] <= watermark else "kept"] += 1
        if (
            watermark
            and len(timestamps) >= LIMITS.stale_run
            and max(timestamps[-LIMITS.stale_run :]) <= watermark
        ):
            stop_position = position
            break
    latest_ts = max(timestamps, default=None)
    return {
        "mode": "full" if is_full else "incremental",
        "mark": watermark,
        "counts": counts,
        "stop": stop_position,
        "newest": latest_ts,
    }


def test_resolves_load_mode_from_request_and_checkpoint(spark):
    valid_json = json.dumps({"last_published": "2026-01-15T09:00-03:00"})
    cases = {
        ("full", valid_json): ("full", None, 99),
        ("auto", valid_json): ("incremental", NOON, 50),
        ("FULL", valid_json): ("incremental", NOON, 50),
        ("auto", '{"last_published": 5}'): ("incremental", None, 50),
        ("auto", '{"metadata": {"last_published": "2026-01-15"}}'): (
            "incremental",
            None,
            50,
        ),
        **{
            ("incremental", invalid): ("full", None, 99)
            for invalid in (None, "", "{}", "[1]", valid_json[:-1], valid_json + "}")
        },
    }
    rows = [
        load_row(1, mode=mode, checkpoint_json=checkpoint) for mode, checkpoint in cases
    ]
    modes = loads.resolve_load_modes(make_df(spark, FEED_LOADS, rows))
    assert collect_tuples(modes, "load_mode", "old_mark", "page_cap") == list(
        cases.values()
    )


def test_load_stops_after_ten_consecutive_stale_records(spark):
    stale = record("old", NOON)
    fresh = record("new", at(1))
    undated = record("undated", None)
    pages = [
        page_row(1, 1, [*[stale] * 9, fresh, *[stale] * 5]),
        page_row(
            2, 1, [undated, *[stale] * 5, record("behind the stop", at(2))], offset=100
        ),
    ]
    modes = loads.resolve_load_modes(
        make_df(spark, FEED_LOADS, [load_row(1, mark=NOON), load_row(2)])
    )
    summary = loads.summarize_loads(
        modes,
        loads.classify_records(
            modes, feeds.parse_responses(make_df(spark, FEED_PAGES, pages))
        ),
    )
    expected = [(1, 1, 19, 1, 100, 5, at(1)), (2, 0, 0, 0, None, None, None)]
    assert_rows(
        summary,
        "load_id kept stale rejected stop_offset stop_pos newest_seen",
        expected,
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_load_summaries_match_reference_implementation(spark, seed):
    load_rows, page_rows = make_random_feed(seed)
    modes = loads.resolve_load_modes(make_df(spark, FEED_LOADS, load_rows), LIMITS)
    classified = loads.classify_records(
        modes, feeds.parse_responses(make_df(spark, FEED_PAGES, page_rows)), LIMITS
    )
    expected = []
    for load in load_rows:
        reference = walk(load, parse_checkpoint_state(load), page_rows)
        counts = [
            reference["counts"][status] for status in ("kept", "stale", "rejected")
        ]
        expected.append(
            (
                load["load_id"],
                reference["mode"],
                *counts,
                *reference["stop"],
                reference["newest"],
            )
        )
    columns = "load_id load_mode kept stale rejected stop_offset stop_pos newest_seen"
    assert_rows(loads.summarize_loads(modes, classified), columns, expected)


@pytest.mark.parametrize(("seed", "block_size"), [(1, 1000), (2, 20), (3, 4)])
def test_backlog_replay_matches_sequential_loads(spark, seed, block_size):
    load_rows, page_rows = make_random_feed(seed)
    states, expected = {}, []
    for load in load_rows:
        reference = walk(
            load,
            states.setdefault(load["source_name"], parse_checkpoint_state(load)),
            page_rows,
        )
        kept_count = reference["counts"]["kept"]
        if kept_count:
            states[load["source_name"]] = reference["newest"]
        expected.append(
            (
                load["load_id"],
                reference["mode"],
                reference["mark"],
                kept_count,
                reference["newest"] if kept_count else None,
            )
        )
    random.Random(seed).shuffle(load_rows)
    inputs = make_df(spark, FEED_LOADS, load_rows), feeds.parse_responses(
        make_df(spark, FEED_PAGES, page_rows)
    )
    assert_rows(
        backlog.replay_loads(*inputs, LIMITS, block_size),
        "load_id load_mode old_mark kept saved_mark",
        expected,
    )


def test_replay_starts_from_initial_checkpoint_and_propagates_watermarks(
    spark, medium_tables
):
    standalone_counts = dict(
        collect_tuples(load_summary(spark, medium_tables), "load_id", "kept")
    )
    started_at = dict(
        collect_tuples(
            spark.read.parquet(f"{medium_tables}/feed_loads.parquet"),
            "load_id",
            "started_at",
        )
    )
    results = sorted(
        collect_tuples(scheduled_load_replay(spark, medium_tables)),
        key=lambda row: (started_at[row[0]], row[0]),
    )
    watermarks = {}
    for load_id, board, mode, old_watermark, kept_count, saved_watermark in results:
        if board not in watermarks:
            assert kept_count == standalone_counts[load_id]
        elif watermarks[board] and mode == "incremental":
            assert old_watermark == watermarks[board]
        watermarks[board] = saved_watermark or watermarks.get(board)
    assert len(watermarks) < len(results)
