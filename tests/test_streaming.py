"""Streaming tests. Each job resumes from its checkpoint when new files arrive and is interrupted during its second batch."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from hirelake.schemas import INPUT_TABLES
from hirelake.sources.inputs import Inputs
from hirelake.streaming import feed, monitors, postings
from hirelake.streaming.runner import for_each_batch, read_file_stream, replay_table
from tests.support import (
    NOON,
    assert_rows,
    at,
    clean_row,
    append_input_files,
    load_row,
    page_row,
    raw_row,
    record,
    stopping_before_write,
    term_rows,
    values,
)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return append_input_files(
        spark,
        tmp_path,
        feed_loads=[load_row(1)],
        term_lists=term_rows(tech=["sql", "rust"]),
    )


@pytest.fixture
def run_with_stop(spark, tmp_path, inputs, monkeypatch):
    def run(
        start_query,
        table_name: str,
        first_batch: list,
        second_batch: list,
        failing_table,
    ):
        def process_available():
            start_query(
                read_file_stream(
                    spark, inputs.path(table_name), INPUT_TABLES[table_name]
                )
            ).awaitTermination()

        append_input_files(spark, tmp_path, **{table_name: first_batch})
        process_available()
        append_input_files(spark, tmp_path, **{table_name: second_batch})
        with stopping_before_write(monkeypatch, failing_table), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            process_available()
        process_available()

    return run


def test_responses_are_ingested_exactly_once(lake, inputs, run_with_stop):
    # The truncated response is synthetic test data.
    first_batch = [
        page_row(1, 1, [record(1), record(2, None)]),
        page_row(2, 1, [], payload='{"data":[{'),
    ]
    second_batch = [page_row(3, 1, [record(1)]), page_row(4, 404, [record(3)])]
    run_with_stop(
        lambda pages_df: feed.ingest_responses(pages_df, inputs, lake),
        "feed_pages",
        first_batch,
        second_batch,
        lake.raw,
    )
    assert_rows(
        lake.raw.read(),
        "page_id posting_id source_name",
        [(1, "1", "a"), (3, "1", "a"), (4, "3", None)],
    )


def test_feed_upserts_latest_postings_into_dimension(lake, inputs, run_with_stop):
    first_batch = [
        page_row(
            5,
            1,
            [
                record("moves", datetime(2025, 3, 1)),
                record("stays", applicationDeadline="soon"),
            ],
        )
    ]
    second_batch = [
        page_row(6, 1, [record("moves")]),
        page_row(4, 1, [record("stays", name="late and older")]),
    ]

    def start_query(pages_df):
        return feed.feed_to_dimension(pages_df, inputs, lake, interval=None)

    run_with_stop(
        start_query, "feed_pages", first_batch, second_batch, lake.posting_dimension
    )
    assert lake.raw.read().count() == 4
    expected = [("moves", "Analista", 2026, None), ("stays", "Analista", 2026, None)]
    assert_rows(
        lake.posting_dimension.read(), "posting_id title pub_year expires_on", expected
    )


def test_publications_are_deduplicated_per_load_date(lake, run_with_stop):
    first_batch = [raw_row("1"), raw_row("1", at(1)), raw_row(None)]
    second_batch = [
        raw_row("1", at(2)),
        raw_row(None, at(2)),
        raw_row("1", at(days=-300)),
    ]
    run_with_stop(
        lambda df: postings.record_publications(df, lake),
        "raw_postings",
        first_batch,
        second_batch,
        lake.publications,
    )
    expected = [("1", NOON.date()), (None, NOON.date()), ("1", at(days=-300).date())]
    assert_rows(lake.publications.read(), "posting_id load_date", expected)


def test_late_arriving_older_version_does_not_replace_latest(lake, run_with_stop):
    first_batch = [raw_row("1"), raw_row(None, at(days=-60))]
    second_batch = [
        raw_row("1", at(days=-60)),
        raw_row(None, title=None),
        raw_row("late", at(days=-300)),
    ]
    run_with_stop(
        lambda df: postings.keep_latest(df, lake),
        "raw_postings",
        first_batch,
        second_batch,
        lake.latest_raw,
    )
    expected = [
        ("1", NOON, "Analista"),
        (None, NOON, None),
        ("late", at(days=-300), "Analista"),
    ]
    assert_rows(lake.latest_raw.read(), "posting_id ingested_at title", expected)


def test_serving_keeps_latest_valid_version(lake, run_with_stop):
    first_batch = [clean_row("1", at(5), title="valid"), clean_row(None)]
    second_batch = [
        clean_row("1", at(9), title=None),
        clean_row("1", at(1), title="late"),
        clean_row("2"),
    ]
    run_with_stop(
        lambda df: postings.keep_serving(df, lake),
        "clean_postings",
        first_batch,
        second_batch,
        lake.serving.table,
    )
    assert_rows(
        lake.serving.read(), "posting_id title", [("1", "valid"), ("2", "Analista")]
    )
    assert_rows(lake.set_aside.read(), "posting_id", [(None,), ("1",)])


def test_high_water_marks_never_decrease(lake, run_with_stop):
    first_batch = [raw_row("1", published_date="2026-01-10T23:00-03:00")]
    second_batch = [
        raw_row("2", at(-9), published_date="2026-01-11T01:00Z"),
        raw_row("3", at(-9), published_date="2027"),
    ]
    table = lake.high_water_marks
    run_with_stop(
        lambda df: monitors.keep_high_water_marks(df, lake),
        "raw_postings",
        first_batch,
        second_batch,
        table,
    )
    assert_rows(table.read(), "*", [("a", 3, 1, datetime(2026, 1, 11, 2), NOON)])


def test_late_rows_are_counted_in_their_half_hour_window(lake, run_with_stop):
    first_batch = [raw_row("1", at(29.99), title=""), raw_row("2", at(30, days=200))]
    second_batch = [raw_row(None, at(0), description=None)]
    table = lake.ingest_volume
    run_with_stop(
        lambda df: monitors.keep_ingest_volume(df, lake),
        "raw_postings",
        first_batch,
        second_batch,
        table,
    )
    expected = [(NOON, "full", 2, 1, 1), (at(30, days=200), "full", 1, 0, 0)]
    assert_rows(table.read().drop("window_month"), "*", expected)


def test_trends_count_distinct_companies_exactly_across_batches(lake, run_with_stop):
    first_batch = [
        clean_row("1", company="x"),
        clean_row("2"),
        clean_row("3", pub_year=2020),
    ]
    second_batch = [
        clean_row("4", company="x"),
        clean_row("5"),
        clean_row("6", company="y"),
    ]
    table = lake.market_trends
    run_with_stop(
        lambda df: monitors.keep_market_trends(df, lake),
        "clean_postings",
        first_batch,
        second_batch,
        table,
    )
    assert_rows(
        table.read(),
        "pub_year new_postings hiring_companies",
        [(2026, 5, 3), (2020, 1, 1)],
    )


def test_newer_version_retracts_previous_skill_counts(lake, inputs, run_with_stop):
    first_batch = [raw_row("1"), raw_row("2", description="rust")]
    second_batch = [
        raw_row("1", at(1), description="rust"),
        raw_row("2", at(-1)),
        raw_row("2", description="rust"),
    ]

    def start_query(raw_df):
        return monitors.keep_skills_monitor(raw_df, inputs, lake)

    run_with_stop(
        start_query, "raw_postings", first_batch, second_batch, lake.latest_tags
    )
    assert_rows(lake.live_skills_monitor.read(), "skill total_postings", [("rust", 2)])


def test_duplicates_within_watermark_are_dropped(spark, tmp_path, inputs):
    emitted_ids = []
    for rows in (
        [raw_row("1"), raw_row("1", at(1))],
        [raw_row("1", at(2)), raw_row("2", at(2))],
    ):
        append_input_files(spark, tmp_path, raw_postings=rows)
        raw_df = read_file_stream(
            spark, inputs.path("raw_postings"), INPUT_TABLES["raw_postings"]
        )
        deduplicated_df = postings.deduplicate_within_watermark(raw_df, "1 hour")
        query = for_each_batch(
            deduplicated_df,
            lambda df, _: emitted_ids.extend(values(df, "posting_id")),
            f"{tmp_path}/c",
            None,
        )
        query.awaitTermination()
    assert emitted_ids == ["1", "2"]


def test_replay_table_emits_all_rows_across_batches(spark, small_tables, tmp_path):
    inputs = Inputs(spark, small_tables)
    batch_sizes = []
    stream_df = replay_table(inputs, "raw_postings", batches=3)
    for_each_batch(
        stream_df, lambda df, _: batch_sizes.append(df.count()), str(tmp_path), None
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == inputs.read("raw_postings").count()
    )
