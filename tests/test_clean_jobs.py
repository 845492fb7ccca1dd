import pytest
from pyspark.sql.functions import expr, lit, upper

from hirelake.operators.cleaning import PROCESSORS, standard_processor
from hirelake.plans.clean import clean_day, merge_clean, rebuild_clean
from hirelake.schemas import CLEAN_POSTINGS, RAW_POSTINGS
from tests.support import (
    DAY,
    Stopped,
    assert_rows,
    at,
    clean_row,
    make_df,
    append_input_files,
    raw_row,
    stopping_before_write,
    term_rows,
)

RUN_TIME = at(600)


@pytest.fixture
def inputs(spark, tmp_path):
    boards = [("a", True, "standard"), ("b", None, "standard")]
    return append_input_files(
        spark, tmp_path, feed_sources=boards, term_lists=term_rows(tech=["sql"])
    )


def test_clean_day_reports_status_per_board(spark, lake, inputs, tmp_path):
    extra_boards = [
        ("off", False, "standard"),
        ("odd", True, "legacy"),
        ("none", True, None),
        ("quiet", True, "standard"),
    ]
    append_input_files(spark, tmp_path, feed_sources=extra_boards)
    raw_rows = [
        raw_row("1", at(0), application_deadline="superseded"),
        raw_row("1", at(1), title="edited"),
        raw_row(None, at(2)),
        raw_row(None, at(3), title="no id"),
        raw_row("2", at(days=-1)),
        raw_row("3", source_name="b"),
        raw_row("4", source_name="b", application_deadline=""),
        *(
            raw_row(board, source_name=board)
            for board in ("off", "odd", "none", "unlisted")
        ),
    ]
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, raw_rows))
    expected = [
        ("a", "sucesso", None, 2),
        ("b", "error", "processing_error", 0),
        ("off", "skipped", "disabled in config", 0),
        ("odd", "error", "import_error", 0),
        ("none", "error", "import_error", 0),
        ("quiet", "no_data", "no_bronze_data", 0),
    ]
    assert_rows(
        clean_day(lake, inputs, DAY, RUN_TIME),
        "source_name status reason processed_postings",
        expected,
    )
    assert dict(lake.clean.read().dtypes) == CLEAN_POSTINGS
    assert_rows(
        lake.clean.read(), "posting_id title", [("1", "edited"), (None, "no id")]
    )


def test_rerun_appends_only_changed_rows(spark, lake, inputs, tmp_path):
    lake.raw.overwrite(
        make_df(spark, RAW_POSTINGS, [raw_row(None), raw_row("2", description="rust")])
    )
    clean_day(lake, inputs, DAY, RUN_TIME)
    clean_day(lake, inputs, DAY, at(630))
    assert lake.clean.read().count() == 2
    append_input_files(spark, tmp_path, term_lists=[(9, "tech", "tech", "rust")])
    clean_day(lake, inputs, DAY, at(660))
    expected = [
        (None, ["sql"], RUN_TIME),
        ("2", [], RUN_TIME),
        ("2", ["rust"], at(660)),
    ]
    assert_rows(lake.clean.read(), "posting_id skills_tech processed_at", expected)


def test_each_board_uses_its_configured_processor(spark, lake, inputs, tmp_path):
    def uppercase_processor(raw_df, dictionary):
        return standard_processor(raw_df, dictionary).withColumns(
            {"title": upper("title"), "volume": lit(11)}
        )

    append_input_files(spark, tmp_path, feed_sources=[("loud", True, "shouting")])
    lake.raw.overwrite(
        make_df(spark, RAW_POSTINGS, [raw_row("1"), raw_row("2", source_name="loud")])
    )
    clean_day(
        lake, inputs, DAY, RUN_TIME, {**PROCESSORS, "shouting": uppercase_processor}
    )
    assert_rows(
        lake.clean.read(),
        "source_name title volume",
        [("a", "Analista", None), ("loud", "ANALISTA", 11)],
    )
    assert lake.clean.read().columns == [*CLEAN_POSTINGS, "volume"]


def test_rebuild_skips_failed_days_and_preserves_other_boards(
    spark, lake, inputs, monkeypatch
):
    existing_rows = [
        clean_row("gone"),
        clean_row("kept", source_name="b"),
        clean_row("kept", source_name="b"),
    ]
    lake.clean.overwrite(make_df(spark, CLEAN_POSTINGS, existing_rows))
    raw_rows = [
        raw_row("too early", at(days=-3)),
        raw_row("1", at(days=-2)),
        raw_row("1", at(days=-1)),
        raw_row("1", application_deadline="soon"),
    ]
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, raw_rows))
    start_date = at(days=-2).date()
    with stopping_before_write(monkeypatch, lake.clean), pytest.raises(Stopped):
        rebuild_clean(lake, inputs, RUN_TIME, start_date)
    assert_rows(lake.clean.read(), "posting_id", [("gone",), ("kept",), ("kept",)])

    report_df = rebuild_clean(lake, inputs, RUN_TIME, start_date)
    assert_rows(
        report_df.filter("status = 'error'"), "source_name load_date", [("a", DAY)]
    )
    assert_rows(
        lake.clean.read(),
        "posting_id ingested_at",
        [("1", at(days=-1)), ("kept", at()), ("kept", at())],
    )


def test_rebuild_replaces_outdated_schema(spark, lake, inputs):
    lake.clean.overwrite(
        make_df(
            spark,
            {**CLEAN_POSTINGS, "company_id": "int", "retired": "string"},
            [clean_row("0")],
        )
    )
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, [raw_row("1")]))
    rebuild_clean(lake, inputs, RUN_TIME)
    assert dict(lake.clean.read().dtypes) == CLEAN_POSTINGS


def test_merge_upserts_unless_existing_row_is_newer(spark, lake, inputs):
    existing_rows = [
        clean_row("same", pub_year=2024),
        clean_row("later", at(5), pub_year=2023),
        clean_row("other"),
    ]
    lake.clean.overwrite(make_df(spark, CLEAN_POSTINGS, existing_rows))
    lake.raw.overwrite(
        make_df(spark, RAW_POSTINGS, map(raw_row, ["same", "later", "new"]))
    )
    for _ in range(2):
        merge_clean(lake, inputs, RUN_TIME)
        expected = [("same", 2026), ("later", 2023), ("other", 2026), ("new", 2026)]
        assert_rows(lake.clean.read(), "posting_id pub_year", expected)


def test_merge_keeps_last_run_of_reprocessed_version(spark, lake, inputs):
    existing_rows = [
        clean_row(posting_id, processed_at=at(minute))
        for posting_id in ("other", "same")
        for minute in (1, 900, 2)
    ]
    lake.clean.overwrite(make_df(spark, CLEAN_POSTINGS, existing_rows))
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, [raw_row("same")]))
    merge_clean(lake, inputs, RUN_TIME)
    assert_rows(
        lake.clean.read(),
        "posting_id processed_at",
        [("other", at(900)), ("same", RUN_TIME)],
    )


def test_merge_deduplicates_unmatched_postings_in_all_months(spark, lake, inputs):
    existing_rows = [
        clean_row(f"in {month}", at(minute), pub_month=month)
        for month in (1, 2)
        for minute in (1, 2)
    ]
    lake.clean.overwrite(
        make_df(spark, CLEAN_POSTINGS, [*existing_rows, clean_row("updated", at(-1))])
    )
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, [raw_row("updated")]))
    merge_clean(lake, inputs, RUN_TIME)
    assert_rows(
        lake.clean.read(),
        "posting_id ingested_at",
        [("in 1", at(2)), ("in 2", at(2)), ("updated", at())],
    )


def test_rerun_is_idempotent_and_skips_reprocessing_despite_newer_conflicting_row(
    spark, lake, inputs
):
    processed_counts = []

    def counting_processor(raw_df, dictionary):
        processed_counts.append(raw_df.count())
        return standard_processor(raw_df, dictionary)

    lake.clean.overwrite(
        make_df(
            spark, CLEAN_POSTINGS, [clean_row("1", processed_at=at(900), title="other")]
        )
    )
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, [raw_row("1")]))
    for run_index in range(3):
        if run_index == 2:
            lake.clean.append(make_df(spark, CLEAN_POSTINGS, []))
        clean_day(lake, inputs, DAY, RUN_TIME, {"standard": counting_processor})
        assert lake.clean.read().count() == 2
    assert processed_counts == [1, 0, 1]


def test_processor_failure_is_isolated_to_its_board(spark, lake, inputs, tmp_path):
    def fail_immediately(raw_df, dictionary):
        raise RuntimeError("made up for the test")

    def fail_on_bad_title(raw_df, dictionary):
        validated_title = expr(
            "IF(title = 'bad', raise_error('made up for the test'), title)"
        )
        return standard_processor(
            raw_df.withColumn("title", validated_title), dictionary
        )

    append_input_files(
        spark,
        tmp_path,
        feed_sources=[
            ("x", True, "at once"),
            ("y", True, "picky"),
            ("z", True, "picky"),
        ],
    )
    raw_rows = [
        raw_row("1", source_name=board, title="bad" * (board == "y"))
        for board in "axyz"
    ]
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, raw_rows))
    report_df = clean_day(
        lake,
        inputs,
        DAY,
        RUN_TIME,
        {**PROCESSORS, "at once": fail_immediately, "picky": fail_on_bad_title},
    )
    assert_rows(
        report_df.filter("reason = 'processing_error'"),
        "source_name processed_postings",
        [("x", 0), ("y", 0)],
    )
    assert_rows(lake.clean.read(), "source_name", "az")
