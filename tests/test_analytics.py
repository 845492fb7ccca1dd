import pytest

from hirelake.operators import analytics
from hirelake.operators.relational import latest_per_key
from hirelake.plans.analytic import summarize_analytic_partitions, build_analytic_tables
from hirelake.queries.analytics import market_trends, skills_monitor
from hirelake.schemas import CLEAN_POSTINGS
from hirelake.sources.table import MissingTableError
from tests.support import DAY, assert_rows, at, clean_row, make_df, collect_tuples


def test_dimension_deduplicates_by_ingested_at_then_processed_at(spark):
    rows = [
        clean_row("1", at(0), processed_at=at(99), title="old, processed again"),
        clean_row("1", at(1), processed_at=at(2), title="first run"),
        clean_row("1", at(1), processed_at=at(3), title=None),
        *[clean_row(None, title="no id")] * 2,
    ]
    clean_df = make_df(spark, CLEAN_POSTINGS, rows)
    assert_rows(
        analytics.posting_dimension(clean_df),
        "posting_id title",
        [("1", None), (None, "no id")],
    )


def test_latest_per_key_treats_null_fetch_time_as_latest(spark):
    df = make_df(spark, "id int, fetched int", [(1, 5), (1, None), (1, 7)])
    assert_rows(latest_per_key(df, ["id"], ["fetched"]), "*", [(1, None)])


def test_dimension_as_of_returns_point_in_time_snapshot(spark):
    rows = [
        clean_row("edited", at(0)),
        clean_row("edited", at(9)),
        clean_row("new", at(9)),
    ]
    rows += [clean_row("rerun", at(5)), clean_row("rerun", at(5), processed_at=at(9))]
    snapshot_df = analytics.dimension_as_of(make_df(spark, CLEAN_POSTINGS, rows), at(5))
    assert_rows(
        snapshot_df, "posting_id superseded", [("edited", True), ("rerun", False)]
    )


def test_skills_monitor_counts_mentions_without_deduplicating(spark):
    rows = [
        clean_row("1", skills_tech=["sql", "sql", None, ""], skills_soft=["sql"])
    ] * 2 + [clean_row("2")]
    monitor_df = analytics.skills_monitor(make_df(spark, CLEAN_POSTINGS, rows), DAY)
    assert_rows(
        monitor_df,
        "skill_kind skill total_postings",
        [("tech", "sql", 4), ("tech", "", 2), ("soft", "sql", 2)],
    )


def test_market_trends_counts_null_as_distinct_company(spark):
    clean_df = make_df(
        spark,
        CLEAN_POSTINGS,
        [clean_row("1", company=name) for name in (None, "x", "x")],
    )
    assert_rows(
        analytics.market_trends(clean_df),
        "work_mode new_postings hiring_companies",
        [(None, 3, 2)],
    )


def test_skills_monitor_and_market_trends_are_sorted_descending(spark, small_tables):
    monitor_rows = collect_tuples(
        skills_monitor(spark, small_tables), "main_area", "total_postings"
    )
    trend_rows = collect_tuples(
        market_trends(spark, small_tables), "pub_year", "pub_month", "new_postings"
    )
    assert monitor_rows == sorted(monitor_rows, reverse=True) and trend_rows == sorted(
        trend_rows, reverse=True
    )


def test_missing_clean_table_raises_and_writes_nothing(lake):
    with pytest.raises(MissingTableError):
        build_analytic_tables(lake, DAY)
    assert summarize_analytic_partitions(lake).isEmpty()


def test_overwrites_only_selected_tables_and_drops_their_stale_partitions(spark, lake):
    lake.clean.overwrite(
        make_df(
            spark, CLEAN_POSTINGS, [clean_row("1", skills_tech=["sql"], pub_year=2024)]
        )
    )
    build_analytic_tables(lake, at(days=-1).date())
    lake.clean.overwrite(
        make_df(spark, CLEAN_POSTINGS, [clean_row("2", skills_tech=["sql"])] * 2)
    )
    build_analytic_tables(lake, DAY, ["posting_dimension", "skills_monitor"])
    expected = [
        ("posting_dimension", 2026, None, 1),
        ("skills_monitor", None, DAY, 2),
        ("market_trends", 2024, None, 1),
    ]
    assert_rows(
        summarize_analytic_partitions(lake),
        "table_name pub_year reference_date counted",
        expected,
    )
