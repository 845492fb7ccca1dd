"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from hirelake.operators import (
    analytics,
    audits,
    dashboard,
    feeds,
    loads,
    market,
    phrases,
    serving,
    skill_graph,
)
from hirelake.schemas import (
    CLEAN_POSTINGS,
    FEED_LOADS,
    FEED_PAGES,
    RAW_POSTINGS,
    STOP_WORDS,
    TERM_LISTS,
)
from tests.support import (
    DAY,
    NOON,
    assert_rows,
    at,
    clean_row,
    make_dictionary,
    make_df,
    load_row,
    page_row,
    raw_row,
    record,
    term_rows,
)

COLUMNS = "company_id company main_area seniority work_mode place is_tech published_at skills_tech skills_soft".split()
POSTINGS = [
    (
        1,
        "Beta",
        "dados",
        2,
        "remoto",
        "Rio, RJ",
        True,
        NOON,
        ["sql", "go", "sql"],
        ["foco"],
    ),
    (
        1,
        "Beta",
        "dados",
        2,
        "remoto",
        "Rio, RJ",
        False,
        at(720),
        ["sql", "", None],
        None,
    ),
    (2, "Alfa", "qa", 0, "", ", ", None, at(719), ["sql", "rust"], []),
    (None, None, "design", 5, None, None, True, None, None, []),
]


@pytest.fixture(scope="module")
def postings(spark):
    rows = [
        clean_row(str(index), **dict(zip(COLUMNS, row)))
        for index, row in enumerate(POSTINGS)
    ]
    return make_df(spark, CLEAN_POSTINGS, rows).withColumn("filter_id", lit(1))


def test_distributions_group_null_and_empty_values_separately(postings):
    assert_rows(
        dashboard.seniority_distribution(postings),
        "seniority postings",
        [(2, 2), (0, 1), (5, 1)],
    )
    expected_modes = [("remoto", 2, 50.0), ("", 1, 25.0), (None, 1, 25.0)]
    assert_rows(
        dashboard.work_mode_distribution(postings),
        "work_mode postings share_pct",
        expected_modes,
    )
    assert_rows(
        dashboard.daily_postings(postings),
        "published_on postings",
        [(DAY, 2), (date(2026, 1, 16), 1)],
    )


def test_top_n_rankings_break_ties_by_name(postings):
    assert_rows(
        dashboard.top_areas(postings, 2),
        "main_area postings area_rank",
        [("dados", 2, 1), ("design", 1, 2)],
    )
    assert_rows(
        dashboard.top_companies(postings, 2),
        "company postings company_rank",
        [("Beta", 2, 1), (None, 1, 2)],
    )
    assert_rows(
        dashboard.top_tech_skills(postings, 2),
        "skill mentions skill_rank",
        [("sql", 4, 1), ("go", 1, 2)],
    )
    top_skills_df = dashboard.top_skills(analytics.skills_monitor(postings, DAY), 2)
    assert_rows(top_skills_df, "*", [("tech", "sql", 4, 1), ("soft", "foco", 1, 2)])


def test_penetration_counts_each_posting_once_per_skill(postings):
    expected = [("dados", "sql", 100.0), ("dados", "go", 50.0), ("dados", "foco", 50.0)]
    expected += [("qa", "sql", 100.0), ("qa", "rust", 100.0)]
    assert_rows(
        market.skill_penetration(postings), "main_area skill penetration_pct", expected
    )


def test_skill_pairs_and_centrality_on_three_node_path_graph(postings):
    expected_pairs = [("go", "sql", 1, 1, 3, 1.0), ("rust", "sql", 1, 1, 3, 1.0)]
    assert_rows(skill_graph.skill_pairs(postings), "*", expected_pairs)
    expected_scores = [("sql", 2, 0.5), ("go", 1, 0.25), ("rust", 1, 0.25)]
    assert_rows(
        skill_graph.skill_centrality(postings, iterations=1, damping=0.5),
        "*",
        expected_scores,
    )


def test_company_profiles_and_place_distribution(postings):
    expected_profiles = [
        (1, 2, 1, 2, 2, "dados", NOON, at(720)),
        (2, 1, 0, 0, 2, "qa", at(719), at(719)),
        (None, 1, 1, 0, 0, "design", None, None),
    ]
    assert_rows(market.company_profiles(postings), "*", expected_profiles)
    assert_rows(
        market.place_distribution(postings),
        "*",
        [("Rio, RJ", 2, 1, 1, 50.0), (None, 2, 1, 1, 50.0)],
    )


def test_suggest_terms_excludes_known_terms(spark):
    texts = ["sql e fila grande. fila grande", "SQL, fila grande; lago, banco", ""]
    postings_df = make_df(
        spark,
        CLEAN_POSTINGS,
        [clean_row(str(n), clean_description=text) for n, text in enumerate(texts)],
    )
    stop_words_df = make_df(spark, STOP_WORDS, [("e", "pt")])
    known_terms_df = make_df(spark, "term string", [("sql",)])
    expected = [("geral", "fila grande", 2, 1), ("geral", "banco", 1, 2)]
    assert_rows(
        phrases.suggest_terms(postings_df, stop_words_df, known_terms_df, k=2),
        "*",
        expected,
    )


def test_retagging_reports_only_changed_postings(spark):
    rows = [
        clean_row("same", clean_description="sql", skills_tech=["sql", None, "sql"]),
        clean_row("skills", clean_description="rust", skills_tech=["sql"]),
        clean_row("level", title="Dev Jr"),
        clean_row("untitled", title=None, clean_description="sql", skills_tech=["sql"]),
    ]
    dictionary = make_dictionary(spark, tech=["sql", "rust"], level={"junior": ["jr"]})
    expected = [
        ("skills", ["rust"], ["sql"], 0, 0),
        ("level", [], [], 0, 2),
        ("untitled", [], ["sql"], 0, 0),
    ]
    assert_rows(
        audits.retag_changes(make_df(spark, CLEAN_POSTINGS, rows), dictionary),
        "*",
        expected,
    )


def test_term_usage_counts_latest_versions(spark):
    raw_rows = [
        raw_row("1", at(days=-1), description="rust"),
        raw_row("1", company_id=5),
        raw_row("2", at(days=-2)),
    ]
    terms_df = make_df(spark, TERM_LISTS, term_rows(tech=["SQL", "sql", "rust", "x"]))
    expected = [("tech", "sql", 2, 1, DAY), ("tech", "rust", 0, 0, None)]
    assert_rows(
        audits.term_usage(make_df(spark, RAW_POSTINGS, raw_rows), terms_df),
        "*",
        expected,
    )


def test_measures_row_count_inflation_from_reruns_and_stale_versions(spark):
    rows = [
        clean_row("1", at(-1), pub_month=2),
        clean_row("1"),
        clean_row("1", processed_at=at(5)),
        clean_row(None),
    ]
    expected = [(2026, 1, 3, 2, 2, 1.5), (2026, 2, 1, 1, 0, None)]
    assert_rows(
        audits.measure_rerun_inflation(make_df(spark, CLEAN_POSTINGS, rows)),
        "*",
        expected,
    )


def test_reconciliation_and_sync_preview_report_each_finding_type(spark):
    raw_df = make_df(
        spark,
        RAW_POSTINGS,
        [raw_row("raw"), raw_row("edited", at(1)), raw_row("same"), raw_row(None)],
    )
    clean_postings = [
        clean_row("edited", title="", place="Rio"),
        clean_row("same"),
        clean_row("new"),
        clean_row(None),
    ]
    clean_postings = make_df(spark, CLEAN_POSTINGS, clean_postings)
    serving_df = serving.select_serving_columns(
        make_df(spark, CLEAN_POSTINGS, map(clean_row, ["edited", "same", "gone"]))
    )
    expected_findings = {
        "raw": "not_cleaned",
        "edited": "clean_outdated",
        "new": "not_served",
        "gone": "served_only",
    }
    reconciled_df = audits.reconcile_layers(raw_df, clean_postings, serving_df)
    assert_rows(
        reconciled_df,
        "posting_id finding",
        [*expected_findings.items(), ("same", "present")],
    )
    expected_changes = [
        ("edited", "update", ["title", "place"]),
        ("new", "insert", None),
        (None, "set_aside", None),
    ]
    assert_rows(
        serving.get_pending_changes(clean_postings, serving_df), "*", expected_changes
    )


def test_reports_failed_requests_source_health_and_missed_postings(spark):
    loads_df = make_df(
        spark, FEED_LOADS, [load_row(1, mark=at(-60)), load_row(2, "silent")]
    )
    first_page = [
        record("kept"),
        record("old", at(-90)),
        record("stored", at(-90)),
        record("undated", None),
    ]
    # The failed and truncated responses are synthetic test data.
    responses = [
        page_row(1, 1, [], http_status=None),
        page_row(2, 1, [], payload='{"data":['),
        page_row(60, 1, first_page),
        page_row(61, 1, [], http_status=503),
        page_row(120, 1, [record("behind a gap"), record("old", at(-80))], offset=200),
    ]
    pages_df = make_df(spark, FEED_PAGES, responses)
    assert_rows(loads.build_page_report(loads_df, pages_df), "*", [(1, 0, 60, 4, 2)])
    assert_rows(
        feeds.response_health(pages_df, loads_df),
        "*",
        [("a", 5, 1, 1, 1, at(2)), ("silent", 0, 0, 0, 0, None)],
    )
    missed_df = loads.find_missed_postings(
        loads_df, pages_df, make_df(spark, RAW_POSTINGS, [raw_row("stored")])
    )
    assert_rows(
        missed_df,
        "*",
        [("a", "old", 2, at(1), at(-80)), ("a", "behind a gap", 1, at(2), NOON)],
    )
