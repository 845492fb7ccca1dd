import csv
from collections import Counter
from datetime import datetime

import pytest

from hirelake.operators import dashboard, explorer
from hirelake.operators.filters import (
    PostingFilter,
    match_saved_filters,
    count_saved_filter_matches,
)
from hirelake.operators.relational import move_columns_to_front
from hirelake.schemas import CLEAN_POSTINGS, DIMENSION, SAVED_FILTERS
from hirelake.sources.csv_files import export_csv
from tests.support import (
    DAY,
    NOON,
    assert_rows,
    at,
    clean_row,
    make_df,
    get_executed_plan,
    settings,
    collect_tuples,
    values,
)

POSTINGS = [
    clean_row(
        "a",
        main_area="dados",
        seniority=2,
        work_mode="remoto",
        company="X",
        published_at=datetime(2026, 1, 15),
    ),
    clean_row(
        "b",
        main_area="qa",
        seniority=4,
        work_mode="Remoto",
        company="x",
        published_at=datetime(2026, 1, 16),
    ),
    clean_row("c", main_area=""),
]
FILTERS = [
    ({"area": "Todas", "seniorities": [], "work_modes": [], "companies": []}, "abc"),
    (
        {"area": "", "seniorities": ["Diretoria", "júnior", None], "date_from": DAY},
        "abc",
    ),
    ({"area": "QA"}, "b"),
    ({"area": "todas"}, ""),
    ({"seniorities": ["Júnior", "Júnior", "Não identificado", "x"]}, "ac"),
    ({"work_modes": ["REMOTO", "Remoto", None]}, "a"),
    ({"work_modes": [None]}, ""),
    ({"companies": ["x", None]}, "b"),
    ({"date_from": DAY, "date_to": DAY}, "a"),
    ({"date_from": at(days=1).date(), "date_to": DAY}, ""),
]


@pytest.fixture
def postings(spark):
    return make_df(spark, CLEAN_POSTINGS, POSTINGS)


@pytest.fixture
def saved(spark):
    return make_df(
        spark,
        SAVED_FILTERS,
        [
            {"filter_id": filter_id, **criteria}
            for filter_id, (criteria, _) in enumerate(FILTERS)
        ],
    )


def test_saved_filters_and_posting_filter_match_same_postings(postings, saved):
    expected = [
        (filter_id, posting_id)
        for filter_id, (_, expected_ids) in enumerate(FILTERS)
        for posting_id in expected_ids
    ]
    assert_rows(match_saved_filters(postings, saved), "filter_id posting_id", expected)
    for criteria, expected_ids in FILTERS:
        assert (
            "".join(values(PostingFilter(**criteria).apply(postings), "posting_id"))
            == expected_ids
        )


@pytest.mark.parametrize(
    "name",
    ["seniority_distribution", "work_mode_distribution", "daily_postings", "top_areas"],
)
def test_preaggregated_breakdown_matches_row_level_breakdown(postings, saved, name):
    breakdown = getattr(dashboard, name)
    duplicated_df = postings.union(postings)
    expected = Counter(
        collect_tuples(breakdown(match_saved_filters(duplicated_df, saved)))
    )
    assert (
        expected
        and Counter(
            collect_tuples(breakdown(count_saved_filter_matches(duplicated_df, saved)))
        )
        == expected
    )


def test_equivalent_postings_are_aggregated_before_filter_join(spark):
    rows = [
        clean_row(str(i), company=f"c{i}", published_at=at(minutes=i))
        for i in range(100)
    ]
    filters_df = make_df(
        spark,
        SAVED_FILTERS,
        [{"filter_id": 1}, {"filter_id": 2, "companies": ["c7", "c7", None]}],
    )
    counts_df = count_saved_filter_matches(
        make_df(spark, CLEAN_POSTINGS, rows), filters_df
    )
    assert_rows(counts_df, "filter_id tally", [(1, 1), (1, 99), (2, 1)])


def test_predicates_on_missing_columns_are_skipped(postings, saved):
    ids_df = postings.select("posting_id")
    assert match_saved_filters(ids_df, saved).count() == len(POSTINGS) * len(FILTERS)
    assert all(
        PostingFilter(**criteria).apply(ids_df).count() == len(POSTINGS)
        for criteria, _ in FILTERS
    )


def test_posting_filter_predicates_are_pushed_down_to_dimension_scan(
    spark, lake, postings
):
    lake.posting_dimension.overwrite(postings.select(*DIMENSION))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            PostingFilter.default_view(DAY).apply(lake.posting_dimension.read())
        )
    assert all(
        predicate in plan
        for predicate in (
            "In(seniority",
            "In(work_mode",
            "LessThanOrEqual(published_at",
        )
    )


def test_compute_kpis(spark):
    rows = [
        clean_row(
            "a",
            work_mode="100% Remoto",
            skills_tech=["remote", "", None],
            published_at=NOON,
            disabilities=True,
        ),
        clean_row(
            "b",
            work_mode="hibrido",
            company="hybrid",
            skills_soft=["x", "x"],
            published_at=at(days=-40),
        ),
    ]
    filtered_df = make_df(spark, CLEAN_POSTINGS, rows).selectExpr(
        "0L AS filter_id", "*"
    )
    filters_df = spark.range(2).toDF("filter_id")
    expected = [
        (0, 2, 1, 2, 1, 1, "06/12/2025", "15/01/2026", 1, 0, 1, 1, 1, 50.0),
        (1, 0, 0, 0, 0, 0, "N/A", "N/A", 0, 0, 0, 0, 0, 0.0),
    ]
    assert_rows(dashboard.compute_kpis(filtered_df, filters_df, DAY), "*", expected)
    id_only_kpis_df = dashboard.compute_kpis(
        filtered_df.select("filter_id"), filters_df.limit(1), DAY
    )
    assert_rows(
        id_only_kpis_df,
        "total_postings company_count disability_postings first_published",
        [(2, 0, 0, "N/A")],
    )


def test_column_profile(spark):
    df = make_df(
        spark,
        "name string, skills array<string>",
        [("", [None]), (None, []), (None, None), ("x", [])],
    )
    expected = [("name", "string", 2, 50.0), ("skills", "array<string>", 1, 25.0)]
    assert_rows(dashboard.column_profile(df), "*", expected)
    assert dashboard.column_profile(df.limit(0)).isEmpty()


def test_search_is_case_insensitive_and_matches_within_one_selected_text_column(spark):
    rows = [
        clean_row("upper", title="DADOS\rJÚNIOR"),
        clean_row("two lines", title="dados\njúnior"),
        clean_row("no accent", title="dados junior"),
        clean_row("two columns", title="dados", company="júnior"),
        clean_row(
            "not chosen",
            title=None,
            clean_description="dados júnior",
            skills_tech=["dados júnior"],
        ),
    ]
    postings_df = make_df(spark, CLEAN_POSTINGS, rows)
    assert values(explorer.search(postings_df, "dados.*júnior"), "posting_id") == [
        "upper"
    ]
    assert explorer.search(postings_df, "nothing", ["seniority"]).count() == len(rows)


def test_preview_limits_rows_and_reports_total_count(spark):
    preview = explorer.build_preview(spark.range(700))
    assert (preview.rows.count(), preview.total) == (500, 700)


def test_keyword_substring_filtering_and_column_reordering(spark):
    titles = {"kept": None, "excluded": "Plataforma"}
    rows = [
        clean_row(posting_id, title=title, clean_description="NoSQL")
        for posting_id, title in titles.items()
    ]
    filtered_df = explorer.filter_by_keywords(
        make_df(spark, CLEAN_POSTINGS, [*rows, clean_row("unwanted")]),
        ["sql", "c++"],
        ["PL"],
    )
    assert values(filtered_df, "posting_id") == ["kept"]
    assert move_columns_to_front(filtered_df, ["title", "absent"]).columns[:3] == [
        "title",
        "posting_id",
        "company_id",
    ]


def test_csv_export_preserves_special_characters(spark, tmp_path):
    texts = [
        'a,"b"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        " padded ",
        "\\",
        '\\"',
        '"',
        '""',
        "#1",
        "ação 🚀",
        "null",
        "\t",
    ]
    timestamp = datetime(2026, 1, 15, 1, 2, 3, 456_789)
    schema = "title string, skills array<string>, published_at timestamp"
    rows = [(text, ["a", None, text], timestamp) for text in texts] + [
        ("", [], None),
        (None, None, None),
    ]
    exported_df = export_csv(
        make_df(spark, schema, rows).coalesce(1), str(tmp_path / "export")
    )
    assert_rows(
        exported_df,
        "*",
        [(text, f"a, {text}", timestamp) for text in texts] + [(None, None, None)] * 2,
    )
    with next(tmp_path.glob("export/*.csv")).open(encoding="utf-8", newline="") as file:
        assert [row["title"] for row in csv.DictReader(file)] == [*texts, "", ""]
