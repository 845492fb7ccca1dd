from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from hirelake.operators import estimates
from hirelake.queries import market
from hirelake.queries.setting import postings, read
from hirelake.schemas import CLEAN_POSTINGS
from tests.support import assert_rows, clean_row, make_df, collect_tuples, values


def assert_frequency_estimates(
    estimated_counts: dict[str, int], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= 0.003 * total
    } <= estimated_counts.keys()
    for title, estimate in estimated_counts.items():
        assert (
            exact_counts[title] >= 0.002 * total
            and abs(estimate - exact_counts[title]) <= 0.001 * total
        )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, medium_tables
):
    groups = defaultdict(list)
    columns = ("pub_year", "pub_month", "main_area", "company", "posting_id")
    for year, month, area, *row_values in collect_tuples(
        read(spark, medium_tables, "clean_postings"), *columns
    ):
        for group_key in ((year, month, area), (year, month, None), (None, None, None)):
            groups[group_key].append(row_values)
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(market.approx_hiring_companies(spark, medium_tables))
    }
    assert actual.keys() == groups.keys()
    for group_key, (row_count, *estimated_counts) in actual.items():
        assert row_count == len(groups[group_key])
        for estimate, row_values in zip(estimated_counts, zip(*groups[group_key])):
            assert abs(estimate - len(set(row_values))) <= max(
                2, 0.05 * len(set(row_values))
            )


def test_distinct_counts_include_null_and_empty_string_and_omit_total_for_empty_input(
    spark,
):
    clean_df = make_df(
        spark,
        CLEAN_POSTINGS,
        [clean_row(None, company=name) for name in (None, "", "")],
    )
    assert_rows(
        estimates.hiring_companies(clean_df),
        "stored_rows companies_estimate postings_estimate",
        [(3, 2, 1)] * 3,
    )
    assert estimates.hiring_companies(clean_df.limit(0)).isEmpty()


def test_application_window_quantiles_are_within_rank_tolerance(spark, medium_tables):
    days_by_area = defaultdict(list)
    for area, published_at, expires_on in collect_tuples(
        postings(spark, medium_tables), "main_area", "published_at", "expires_on"
    ):
        if published_at and expires_on and expires_on >= published_at.date():
            days_by_area[area].append((expires_on - published_at.date()).days)
    actual = collect_tuples(market.approx_application_window(spark, medium_tables))
    assert {row[:2] for row in actual} == {
        (area, len(days)) for area, days in days_by_area.items()
    }
    for area, count, *quantiles in actual:
        days, tolerance = sorted(days_by_area[area]), 0.01 * count + 1
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in days
            assert (
                bisect_left(days, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(days, value) + tolerance
            )


def test_frequent_titles_on_raw_postings_are_within_tolerance(spark, medium_tables):
    titles = values(read(spark, medium_tables, "raw_postings"), "title")
    exact_counts = Counter(
        filter(None, (" ".join((title or "").lower().split()) for title in titles))
    )
    assert_frequency_estimates(
        dict(collect_tuples(market.approx_frequent_titles(spark, medium_tables))),
        exact_counts,
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(int(sqrt(id % 20000))) ELSE 'n' || id END"
    raw_df = spark.range(300_000, numPartitions=4).selectExpr(f"{title_expr} AS title")
    assert_frequency_estimates(
        dict(collect_tuples(estimates.estimate_frequent_titles(raw_df))),
        Counter(values(raw_df, "title")),
    )


def test_frequent_titles_ignores_null_and_blank_titles(spark):
    assert (
        collect_tuples(
            estimates.estimate_frequent_titles(
                make_df(spark, "title string", [(None,), (" \t",)])
            )
        )
        == []
    )
