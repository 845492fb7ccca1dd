import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest

from hirelake.operators import employers, market, phrases, skill_graph
from hirelake.schemas import CLEAN_POSTINGS, STOP_WORDS
from tests.support import assert_rows, clean_row, make_df


def test_previous_skill_count_is_zero_after_missing_month(spark):
    skills_by_month = {1: ["a", "a"], 2: ["a", ""], 4: ["a"]}
    rows = [
        clean_row(
            "x", published_at=datetime(2025, month, 1), skills_tech=[skill, skill]
        )
        for month, skills in skills_by_month.items()
        for skill in skills
    ]
    changes = market.skill_monthly_change(
        make_df(spark, CLEAN_POSTINGS, [*rows, clean_row("x", skills_tech=["a"])])
    )
    expected = [(2, 100.0, 0, None), (1, 50.0, 2, -50.0), (1, 100.0, 0, None)]
    assert_rows(changes, "postings share_pct previous_postings growth_pct", expected)


def test_open_postings_match_brute_force_daily_counts(spark):
    rng = random.Random(1)
    days = [date(2026, 1, day) for day in range(1, 31)]
    intervals = [
        (str(rng.randrange(25)), rng.choice([None, *days]), rng.choice([None, *days]))
        for _ in range(120)
    ]
    rows = [
        clean_row(
            "x",
            main_area=area,
            published_at=start and datetime(2026, 1, start.day, 1),
            expires_on=end,
        )
        for area, start, end in intervals
    ]
    expected = {}
    for day in days[9:20]:
        for area, start, end in intervals:
            if start and start <= day <= (end or day):
                expected.setdefault((day, area), Counter()).update(
                    open=1, opened=start == day, closing=end == day
                )
    daily_counts = market.open_postings_per_day(
        make_df(spark, CLEAN_POSTINGS, rows), days[9], days[19]
    )
    assert_rows(
        daily_counts,
        "*",
        [(*key, *counts.values()) for key, counts in expected.items()],
    )


def test_skill_bundles_match_brute_force_frequent_itemsets(spark):
    rng = random.Random(1)
    baskets = [rng.sample("abcdefghijkl", rng.randint(1, 6)) for _ in range(393)] + [
        list("mnopqrstuvwxyz")
    ] * 7
    rows = [
        clean_row("x", skills_tech=[*basket, None, "", basket[0]]) for basket in baskets
    ] + [clean_row("x")] * 300
    counts = Counter(
        itemset
        for basket in baskets
        for k in (2, 3, 4)
        for itemset in combinations(sorted(basket), k)
    )
    expected = [
        (itemset, count, count / 400) for itemset, count in counts.items() if count >= 4
    ]
    assert_rows(
        skill_graph.skill_bundles(make_df(spark, CLEAN_POSTINGS, rows)), "*", expected
    )


@pytest.mark.parametrize("links_per_task", [employers.EDGES_PER_TASK, 80])
def test_employer_groups_finds_connected_components_with_long_chains_and_hubs(
    spark, links_per_task
):
    chain = random.Random(1).sample(range(-150, 150), 300)
    hub = [2**60 + i for i in range(150)]
    rows = [
        (company, pos + offset, f"p{pos // 2}")
        for pos, company in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(company, -1, None) for company in hub] * 2
    rows += [
        (1000, None, "p0"),
        (1001, None, "q"),
        (1002, 1000, "q"),
        (None, 0, "r"),
        (None, -1, "r"),
    ]
    raw = make_df(
        spark, "company_id bigint, career_page_id bigint, posting_id string", rows
    )
    expected = [(company, -150, 300, 150) for company in chain] + [
        (company, hub[0], 150, 0) for company in hub
    ]
    expected += [(company, company, 1, 1) for company in (1000, 1001, 1002)]
    assert_rows(employers.employer_groups(raw, links_per_task), "*", expected)


def test_extracts_top_ranked_key_phrases(spark):
    long_phrase = " ".join(f"w{i}" for i in range(30_000))
    cases = {
        "scored": (
            "Banco DE dados grandes, dados e\nbanco; dedos",
            "dados grandes, dados, dedos, banco, banco",
        ),
        "many": ("a1. a2. a3. a4. a5. a6.", "a6, a5, a4, a3, a2"),
        "long": (long_phrase, long_phrase),
        "only stop words": ("de e ...", ""),
        None: ("", ""),
    }
    postings = make_df(
        spark,
        CLEAN_POSTINGS,
        [clean_row(name, clean_description=cases[name][0]) for name in cases],
    )
    stop_words = make_df(
        spark, STOP_WORDS, [("De", "pt"), ("e", "en"), ("dados grandes", "pt")]
    )
    assert_rows(
        phrases.keywords(postings, stop_words),
        "*",
        [(name, cases[name][1]) for name in cases],
    )
