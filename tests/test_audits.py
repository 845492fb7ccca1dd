import random
from datetime import timedelta
from itertools import groupby

from hirelake.operators import audits, history
from hirelake.operators.cleaning import find_type_violations
from hirelake.schemas import CLEAN_POSTINGS, RAW_POSTINGS
from tests.support import assert_rows, at, clean_row, make_df, raw_row


def test_version_history_matches_sequential_reference(spark):
    rng = random.Random(1)
    variants = [
        {"title": "a"},
        {"title": None},
        {"title": ""},
        {"title": "a", "description": None},
    ]
    rows, expected = [raw_row(None)], []
    for posting_id in map(str, range(30)):
        fetches, content = [], variants[0]
        for minute in sorted(
            rng.sample(range(900), 300 if posting_id == "0" else rng.randint(1, 30))
        ):
            content = rng.choice(variants) if rng.random() < 0.3 else content
            fetches.append((content, at(minute)))
            rows += [raw_row(posting_id, at(minute), **content)] * rng.randint(1, 2)
        versions = [
            (content, [time for _, time in group])
            for content, group in groupby(fetches, key=lambda fetch: fetch[0])
        ]
        end_times = [fetch_times[0] for _, fetch_times in versions[1:]] + [None]
        for version_no, ((content, fetch_times), valid_to) in enumerate(
            zip(versions, end_times), 1
        ):
            expected.append(
                (
                    posting_id,
                    version_no,
                    fetch_times[0],
                    valid_to,
                    len(fetch_times),
                    content["title"],
                )
            )
    rng.shuffle(rows)
    history_df = history.build_version_history(make_df(spark, RAW_POSTINGS, rows))
    assert_rows(
        history_df, "posting_id version_no valid_from valid_to fetches title", expected
    )


def test_latency_percentiles_are_exact(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for day_offset, num_versions in enumerate([1, 2, 19, 20, 21, 400]):
        fetched_at = at(days=day_offset)
        delays_ms = sorted(
            rng.choice([120_000, rng.randint(-2000, 2000), rng.randint(0, 10**8)])
            for _ in range(num_versions)
        )
        for i, delay_ms in enumerate(delays_ms):
            run_times = (
                fetched_at + timedelta(milliseconds=delay_ms + rerun_offset_ms)
                for rerun_offset_ms in (0, 0, 5000)
            )
            rows += [
                clean_row(str(i) if i else None, fetched_at, processed_at=run_time)
                for run_time in run_times
            ]
        ranks = [-(-num_versions * percentile // 100) for percentile in (50, 95, 100)]
        low_latency_count = sum(delay_ms < 120_000 for delay_ms in delays_ms)
        expected.append(
            (
                fetched_at.date(),
                num_versions,
                low_latency_count,
                *(delays_ms[rank - 1] / 1000 for rank in ranks),
            )
        )
    assert_rows(
        audits.load_latency(make_df(spark, CLEAN_POSTINGS, rows)), "*", expected
    )


def test_reports_multiple_type_violations_per_row(spark):
    rows = [
        raw_row("sound", company_id=-(2**31)),
        raw_row(
            "bad", company_id=2**31, application_deadline="", published_date="20260110"
        ),
    ]
    expected = [
        ("company_id", "2147483648"),
        ("application_deadline", ""),
        ("published_date", "20260110"),
    ]
    assert_rows(
        find_type_violations(make_df(spark, RAW_POSTINGS, rows)),
        "field_name bad_value",
        expected,
    )
