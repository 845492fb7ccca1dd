import json

from hirelake.operators import feeds
from hirelake.schemas import FEED_PAGES, POSTING_FIELDS
from tests.support import assert_rows, make_df, page_row, record, collect_tuples, values


def make_pages_df(spark, *payloads):
    return make_df(
        spark,
        FEED_PAGES,
        [page_row(i, 1, [], payload=payload) for i, payload in enumerate(payloads)],
    )


def make_records_df(spark, *elements):
    return feeds.explode_records(
        feeds.parse_responses(make_pages_df(spark, json.dumps({"data": elements})))
    )


def test_payload_must_be_json_object_with_array_or_missing_data(spark):
    # The malformed responses are synthetic.
    malformed = [
        None,
        "",
        "<html>",
        '{"data":[{"id"',
        '{"data":[]} x',
        '{"data":[]}{}',
        '{"data":[]},1',
        "{'data':[]}",
    ]
    wrong_shape = [
        "[]",
        "null",
        '"data"',
        '{"data":null}',
        '{"data":{}}',
        '{"data":"[]"}',
    ]
    valid = {'{"data":[{},3]}': 2, ' {"data":[]}\n': 0, "{}": 0, '{"Data":[1]}': 0}
    responses = feeds.parse_responses(
        make_pages_df(spark, *malformed, *wrong_shape, *valid)
    )
    sizes = values(responses.selectExpr("array_size(records) AS size"), "size")
    assert sizes == [None] * len(malformed + wrong_shape) + list(valid.values())


def test_only_2xx_responses_yield_records(spark):
    statuses = [200, 299, 199, 300, 500, None]
    pages = make_df(
        spark,
        FEED_PAGES,
        [page_row(n, 1, [{}], http_status=status) for n, status in enumerate(statuses)],
    )
    assert values(feeds.explode_records(feeds.parse_responses(pages)), "page_id") == [
        0,
        1,
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    valid = {
        "companyId": 2**40,
        "name": 'a"\né',
        "isRemoteWork": True,
        "badges": ["x", None],
        "city": "Rio",
    }
    coercible = {
        "companyId": "7",
        "name": 7,
        "isRemoteWork": "true",
        "badges": "[]",
        "city": "Rio",
    }
    mistyped = {
        "companyId": 7.5,
        "name": {"a": 1},
        "isRemoteWork": 1,
        "badges": ["x", 1],
        "city": "Rio",
        "NAME": "n",
    }
    records = make_records_df(spark, valid, coercible, mistyped)
    assert collect_tuples(
        records, "company_id", "title", "is_remote_work", "badges", "city"
    ) == [
        (2**40, 'a"\né', True, ("x", None), "Rio"),
        (None, None, None, None, "Rio"),
        (None, None, None, None, "Rio"),
    ]


def test_posting_id_accepts_only_strings_and_integers(spark):
    records = make_records_df(
        spark, *({"id": value} for value in ["007", 42, 10**24, 1.5, True, [1], None])
    )
    assert values(records, "posting_id") == [
        "007",
        "42",
        str(10**24),
        None,
        None,
        None,
        None,
    ]


def test_non_object_elements_yield_null_fields(spark):
    records = make_records_df(spark, None, 5, '{"id": 1}', [{"id": 1}])
    assert collect_tuples(records, "record_pos", *POSTING_FIELDS) == [
        (pos, *[None] * 19) for pos in range(4)
    ]


def test_rejection_reason_distinguishes_missing_and_unparseable_dates(spark):
    records = make_records_df(
        spark,
        record(1),
        {"id": 2},
        record(3, publishedDate=""),
        record(4, publishedDate="ontem"),
    )
    expected = [("2", "missing"), ("3", "missing"), ("4", "unparseable")]
    assert_rows(feeds.rejected_records(records), "posting_id reason", expected)


def test_schema_drift_counts_each_key_and_type_once_per_object(spark):
    pages = make_pages_df(
        spark,
        '{"data":[{"id":1,"id":2,"x":null},{"id":"a","x":[1]},{"id":1e3,"x":{},"ID":true},4]}',
    )
    expected = [
        ("id", "number", 2, True),
        ("id", "string", 1, True),
        ("ID", "boolean", 1, False),
    ]
    expected += [
        ("x", json_kind, 1, False) for json_kind in ("null", "array", "object")
    ]
    assert_rows(
        feeds.detect_schema_drift(pages),
        "json_key json_kind occurrences declared",
        expected,
    )


def test_parses_valid_payloads_exceeding_fast_parser_limits(spark):
    # The oversized, malformed and forged responses are synthetic.
    nested = (
        '{"data":[{"id":1,"name":"[\\"{","x":'
        + '[{"a":' * 20_000
        + "%s"
        + "}]" * 20_000
        + "}]}"
    )
    long_text = json.dumps({"data": [{"id": 2, "name": "x" * 21_000_000}]})
    long_number = '{"data":[{"id":3,"name":"é","x":' + "9" * 5000 + "}]}"
    malformed = [
        nested % "1 2",
        nested % "NaN",
        nested % "1" + "}",
        '{"data":[{"id":4}]},"end of document"',
    ]
    pages = make_pages_df(spark, nested % "1", long_text, long_number, *malformed)
    records = feeds.explode_records(
        feeds.parse_responses(pages, ["posting_id", "title"])
    )
    assert_rows(
        records.selectExpr("posting_id", "length(title)"),
        "*",
        [("1", 3), ("2", 21_000_000), ("3", 1)],
    )
