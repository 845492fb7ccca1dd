"""Test the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hirelake.operators import feeds, phrases, tagging
from hirelake.operators.filters import match_saved_filters
from hirelake.operators.relational import null_safe_join, latest_per_key
from hirelake.operators.segments import fit_skill_vectorizer
from hirelake.operators.terms import Dictionary
from hirelake.plans.clean import clean_day
from hirelake.queries.catalog import QUERIES
from hirelake.schemas import CLEAN_POSTINGS, RAW_POSTINGS, SAVED_FILTERS
from hirelake.sources.table import Table
from tests.support import (
    DAY,
    assert_rows,
    at,
    clean_row,
    make_dictionary,
    make_df,
    append_input_files,
    get_executed_plan,
    planned_writes,
    raw_row,
    settings,
    find_shuffles,
    term_rows,
    values,
)

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan(spark, small_tables):
    def get_query_plan(name: str) -> str:
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "5000",
                "spark.sql.debug.maxToStringFields": "500",
            },
        ):
            return get_executed_plan(QUERIES[name](spark, small_tables))

    return get_query_plan


def test_skew_join_applies_between_aggregation_and_window_on_join_key(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS board", "hash(id) AS id"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        joined = null_safe_join(df, df.groupBy("board").count(), ["board"])
        result = latest_per_key(joined, ["board", "id"], ["count"]).agg(F.sum("count"))
        result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    spark, tmp_path
):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "int(id % 1000 = 0) AS part", "md5(string(id)) AS text"
    )
    table = Table(spark, str(tmp_path), ["part"])
    with settings(spark, SKEW_JOIN_SETTINGS):
        table.overwrite(df)
    assert (
        len(table.read({("0",)}).inputFiles())
        > len(table.read({("1",)}).inputFiles())
        == 1
    )


@pytest.mark.parametrize(
    "name", ["feed_records", "rejected_records", "feed_schema_drift", "kept_records"]
)
def test_payloads_are_parsed_once(plan, name):
    assert len(re.findall(r"parseJson\(concat\(\[, if", plan(name))) == 1


@pytest.mark.parametrize(
    "name", ["area_scores", "area_assignment", "retag_changes", "term_usage"]
)
def test_regex_extraction_is_not_reevaluated_in_filters(plan, name):
    assert not re.search(r"Filter .*regexp_extract_all", plan(name))


def test_versions_are_deduplicated_before_shuffle_and_descriptions_are_pruned(plan):
    query_plan = plan("top_areas")
    assert re.search(r"WindowGroupLimit \[posting_id.*Partial", query_plan)
    assert "description" not in query_plan and query_plan.count("clean_postings") == 1


@pytest.mark.parametrize("name", ["posting_version_history", "load_latency"])
def test_two_pass_queries_reuse_a_single_scan(spark, small_tables, name):
    result = QUERIES[name](spark, small_tables)
    result.collect()
    assert (
        get_executed_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_pages_without_selected_records_are_not_shuffled(spark):
    responses = spark.range(-500, 500).selectExpr(
        "id AS page_id", "array(struct(string(id) AS title)) AS records"
    )
    record_keys = make_df(
        spark,
        "page_id bigint, record_pos int",
        [(page_id, 0) for page_id in range(-500, 500, 100)],
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        selected = feeds.select_records(responses, record_keys)
        assert sorted(int(row.title) for row in selected.collect()) == list(
            range(-500, 500, 100)
        )
    shuffles = find_shuffles(selected._jdf.queryExecution().executedPlan())
    metrics = [
        shuffle.metrics().apply("shuffleRecordsWritten")
        for shuffle in shuffles
        if "records" in shuffle.schemaString()
    ]
    assert [metric.value() for metric in metrics] == [10]


def test_clean_descriptions_are_not_shuffled_when_joining_large_clean_table(
    spark, lake, tmp_path, monkeypatch
):
    inputs = append_input_files(
        spark,
        tmp_path,
        feed_sources=[("a", True, "standard")],
        term_lists=term_rows(tech=["sql"]),
    )
    lake.raw.overwrite(make_df(spark, RAW_POSTINGS, [raw_row("new")]))
    lake.clean.overwrite(
        make_df(spark, CLEAN_POSTINGS, [clean_row(str(i)) for i in range(5000)])
    )
    with planned_writes(monkeypatch) as plans, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ):
        clean_day(lake, inputs, DAY, at(600))
    assert not any(
        "clean_description" in shuffle.schemaString()
        for plan in plans
        for shuffle in find_shuffles(plan)
    )
    assert_rows(
        lake.clean.read().filter("clean_description = 'sql'"), "posting_id", [("new",)]
    )


def test_phrase_scoring_avoids_partition_wide_word_sort(spark):
    rows = [
        clean_row(str(i), clean_description="dados e banco grande") for i in range(3)
    ]
    stop_words = make_df(spark, "word string", [("e",)])
    known_terms = make_df(spark, "term string", [("dados",)])
    suggested = phrases.suggest_terms(
        make_df(spark, CLEAN_POSTINGS, rows), stop_words, known_terms
    )
    assert not re.search(r"Sort \[.*\b(word|phrase_no)#", get_executed_plan(suggested))
    assert_rows(suggested, "*", [("geral", "banco grande", 3, 1)])


def test_per_row_phrase_extraction_matches_join_fallback(spark, monkeypatch):
    cases = {
        "E x\u00a0y\ne e z, x; y y": "y y, x y, x, z",
        " e. ": "",
        "x": "x",
        None: "",
    }
    postings = make_df(
        spark,
        "posting_id string, clean_description string",
        [(text, text) for text in cases],
    )
    stop_words = make_df(spark, "word string", [("e",), ("E",), (None,), ("",)])
    keywords = phrases.keywords(postings, stop_words)
    assert not re.search(
        r"\b(Generate|Sort|\w*Aggregate)\b", get_executed_plan(keywords)
    )
    assert_rows(keywords, "*", cases.items())
    monkeypatch.setattr(phrases, "_STOP_WORDS_IN_LOOKUP", 0)
    assert_rows(phrases.keywords(postings, stop_words), "*", cases.items())


def test_supports_large_term_and_stop_word_lists(spark):
    ids = spark.range(100_001)
    terms = ids.selectExpr(
        "id AS term_id", "'tech' AS list_kind", "'tech' AS list_name", "'SQL' AS term"
    )
    assert Dictionary.from_table(terms).terms("tech") == {"sql"}
    postings = make_df(
        spark,
        CLEAN_POSTINGS,
        [clean_row("1", clean_description="dados w100000 bancos grandes")],
    )
    keywords = phrases.keywords(postings, ids.selectExpr("'w' || id AS word"))
    assert values(keywords, "keywords") == ["bancos grandes, dados"]


def test_supports_long_terms_and_deeply_nested_prefixes(spark):
    terms = ["x" * 1200, "x" * 1199 + "y", *("a" * length for length in range(2, 200))]
    postings = make_df(
        spark,
        "title string, description string",
        [("a" * 150, f"{terms[1]} {terms[0]}x")],
    )
    tagged = tagging.with_skills_and_seniority(
        postings, make_dictionary(spark, tech=terms)
    )
    assert values(tagged, "skills_tech") == [("a" * 150, terms[1])]


def test_skill_vectorizer_does_not_truncate_vocabulary(spark):
    baskets = spark.range(263).selectExpr(
        "transform(sequence(1, 1000), n -> string(id * 1000 + n)) AS skills"
    )
    features = fit_skill_vectorizer(baskets).transform(baskets).first().features
    assert (features.size, features.numNonzeros()) == (263_000, 1000)


def test_saved_filters_distribute_postings_across_partitions_without_broadcast(spark):
    postings = spark.range(4000).selectExpr(
        "string(id) AS posting_id", "'dados' AS main_area"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        matched = match_saved_filters(
            postings, make_df(spark, SAVED_FILTERS, [{"filter_id": 1}])
        )
        partition_sizes = values(matched.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2400
