from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from hirelake.llm import queries
from hirelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    collect_tuples,
)

SKEWED_ID_ROWS = [(7 if i % 3 else i, prose(i, i % 50)) for i in range(600)]


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(SKEWED_ID_ROWS + EDGE_CASE_ROWS[:-1], 7), (EDGE_CASE_ROWS, 30), ([(1, None)], 1)],
)
def test_shard_assignment_matches_global_running_sum(spark, rows, shards):
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    docs = docs.withColumns({"shard": lit("old"), "tags": expr("map(1, 2)")})
    sharded_rows = sorted(
        records(assign_shards(docs, shards)), key=lambda row: row["byte_offset"]
    )
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    sort_keys = [(row["doc_id"] is not None, row["doc_id"]) for row in sharded_rows]
    assert sort_keys == sorted(sort_keys)
    offset = 0
    total = sum(row["size"] for row in sharded_rows)
    slots = Counter()
    for row in sharded_rows:
        size = len((row["text"] or "").encode()) + 1
        shard = (2 * offset + size) * shards // (2 * total)
        assert (row["size"], row["byte_offset"], row["shard"], row["slot"]) == (
            size,
            offset,
            shard,
            slots[shard],
        )
        offset, slots[shard] = offset + size, slots[shard] + 1
    assert_conflicting_columns_preserved(sharded_rows)


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    expected = collect_tuples(
        assign_shards(make_texts_df(spark, SKEWED_ID_ROWS, 1), 4),
        "doc_id",
        "text",
        "shard",
        "slot",
    )
    write_shards(
        assign_shards(make_texts_df(spark, SKEWED_ID_ROWS[::-1], 5), 4),
        str(tmp_path / "shards"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id text shard slot", expected
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_texts_df(spark, []), 3).isEmpty()


def test_query_matches_reference_sql_without_python_udfs_or_global_sort(
    spark, medium_tables
):
    shards = queries.byte_balanced_shards(spark, medium_tables)
    assert not any(
        node in get_executed_plan(shards)
        for node in ("Python", "SinglePartition", "rangepartitioning")
    )
    assert_matches_sql(
        shards.select("doc_id", "size", "shard", "slot"),
        queries.SHARD_ASSIGNMENTS_SQL,
        medium_tables,
    )
