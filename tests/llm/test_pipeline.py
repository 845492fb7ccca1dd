from collections import Counter

import pytest

import corpus_pipeline
from hirelake.llm.frames import reliable_checkpoint
from hirelake.llm.queries import read_table
from hirelake.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import make_df, values

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, folder, **rows) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        with_conflicting_columns(
            make_df(spark, schema, rows.get(name, []))
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, prose(i, 80), "abc"[i % 3]) for i in range(60)]
    # Synthetic, deliberately corrupted texts.
    corrupted_rows = [
        (i, prose(i, 80).replace(" ", "#!# "), "a") for i in range(100, 130)
    ]
    injected_rows = [
        (200, clean_rows[1][1].upper(), "a"),
        (201, clean_rows[2][1], "b"),
        (300, f"{prose(300, 70)} {prose(301, 20)}", "c"),
    ]
    folder = write_tables(
        spark,
        tmp_path,
        documents=[
            *clean_rows,
            *corrupted_rows,
            *injected_rows,
            *((*row, None) for row in EDGE_CASE_ROWS),
        ],
        labels=[
            (i, int(i not in range(100, 130)))
            for i in [*range(0, 130, 2), 200, *range(901, 907)]
        ],
        benchmark=[(1, prose(301, 20))],
    )
    docs = read_table(spark, folder, "documents")
    id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        docs = reliable_checkpoint(stage(spark, docs, folder))
        id_counts.append(
            Counter(values(docs.filter("doc_id BETWEEN 0 AND 899"), "doc_id"))
        )
    assert id_counts[:3] == [
        Counter([*range(60), *extra_ids]) for extra_ids in ([200, 201, 300], [300], [])
    ]
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3].keys() <= id_counts[2].keys()
        and max(id_counts[3].values()) == 2
    )
    rows = records(docs)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()


def test_full_run_produces_balanced_shards_and_cleans_up_intermediates(
    spark, small_tables, tmp_path, monkeypatch
):
    # Isolate the scratch folder: other applications may write to the configured one concurrently.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    rows = records(corpus_pipeline.run(spark, small_tables))
    sizes = Counter()
    assert len(list(tmp_path.glob("*/*"))) == 1
    for row in rows:
        sizes[row["shard"]] += row["size"]
    max_doc_size = max(row["size"] for row in rows)
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, abs=max_doc_size
    )
