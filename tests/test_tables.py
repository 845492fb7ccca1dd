from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from hirelake.sources import merges
from hirelake.sources.extracts import merge_extracts
from hirelake.sources.files import Location
from hirelake.sources.health import build_health_report
from hirelake.sources.scratch import (
    freeing_intermediates,
    materialize,
    scratch_folder,
    shared_folder,
)
from hirelake.sources.table import MissingTableError, Table
from tests.support import (
    assert_rows,
    at,
    make_df,
    get_executed_plan,
    planned_writes,
    settings,
    find_shuffles,
    collect_tuples,
    values,
)

ROW_SCHEMA = "id string, version int, part int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), ["part"])


def test_missing_table_raises_or_reads_as_empty(table):
    with pytest.raises(MissingTableError):
        table.read()
    empty_df = table.read_or_empty({"id": "string"})
    assert empty_df.dtypes == [("id", "string")] and empty_df.isEmpty()


def test_overwrite_replaces_schema_and_partitions(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1, 1), ("b", 1, None)]))
    table.overwrite(make_df(spark, "part int, id bigint", [(3, 7)]))
    assert table.read().dtypes == [("part", "int"), ("id", "bigint")]
    assert_rows(table.read(), "*", [(3, 7)])


def test_append_evolves_schema_without_rewriting_files(spark, table):
    table.append(make_df(spark, ROW_SCHEMA, [("a", 1, 1)]))
    old_files = set(table.read().inputFiles())
    table.append(
        make_df(spark, "id string, part int, badges array<string>", [("b", 1, [])])
    )
    assert_rows(table.read(), "*", [("a", 1, 1, None), ("b", None, 1, [])])
    assert old_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="another type"):
        table.append(make_df(spark, "id bigint, part int", [(1, 1)]))


def test_writer_deletes_only_its_own_superseded_directories(spark, table):
    Table(spark, table.path, ["part"]).overwrite(
        make_df(spark, ROW_SCHEMA, [("a", 0, 1)])
    )
    for version in range(1, 6):
        snapshot_df = table.read()
        table.overwrite(make_df(spark, ROW_SCHEMA, [("a", version, 1)]))
    assert values(snapshot_df, "version") == [4]
    retained_writes = sorted(
        file.parts[-3].split("-")[0] for file in Path(table.path).rglob("*.parquet")
    )
    assert retained_writes == ["write=v1", "write=v5", "write=v6"]


def test_upsert_avoids_shuffling_stored_text_and_preserves_unmatched_rows(
    spark, table, monkeypatch
):
    schema = f"{ROW_SCHEMA}, description string"
    unmatched_rows = [("twice", 1, 1, "old"), ("twice", 2, 1, "older")]
    table.overwrite(make_df(spark, schema, [("a", 1, 1, "before"), *unmatched_rows]))
    with planned_writes(monkeypatch) as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        merges.upsert(
            table, make_df(spark, schema, [("a", 2, 1, "after")]), ["id"], ["version"]
        )
        assert "write=v1" in plans[-1].toString()
        text_shuffles = [
            node.toString()
            for plan in plans
            for node in find_shuffles(plan)
            if "description" in node.schemaString()
        ]
    assert not any("write=v1" in shuffle for shuffle in text_shuffles)
    merges.upsert(
        table, make_df(spark, schema, [("a", 1, 1, "late")]), ["id"], ["version"]
    )
    assert_rows(table.read(), "*", [("a", 2, 1, "after"), *unmatched_rows])
    assert table.version().number == 2


def test_empty_appends_increment_version_and_preserve_schema(spark, table):
    for expected_version in range(1, 7):
        table.append(make_df(spark, ROW_SCHEMA, []))
        assert table.version().number == expected_version
    assert table.read().columns == ["id", "version", "part"] and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1, 1)]))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('lost'), id) AS id", "1 AS part"
            )
        )
    assert_rows(table.read(), "*", [("a", 1, 1)])


def test_version_is_published_only_once(spark, tmp_path):
    version_file = Location(spark, str(tmp_path / "1.json"))
    version_file.publish_text("première")
    with pytest.raises(FileExistsError):
        version_file.publish_text("second")
    assert version_file.read_text() == "première"


def test_first_write_persists_initial_rows(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        ["part"],
        initial=make_df(spark, ROW_SCHEMA, [("a", 1, 1)]),
    )
    table.append(make_df(spark, ROW_SCHEMA, [("b", 1, 2)]))
    table.append(make_df(spark, ROW_SCHEMA, [("c", 1, 2)]))
    assert sorted(values(Table(spark, str(tmp_path)).read(), "id")) == ["a", "b", "c"]


def test_filters_prune_partitions(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1, 1), ("b", 1, 2)]))
    assert "PartitionFilters: [isnotnull(part" in get_executed_plan(
        table.read().filter("part = 2")
    )


def test_upsert_moves_rows_ignores_stale_updates_and_skips_unaffected_partitions(
    spark, table
):
    table.overwrite(
        make_df(
            spark,
            ROW_SCHEMA,
            [("moves", 1, 1), ("newer", 5, 2), (None, 1, None), ("spared", 1, 9)],
        )
    )
    unaffected_files = table.read({("9",)}).inputFiles()
    updates_df = make_df(
        spark,
        ROW_SCHEMA,
        [("moves", 1, 3), ("newer", 4, 3), (None, 2, 3), ("new", 1, 3)],
    )
    expected = [
        ("moves", 1, 3),
        ("newer", 5, 2),
        (None, 2, 3),
        ("new", 1, 3),
        ("spared", 1, 9),
    ]
    for _ in range(2):
        merges.upsert(table, updates_df, ["id"], ["version"])
        assert_rows(table.read(), "*", expected)
    assert table.read({("9",)}).inputFiles() == unaffected_files


def test_partition_values_support_special_characters(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["board"])
    table.overwrite(
        make_df(spark, "id int, board string", [(1, "a/b=c 50%"), (2, "d")])
    )
    merges.upsert(table, make_df(spark, "id int, board string", [(1, "d")]), ["id"])
    assert_rows(table.read(), "*", [(1, "d"), (2, "d")])


def test_increment_counts_is_idempotent_per_batch(spark, table):
    schema = "id string, part int, total bigint"
    merges.increment_counts(
        table,
        make_df(spark, schema, [("a", 1, 2), ("b", 2, 1)]),
        "total",
        {"stream": 0},
    )
    for _ in range(2):
        merges.increment_counts(
            table,
            make_df(spark, schema, [("a", 1, 3), ("b", 2, -1)]),
            "total",
            {"stream": 1},
        )
    assert_rows(table.read(), "*", [("a", 1, 5)])


def test_refresh_handles_rows_moved_between_partitions(spark, table, tmp_path):
    derived_table = Table(spark, str(tmp_path / "derived"), ["part"])
    for rows in ([("a", 1, 1), ("b", 1, 2)], [("a", 2, 3)]):
        merges.upsert(table, make_df(spark, ROW_SCHEMA, rows), ["id"], ["version"])
        merges.refresh_changed_partitions(
            derived_table, table, lambda changed_df: changed_df.drop("version")
        )
    assert_rows(derived_table.read(), "*", [("a", 3), ("b", 2)])


def test_health_report_counts_rows_partitions_and_files(spark, table, tmp_path):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1, 1), ("a", 1, 1), ("b", 1, 2)]))
    Path(table.path, "versions", "_draft-left-by-a-stop").write_bytes(bytes(1 << 20))
    report_df = build_health_report(
        {"stored": table, "missing": Table(spark, str(tmp_path / "nowhere"))}
    )
    missing_stats, stored_stats = sorted(collect_tuples(report_df))
    assert missing_stats == ("missing", False, 0, 0, 0, 0.0, None)
    files = [file for file in Path(table.path).rglob("*") if file.is_file()]
    assert stored_stats[:5] == ("stored", True, 3, 2, len(files))
    assert (
        stored_stats[5]
        == pytest.approx(sum(file.stat().st_size for file in files) / 2**20)
        and stored_stats[6]
    )


def test_merge_extracts_widens_column_types(spark, tmp_path):
    schema_template = "posting_id string, seniority {}, ingested_at timestamp_ntz, processed_at timestamp_ntz"
    paths = {name: str(tmp_path / name) for name in ("old", "new")}
    old_rows = [
        ("a", 1, at(0), at(9)),
        (None, 2, at(0), at(0)),
        (None, 2, at(0), at(0)),
    ]
    make_df(spark, schema_template.format("tinyint"), old_rows).write.parquet(
        paths["old"]
    )
    make_df(
        spark, schema_template.format("bigint"), [("a", 300, at(1), at(1))]
    ).write.parquet(paths["new"])
    expected = [("a", 300, 1, 1), (None, 2, 2, 0)]
    assert_rows(
        merge_extracts(spark, paths), "posting_id seniority old_rows new_rows", expected
    )


def test_scratch_folder_is_removed_without_deleting_shared_parent(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.path.startswith(shared_folder(spark))
        assert scratch.keep(spark.range(3)).count() == 3
    assert not scratch.exists() and Location(spark, shared_folder(spark)).exists()


def test_scope_cleans_up_only_its_own_intermediates_even_on_failure(spark):
    unscoped_df = materialize(spark.range(1))
    with freeing_intermediates(spark):
        outer_df = materialize(spark.range(2))
        with pytest.raises(SparkRuntimeException), freeing_intermediates(spark):
            inner_df = materialize(spark.range(3))
            materialize(inner_df.filter("raise_error('stopped') IS NULL"))
        assert outer_df.count() == 2
    assert not any(
        Location(spark, file).exists()
        for file in outer_df.inputFiles() + inner_df.inputFiles()
    )
    assert unscoped_df.count() == materialize(unscoped_df).count() == 1
