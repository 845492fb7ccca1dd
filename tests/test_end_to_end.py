from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from hirelake import cli
from hirelake.operators.cleaning import standard_processor
from hirelake.plans.end_to_end import summarize_board_outcomes, run_end_to_end
from hirelake.schemas import CLEAN_POSTINGS
from hirelake.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    at,
    clean_row,
    make_df,
    append_input_files,
    load_row,
    page_row,
    planned_writes,
    record,
    settings,
    find_shuffles,
    stopping_before_write,
    term_rows,
    collect_tuples,
)

RUN_TIME = at(600)


@pytest.fixture
def inputs(spark, tmp_path):
    duplicate_records = [
        record(2, name="Dev"),
        record(2, name="Dev, edited within one page"),
    ]
    return append_input_files(
        spark,
        tmp_path,
        feed_sources=[("a", True, "standard")],
        feed_loads=[load_row(1)],
        saved_filters=[{"filter_id": 1}],
        feed_pages=[
            page_row(
                1,
                1,
                [
                    record(1, name="Analista Jr", workplaceType="remote"),
                    *duplicate_records,
                ],
            )
        ],
        term_lists=term_rows(tech=["sql"], level={"junior": ["jr"]}),
    )


def get_stage_statuses(report) -> list[str]:
    return [stage.status for stage in report.stages]


def test_pipeline_recovers_from_crash_and_reruns_idempotently(
    lake, inputs, monkeypatch
):
    with stopping_before_write(monkeypatch, lake.clean):
        failed_report = run_end_to_end(lake, inputs, RUN_TIME, target=lake.serving)
    assert (failed_report.exit_code, get_stage_statuses(failed_report)) == (
        1,
        ["succeeded", "failed", "aborted", "aborted"],
    )

    snapshots = []
    for _ in range(2):
        report = run_end_to_end(lake, inputs, RUN_TIME, target=lake.serving)
        assert report.exit_code == 0 and all(
            stage.seconds > 0 for stage in report.stages
        )
        snapshots.append(
            [
                Counter(collect_tuples(table.read()))
                for table in lake.tables.values()
                if table.is_stored()
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert_rows(
        lake.clean_report.read(),
        "source_name status processed_postings",
        [("a", "sucesso", 2)],
    )
    expected = [("1", "2", "remoto", "sql"), ("2", "0", None, "sql")]
    assert_rows(
        lake.serving.read(), "posting_id seniority work_mode skills_tech", expected
    )


def test_pipeline_avoids_shuffling_tokens_and_rebalancing_descriptions(
    spark, lake, inputs, monkeypatch
):
    with planned_writes(monkeypatch) as plans, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        run_end_to_end(lake, inputs, RUN_TIME, target=lake.serving).raise_on_failure()
    for shuffle in (shuffle for plan in plans for shuffle in find_shuffles(plan)):
        columns = set(shuffle.schema().fieldNames())
        origin = shuffle.shuffleOrigin().toString()
        assert "position" not in columns
        assert not (
            columns & {"description", "clean_description"}
            and origin == "REBALANCE_PARTITIONS_BY_COL"
        )
    assert_rows(
        lake.stem_index.read().filter("posting_id = '1'"),
        "word",
        [("analista",), ("jr",), ("sql",)],
    )


def test_unconfigured_sync_fails_run_but_preserves_tables(lake, inputs, monkeypatch):
    monkeypatch.delenv(cli.DATABASE_URL_VARIABLE, raising=False)
    run_args = [
        "run",
        "--lake",
        lake.root,
        "--inputs",
        inputs.folder,
        "--run-time",
        str(RUN_TIME),
        "--target",
        "database",
    ]
    assert cli.main(run_args) == 1
    assert lake.posting_dimension.read().count() == 2
    assert cli.main([*run_args, "--mode", "full", "--skip-sync"]) == 0


def test_pipeline_accepts_custom_processors(spark, lake, inputs, tmp_path):
    def custom_processor(raw_df, dictionary):
        return standard_processor(raw_df, dictionary).withColumn(
            "clean_description", lit("é")
        )

    extra_inputs = {
        "feed_loads": [load_row(2, "b")],
        "feed_pages": [page_row(2, 2, [record(9), record(9)])],
    }
    append_input_files(
        spark,
        tmp_path,
        feed_sources=[("b", True, "terse"), ("c", True, "unknown")],
        **extra_inputs
    )
    assert (
        run_end_to_end(
            lake,
            inputs,
            RUN_TIME,
            skip_sync=True,
            processors={"terse": custom_processor},
        ).exit_code
        == 0
    )
    expected = [("a", 3, "sucesso", None, 2, 6), ("b", 2, "sucesso", None, 1, 1)]
    assert_rows(
        summarize_board_outcomes(lake, RUN_TIME),
        "*",
        [*expected, ("c", 0, "error", "import_error", 0, 0)],
    )


def test_cli_runs_each_stage_separately(lake, inputs, tmp_path, capsys):
    lake_args = ["--lake", lake.root]
    run_time_args = ["--run-time", str(RUN_TIME)]
    lake_and_input_args = [*lake_args, "--inputs", inputs.folder]

    def run_cli(*args: str) -> str:
        assert cli.main(args) == 0
        return capsys.readouterr().out

    assert cli.main(["analytic", *lake_args]) == 1
    assert "column_profile" not in run_cli("panels", *lake_and_input_args)
    assert "full" in run_cli("ingest", *lake_and_input_args)
    assert "sucesso" in run_cli("clean", *lake_and_input_args, *run_time_args)
    assert "market_trends" in run_cli("analytic", *lake_args, *run_time_args)
    run_cli("sync", *lake_and_input_args)
    assert "[analista]" in run_cli("search", "analistas", *lake_and_input_args)
    assert "50.0" in run_cli("figures", *lake_args, *run_time_args)
    explore_output = run_cli(
        "explore",
        *lake_args,
        "--seniorities",
        "Júnior",
        "--csv",
        str(tmp_path / "export")
    )
    assert explore_output.startswith("1 postings") and "Analista Jr" in explore_output
    assert "posting_dimension" in run_cli("health", *lake_args)
    assert "top_tech_skills" in run_cli("panels", *lake_and_input_args)
    run_cli("clear-checkpoint", "a", *lake_args)
    assert "full" not in run_cli("checkpoints", *lake_args)
    assert "sql" in run_cli("query", "term_dictionary", "--inputs", inputs.folder)


def test_cli_stream_runs_once(lake, inputs):
    assert (
        cli.main(
            [
                "stream",
                "ingest",
                "--lake",
                lake.root,
                "--inputs",
                inputs.folder,
                "--once",
            ]
        )
        == 0
    )
    assert lake.raw.read().count() == 3


def test_cli_imports_existing_rows_and_term_lists(spark, lake, tmp_path):
    make_df(spark, CLEAN_POSTINGS, [clean_row("1")]).write.parquet(
        str(tmp_path / "existing")
    )
    assert (
        cli.main(["import", "clean", str(tmp_path / "existing"), "--lake", lake.root])
        == 0
    )
    assert lake.clean.read().count() == 1

    terms_path = Path(__file__).parents[1] / "examples" / "terms.yaml"
    assert cli.main(["import-terms", str(terms_path), "--inputs", str(tmp_path)]) == 0
    entries = sorted(collect_tuples(Inputs(spark, str(tmp_path)).read("term_lists")))
    assert (entries[0][1:], entries[-1][1:]) == (
        ("tech", "tech", "python"),
        ("area", "design", "figma"),
    )
