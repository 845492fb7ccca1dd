"""Build the analytic tables from the clean layer."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hirelake.jobs import run_concurrently
from hirelake.operators import analytics, dashboard
from hirelake.operators.filters import match_saved_filters, count_saved_filter_matches
from hirelake.operators.relational import union_all
from hirelake.plans.lake import Lake
from hirelake.schemas import DIMENSION
from hirelake.sources.table import create_empty_df

# Maps each analytic table to the SQL expression for the count that each of its rows represents.
ANALYTIC_TABLES = {
    "posting_dimension": "1",
    "skills_monitor": "total_postings",
    "market_trends": "new_postings",
}

_REPORT_SCHEMA = {
    "table_name": "string",
    "pub_year": "int",
    "pub_month": "tinyint",
    "reference_date": "date",
    "stored_rows": "bigint",
    "counted": "bigint",
}


def build_analytic_tables(
    lake: Lake, run_date: date, tables: Collection[str] = tuple(ANALYTIC_TABLES)
) -> None:
    """Overwrite the selected tables. Raise ``MissingTableError`` before any write if the clean table is missing."""
    if unknown := set(tables) - set(ANALYTIC_TABLES):
        raise ValueError(
            f"there is no analytic table named {', '.join(sorted(unknown))}"
        )
    clean_df = lake.clean.read()
    builders = {
        "posting_dimension": analytics.posting_dimension,
        "skills_monitor": lambda df: analytics.skills_monitor(df, run_date),
        "market_trends": analytics.market_trends,
    }
    outputs = {
        name: build(clean_df) for name, build in builders.items() if name in tables
    }
    # Write the dimension directly: selecting the current versions already distributed its text evenly.
    writes = (
        partial(
            lake.tables[name].overwrite,
            outputs[name],
            direct=name == "posting_dimension",
        )
        for name in outputs
    )
    run_concurrently(lake.spark, *writes)


def summarize_analytic_partitions(lake: Lake) -> DataFrame:
    """Return the row count and summed count measure for each stored partition of the analytic tables."""
    partition_stats = [
        table.read()
        .groupBy(lit(name).alias("table_name"), *table.partition_by)
        .agg(expr("count(*) AS stored_rows"), expr(f"sum({count_expr}) AS counted"))
        for name, count_expr in ANALYTIC_TABLES.items()
        if (table := lake.tables[name]).is_stored()
    ]
    return union_all([create_empty_df(lake.spark, _REPORT_SCHEMA), *partition_stats])


def dashboard_panels(lake: Lake, saved_filters: DataFrame) -> DataFrame:
    """Return each filter's dashboard breakdowns from the stored dimension, or no rows if that table is missing."""
    dimension = lake.posting_dimension.read_or_empty(DIMENSION)
    matches = match_saved_filters(dimension, saved_filters)
    match_counts = count_saved_filter_matches(dimension, saved_filters)
    return dashboard.panels(dimension, matches, match_counts)
