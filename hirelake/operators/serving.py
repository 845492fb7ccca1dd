"""Flatten postings to the serving table schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, isnull, struct, when

from hirelake.functions.lists import flatten_list
from hirelake.operators.relational import conform_to_schema
from hirelake.schemas import SERVED_POSTINGS

SERVING_KEY = "posting_id"
REQUIRED_COLUMNS = (SERVING_KEY, "title", "clean_description")


def join_array_columns(df: DataFrame) -> DataFrame:
    """Convert every string array column to a delimited string."""
    array_cols = [name for name, data_type in df.dtypes if data_type == "array<string>"]
    return df.withColumns({name: flatten_list(name) for name in array_cols})


def select_serving_columns(postings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the serving columns, filling missing ones with null, followed by the ``carry`` columns."""
    dtypes = dict(postings.dtypes)
    return conform_to_schema(
        join_array_columns(postings),
        {**SERVED_POSTINGS, **{name: dtypes[name] for name in carry}},
    )


def meets_constraints() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def get_pending_changes(dimension: DataFrame, served_postings: DataFrame) -> DataFrame:
    """Preview a sync: return each affected posting's ``action`` and, for updates, the columns that would change."""
    existing = conform_to_schema(served_postings, SERVED_POSTINGS).select(
        SERVING_KEY, struct("*").alias("stored")
    )
    changed_cols = (
        expr(f"IF({name} <=> stored.{name}, NULL, '{name}')")
        for name in SERVED_POSTINGS
    )
    action = (
        when(~meets_constraints(), "set_aside")
        .when(isnull("stored"), "insert")
        .otherwise("update")
    )
    return (
        select_serving_columns(dimension)
        .join(existing, SERVING_KEY, "left")
        .withColumn("action", action)
        .withColumn(
            "changed_columns",
            when(expr("action = 'update'"), array_compact(array(*changed_cols))),
        )
        .filter("action <> 'update' OR size(changed_columns) > 0")
        .select(SERVING_KEY, "action", "changed_columns")
    )
