"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "label",
    "seed",
    "spans",
    "key",
    "kind",
    "host",
    "rows",
    "count",
    "dotted.name",
)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a text that has no id at all"),
    (904, "Ünï cödé text 😀 漢字 \x00 WITH\x0bodd\r\nspaces "),
    (905, "a row that is there twice"),
    (905, "a row that is there twice"),
    (906, "one id with a first text"),
    (906, "one id with another text"),
    (-(1 << 62), prose(907, 60_000)),
]


def make_texts_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    return make_df(spark, TEXTS_SCHEMA, rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
