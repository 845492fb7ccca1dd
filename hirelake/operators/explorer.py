"""Explore individual postings: regex search, display formatting, previews and keyword filters."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.functions.labels import seniority_label
from hirelake.functions.text import contains_any

DEFAULT_COLUMNS = (
    "posting_id",
    "title",
    "company",
    "seniority",
    "work_mode",
    "main_area",
    "published_at",
    "skills_tech",
)
PREVIEW_ROWS = 500


class Preview(NamedTuple):
    rows: DataFrame
    total: int


def search(
    postings: DataFrame, pattern: str | None, columns: Sequence[str] = DEFAULT_COLUMNS
) -> DataFrame:
    """Return postings where any selected string column matches a case-insensitive regex.

    Return the input unchanged if there is no pattern or no string column to search.
    """
    search_cols = [
        name
        for name, data_type in postings.dtypes
        if name in columns and data_type == "string"
    ]
    if not pattern or not search_cols:
        return postings
    # The flags enable Unicode case folding, Unicode character classes and Unix line endings (LF only).
    return postings.filter(
        reduce(or_, (col(name).rlike(f"(?iUd){pattern}") for name in search_cols))
    )


def select_display_columns(
    postings: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS
) -> DataFrame:
    """Select the requested columns that exist (all if ``columns`` is empty), mapping seniority to its label."""
    available_cols = postings.columns
    if "seniority" in available_cols:
        postings = postings.withColumn("seniority", seniority_label("seniority"))
    return postings.select(
        *(name for name in columns or available_cols if name in available_cols)
    )


def build_preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> Preview:
    """Return the first ``limit`` rows and the total row count."""
    return Preview(df.limit(limit), df.count())


def filter_by_keywords(
    postings: DataFrame, include: Iterable[str], exclude: Iterable[str]
) -> DataFrame:
    """Keep postings with an ``include`` keyword in the description and no ``exclude`` keyword in the title."""
    return postings.filter(
        ~contains_any("title", exclude) & contains_any("clean_description", include)
    )
