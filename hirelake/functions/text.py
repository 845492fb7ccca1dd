"""Text cleaning and tokenization."""

from collections.abc import Collection, Iterable
from string import ascii_lowercase, digits

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
    when,
)

from hirelake.functions.patterns import (
    WHITE_SPACE,
    WORD_CHAR,
    alternation_pattern,
    passage_pattern,
)

# Characters allowed in the search text. Java matches an explicit list faster than character ranges.
SEARCH_ALPHABET = ascii_lowercase + digits + "áéíóúç"

HTML_TAG = "</?[A-Za-z][^<>]*+>"
HTML_ENTITY = f"&[#{WORD_CHAR}]++;"

# Text containing only code points below the combining marks (U+0300) is already in NFC.
_MAY_BE_DECOMPOSED = r"[^\x00-\x{2FF}]"


def _replace_runs_with_space(text: Column | str, char_class: str) -> Column:
    """Replace each run of ``char_class`` with one space, skipping single spaces that precede a word."""
    return regexp_replace(
        text, f"{char_class}(?<! (?=[{ascii_lowercase}])){char_class}*+", " "
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def collapse_white_space(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    return _replace_runs_with_space(text, WHITE_SPACE)


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def search_text(title: Column | str, description: Column | str) -> Column:
    """Concatenate title and description, lowercased and restricted to the search alphabet; empty if either is null."""
    combined = or_empty(concat(title, lit(" "), description))
    return _replace_runs_with_space(lower(combined), f"[^{SEARCH_ALPHABET}]")


def clean_description(description: Column | str) -> Column:
    """Remove HTML entities and extra whitespace, preserving case and HTML tags."""
    return trim(
        collapse_white_space(regexp_replace(or_empty(description), HTML_ENTITY, " "))
    )


def plain_description(description: Column | str) -> Column:
    """Remove HTML tags, HTML entities and extra whitespace."""
    return clean_description(regexp_replace(description, HTML_TAG, " "))


def count_tags(description: Column | str) -> Column:
    return regexp_count(or_empty(description), lit(HTML_TAG))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHAR}++"), 0)


def extract_passages(text: Column | str, terms: Collection[str]) -> Column:
    """Extract the passages containing the terms. Any subset of the terms gives the same matches as on the full text."""
    term_chars = set("".join(terms))
    separator = next(char for char in "\n\r\v\f\0" if char not in term_chars)
    return array_join(
        regexp_extract_all(
            concat(lit(separator), text), lit(passage_pattern(terms)), 0
        ),
        separator,
    )


def distinct_matches(text: Column | str, pattern: str) -> Column:
    """Return the distinct matches of a pattern, sorted by code point."""
    return sort_array(array_distinct(regexp_extract_all(text, lit(pattern), 0)))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring, ignoring case. Null is treated as empty."""
    return lower(or_empty(text)).rlike(
        alternation_pattern(keyword.lower() for keyword in keywords)
    )


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in for this, so a pandas UDF is used. It only receives values that may need normalizing.
    """

    @pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return coalesce(normalize_udf(when(text.rlike(_MAY_BE_DECOMPOSED), text)), text)
