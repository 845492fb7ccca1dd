"""Strict JSON parsing with Spark's VARIANT type, which preserves each value's JSON type."""

import json
import re
import sys
from uuid import uuid4

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    endswith,
    explode,
    isnull,
    lit,
    map_keys,
    octet_length,
    pandas_udf,
    rtrim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantVal
from pyspark.sql.variant_utils import VariantBuilder

# Randomized per process so that input data cannot spoof it.
_END_MARKER = f"end of document {uuid4().hex}"
# Spark's parser rejects numbers over 1,000 digits, nesting over 1,000 levels and strings over 20 million characters.
_MIN_FALLBACK_LENGTH = 1000
_MAX_VARIANT_BYTES = 128 << 20
_MAX_NESTING_DEPTH = 64
_TOKENS = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)
_LONG_NUMBER = re.compile(r"(?<![\d.eE+])[1-9]\d{38,}+(?![.eE])")

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT for use with ``get_field``.

    Spark ignores trailing content after the first JSON value. To detect it, an end marker is
    appended, and the document is considered well-formed only if the marker is at the expected index.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder with 4-byte offsets. The format allows them, but PySpark's builder is limited to 3 bytes."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, (value.bit_length() + 7) // 8)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _truncate_nesting(text: str) -> str:
    """Empty containers nested beyond the depth limit. Validates iteratively and raises on malformed JSON."""
    stack, depth = [[]], 0
    for token in _TOKENS.findall(text):
        depth += token in "[{"
        if token in "[{" and depth > _MAX_NESTING_DEPTH:
            stack.append([])
        stack[-1].append(
            token if token[0] == '"' else _LONG_NUMBER.sub(r"\g<0>e0", token)
        )
        if token in "]}" and depth > _MAX_NESTING_DEPTH:
            container = "".join(stack.pop())
            json.loads(container, parse_constant=_reject_json_constant)
            stack[-1].append(container[0] + token)
        depth -= token in "]}"
    json.loads(truncated := "".join(stack[0]), parse_constant=_reject_json_constant)
    return truncated


def _parse_json_fallback(text: str | None) -> VariantVal | None:
    if text is None:
        return None
    try:
        return VariantVal(
            *_LargeVariantBuilder(_MAX_VARIANT_BYTES).build(
                f'[{_truncate_nesting(text)},"{_END_MARKER}"]'
            )
        )
    except ValueError:
        return None


def with_parsed_document(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``document`` column using ``parse_document``, with a fallback for objects over Spark's parser limits.

    The Python fallback only receives rejected texts that look complete and are long enough to have hit a limit.
    """

    @pandas_udf("variant")
    def parse_fallback_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(_parse_json_fallback, texts)), dtype=object)

    looks_complete = endswith(rtrim(text, lit(" \t\r\n")), lit("}"))
    fallback_text = when(
        isnull("document")
        & (octet_length(text) > _MIN_FALLBACK_LENGTH)
        & looks_complete,
        text,
    )
    # The explode prevents Catalyst from inlining the parse expression at every reference.
    parsed_df = df.withColumn("document", explode(array(parse_document(text))))
    return parsed_df.withColumn(
        "document", coalesce("document", parse_fallback_udf(fallback_text))
    )


def get_field(document: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at a path such as ``.data``; null if it is missing, the cast fails or the JSON is malformed."""
    well_formed = try_variant_get(document, "$[1]", "string") == _END_MARKER
    return when(well_formed, try_variant_get(document, f"$[0]{path}", data_type))


def get_field_names(document: Column | str) -> Column:
    """Return the top-level keys, or null if the document is not a well-formed JSON object."""
    return map_keys(get_field(document, "", "map<string,variant>"))
