"""Read manually maintained term lists from a YAML or JSON file."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import TERM_LISTS, to_ddl
from hirelake.sources.files import Location

try:
    from yaml import safe_load as _parse
except ImportError:
    _parse = json.loads

LIST_KINDS = ("tech", "soft", "level", "area")


def read_term_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse a term file into ``term_lists`` rows, preserving order. Without PyYAML the file must be JSON.

    The file maps each list kind to its terms, or to named lists of terms.
    """
    entries = []
    for kind, term_lists in _parse(Location(spark, path).read_text()).items():
        if kind not in LIST_KINDS:
            raise ValueError(f"{path}: {kind!r} is not one of {', '.join(LIST_KINDS)}")
        for name, terms in (
            term_lists if isinstance(term_lists, Mapping) else {kind: term_lists}
        ).items():
            entries += [
                (kind, name, str(term)) for term in terms or () if term is not None
            ]
    return spark.createDataFrame(
        [(position, *entry) for position, entry in enumerate(entries, 1)],
        to_ddl(TERM_LISTS),
    )
