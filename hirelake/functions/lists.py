"""Column expressions for a posting's skill arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    expr,
    lit,
    size,
    sort_array,
)

LIST_SEPARATOR = ", "


def _array_or_empty(entries: Column | str) -> Column:
    return coalesce(entries, array())


def skill_set(skills: Column | str) -> Column:
    """Return the distinct non-null, non-empty elements sorted by code point. Never returns null."""
    return sort_array(array_except(_array_or_empty(skills), expr("array('', NULL)")))


def flatten_list(entries: Column | str) -> Column:
    """Join an array into a delimited string for targets without array support. Null elements are skipped."""
    return array_join(entries, LIST_SEPARATOR)


def concat_labelled_entries(**arrays_by_label: Column | str) -> Column:
    """Concatenate arrays into one array of ``(label, entry)`` structs, so only one explode is needed."""
    labelled_arrays = []
    for label, entries in arrays_by_label.items():
        entries = _array_or_empty(entries)
        labels = array_repeat(lit(label), size(entries))
        labelled_arrays.append(
            arrays_zip(labels.alias("label"), entries.alias("entry"))
        )
    return concat(*labelled_arrays)
