"""Label mappings for a posting's seniority level and work mode."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    try_element_at,
    when,
)

# Seniority display labels used by the dashboard.
SENIORITY_LABELS = {
    0: "Não identificado",
    1: "Estágio",
    2: "Júnior",
    3: "Pleno",
    4: "Sênior",
    5: "Lead",
}
SENIORITY_BY_LABEL = {label: level for level, label in SENIORITY_LABELS.items()}
UNKNOWN_SENIORITY = 0

# Maps job board workplace types to work modes in the clean layer.
WORK_MODES = {"remote": "remoto", "on-site": "presencial", "hybrid": "híbrido"}


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def seniority_label(seniority: str) -> Column:
    """Return the display label for a seniority level, defaulting to the label of ``UNKNOWN_SENIORITY``."""
    label = map_lookup(SENIORITY_LABELS, col(seniority).try_cast("int"))
    return coalesce(label, lit(SENIORITY_LABELS[UNKNOWN_SENIORITY]))


def work_mode(workplace_type: str) -> Column:
    """Map a job board's workplace type to a work mode. Unmapped values and nulls pass through."""
    return coalesce(map_lookup(WORK_MODES, col(workplace_type)), workplace_type)


def work_mode_group(mode: str) -> Column:
    """Classify a free-text work mode as ``remote``, ``hybrid`` or ``onsite``; null if none matches."""
    mode_lower = lower(mode)
    return (
        when(mode_lower.contains("remoto"), "remote")
        .when(mode_lower.rlike("h[íi]brido"), "hybrid")
        .when(mode_lower.contains("presencial"), "onsite")
    )
