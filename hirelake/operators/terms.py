"""Term lists used to tag postings."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, length, lower, when

from hirelake.functions.text import SEARCH_ALPHABET, strip_white_space

SKILL_KINDS = ("tech", "soft")
MIN_TERM_LENGTH = 2


def _normalize_terms(term_lists: DataFrame) -> DataFrame:
    """Trim and lowercase terms, set too-short terms to null, and flag those that can match as ``reachable``."""
    trimmed = strip_white_space("term")
    # Areas are scored on uncleaned text. All other terms must be able to occur in the normalized search text.
    is_matchable = (col("list_kind") == "area") | ~col("term").rlike(
        f"[^{SEARCH_ALPHABET} ]|  "
    )
    terms = term_lists.withColumn(
        "term", when(length(trimmed) >= MIN_TERM_LENGTH, lower(trimmed))
    )
    return terms.withColumn("reachable", is_matchable)


def term_dictionary(term_lists: DataFrame) -> DataFrame:
    """Return each list's distinct valid terms, with their entry counts and whether they can ever match."""
    return (
        _normalize_terms(term_lists)
        .filter("term IS NOT NULL")
        .groupBy("list_kind", "list_name", "term")
        .agg(
            count("*").alias("entries"),
            col("term").contains(" ").alias("is_phrase"),
            every("reachable").alias("reachable"),
        )
    )


@dataclass(frozen=True)
class Dictionary:
    """In-memory term lists used to build the tagging expressions.

    ``entries`` maps (kind, list name), in configured order, to {term: whether it can ever match}.
    """

    entries: Mapping[tuple[str, str], Mapping[str, bool]]

    @classmethod
    def from_table(cls, term_lists: DataFrame) -> "Dictionary":
        """Deduplicate each list's terms in Spark, then collect them to the driver."""
        grouped = _normalize_terms(term_lists).groupBy(
            "list_kind", "list_name", "term", "reachable"
        )
        entries = defaultdict(dict)
        for row in sorted(
            grouped.agg(F.min("term_id").alias("term_id")).collect(),
            key=lambda r: r.term_id,
        ):
            terms = entries[row.list_kind, row.list_name]
            if row.term is not None:
                terms[row.term] = row.reachable
        return cls(dict(entries))

    def digest(self) -> str:
        """Return a SHA-256 hash of the term lists for change detection."""
        return sha256(repr(self.entries).encode()).hexdigest()

    def only(self, *kinds: str) -> "Dictionary":
        """Return a dictionary restricted to the given kinds. Omitting unneeded lists speeds up tagging."""
        return Dictionary(
            {key: terms for key, terms in self.entries.items() if key[0] in kinds}
        )

    def lists(self, kind: str) -> dict[str, list[str]]:
        """Return the matchable terms of the given kind, keyed by list name."""
        return {
            name: [term for term, is_matchable in terms.items() if is_matchable]
            for (list_kind, name), terms in self.entries.items()
            if list_kind == kind
        }

    def terms(self, kind: str) -> set[str]:
        """Return the matchable terms across all lists of the given kind."""
        return {term for terms in self.lists(kind).values() for term in terms}

    def all_terms(self, kind: str) -> set[str]:
        """Return all terms of the given kind, including those that cannot occur in the search text."""
        return {
            term
            for (list_kind, _), terms in self.entries.items()
            if list_kind == kind
            for term in terms
        }
