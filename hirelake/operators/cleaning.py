"""Transform raw postings into typed, tagged rows for the clean layer.

A batch is one source's postings for one load date, deduplicated to the latest version of that day.
Cleaning is all-or-nothing per batch.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    month,
    struct,
    when,
    xxhash64,
    year,
)

from hirelake.functions import labels, text
from hirelake.functions.dates import (
    parse_date,
    parse_instant,
    utc_date,
    timestamp_ntz_literal,
)
from hirelake.operators.relational import (
    null_safe_join,
    latest_per_key,
    move_columns_to_front,
)
from hirelake.operators.tagging import tag
from hirelake.operators.terms import Dictionary
from hirelake.schemas import CLEAN_POSTINGS

# Default partition for postings with a missing or unparseable publication date.
UNDATED_YEAR, UNDATED_MONTH = 2025, 1

BATCH_KEY = ("source_name", "load_date")
SOURCE_POSTING_KEY = ("source_name", "posting_id")

# Break ingestion time ties by deadline, so that deadline validation and cleaning
# select the same row.
_FETCH_ORDER = ("ingested_at", "application_deadline")

# Adds all clean-layer columns except ``processed_at`` to raw postings. Any extra columns
# it adds become new columns of the clean table.
Processor = Callable[[DataFrame, Dictionary], DataFrame]


def with_typed_fields(raw: DataFrame) -> DataFrame:
    """Add employer, work mode, location and date columns. Unparseable dates become null."""
    published_on = utc_date("published_at")
    typed_cols = {
        "company": col("career_page_name"),
        "company_logo": col("career_page_logo"),
        "company_url": col("career_page_url"),
        "work_mode": labels.work_mode("workplace_type"),
        "place": concat("city", lit(", "), "state_code"),
        "published_at": parse_instant("published_date"),
        "expires_on": parse_date("application_deadline"),
    }
    partition_cols = {
        "pub_year": coalesce(year(published_on), lit(UNDATED_YEAR)),
        "pub_month": coalesce(month(published_on), lit(UNDATED_MONTH)).cast("tinyint"),
    }
    return raw.withColumns(typed_cols).withColumns(partition_cols)


def standard_processor(raw: DataFrame, dictionary: Dictionary) -> DataFrame:
    tagged = tag(with_typed_fields(raw), dictionary).drop("top_score")
    return tagged.withColumn("clean_description", text.clean_description("description"))


PROCESSORS: Mapping[str, Processor] = {"standard": standard_processor}


def _has_invalid_deadline() -> Column:
    return isnotnull("application_deadline") & isnull(
        parse_date("application_deadline")
    )


def latest_per_load_day(raw: DataFrame) -> DataFrame:
    """Keep the latest row per posting in each batch, with its pre-deduplication row count in ``merged_rows``."""
    key_cols = [*BATCH_KEY, "posting_id"]
    value_cols = [name for name in raw.columns if name not in key_cols]
    return (
        raw.groupBy(*key_cols)
        .agg(
            max_by(struct(*value_cols), "ingested_at").alias("latest"),
            count("*").alias("merged_rows"),
        )
        .select(
            *(name if name in key_cols else f"latest.{name}" for name in raw.columns),
            "merged_rows",
        )
    )


def check_batches(raw: DataFrame) -> DataFrame:
    """Count each batch's ``postings`` and set ``fails`` if any of them has an unparseable deadline."""
    return (
        latest_per_key(raw, [*BATCH_KEY, "posting_id"], _FETCH_ORDER)
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("postings"),
            bool_or(_has_invalid_deadline()).alias("fails"),
        )
    )


def batch_status(
    batches: DataFrame,
    sources: DataFrame,
    load_dates: Column,
    processors: Collection[str] = PROCESSORS,
) -> DataFrame:
    """Return the cleaning status for each source and each date in the ``load_dates`` array.

    ``batches`` is the output of ``check_batches``.
    """

    def build_outcome(status: str, reason: str | None) -> Column:
        return struct(
            lit(status).alias("status"), lit(reason).cast("string").alias("reason")
        )

    has_processor = coalesce(col("processor").isin(list(processors)), lit(False))
    # The first matching condition determines the status and reason.
    outcome = (
        when(expr("NOT enabled"), build_outcome("skipped", "disabled in config"))
        .when(~has_processor, build_outcome("error", "import_error"))
        .when(isnull("postings"), build_outcome("no_data", "no_bronze_data"))
        .when(col("fails"), build_outcome("error", "processing_error"))
        .otherwise(build_outcome("sucesso", None))
    )
    return (
        sources.withColumn("load_date", explode(load_dates))
        .join(batches, list(BATCH_KEY), "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            *BATCH_KEY,
            "outcome.*",
            "IF(outcome.reason IS NULL, postings, 0) AS processed_postings",
        )
    )


def collect_load_dates(raw: DataFrame) -> Column:
    """Collect the distinct load dates into an array, which stays small at one entry per calendar day."""
    return raw.agg(collect_set("load_date")).scalar()


@dataclass(frozen=True)
class Cleaner:
    """Cleans postings with each source's configured processor, skipping disabled sources."""

    sources: DataFrame
    dictionary: Dictionary
    run_time: datetime
    processors: Mapping[str, Processor] = field(default_factory=lambda: PROCESSORS)

    def candidates(self, raw: DataFrame, batches: DataFrame) -> DataFrame:
        """Return the latest version of each source's postings across valid batches, with its ``processor``.

        Deduplication runs before tagging to avoid scanning the text of superseded versions.
        """
        active = self.sources.filter("enabled IS NOT FALSE").filter(
            col("processor").isin(list(self.processors))
        )
        valid_rows = null_safe_join(
            raw, batches.filter("fails"), BATCH_KEY, "left_anti"
        )
        candidates = null_safe_join(
            valid_rows, active.select("source_name", "processor"), ["source_name"]
        )
        # Use the row hash as a final tiebreaker so that reruns are deterministic.
        return latest_per_key(
            candidates, SOURCE_POSTING_KEY, [*_FETCH_ORDER, xxhash64("*")]
        )

    def process(self, candidates: DataFrame, name: str) -> DataFrame:
        """Apply the named processor to the candidates assigned to it and return clean-layer rows."""
        raw_only = [
            column for column in candidates.columns if column not in CLEAN_POSTINGS
        ]
        cleaned = self.processors[name](
            candidates.filter(col("processor") == name), self.dictionary
        ).drop(*raw_only)
        timestamped = cleaned.withColumn(
            "processed_at", timestamp_ntz_literal(self.run_time)
        )
        typed = timestamped.withColumns(
            {
                column: col(column).cast(dtype)
                for column, dtype in CLEAN_POSTINGS.items()
            }
        )
        return move_columns_to_front(typed, list(CLEAN_POSTINGS))


def find_type_violations(raw: DataFrame) -> DataFrame:
    """Return one row for each raw row and field that fails strict type conversion."""
    checks = {
        "company_id": isnull(col("company_id").try_cast("int")),
        "application_deadline": _has_invalid_deadline(),
        "published_date": isnull(parse_instant("published_date")),
    }
    bad_values = {
        name: when(is_invalid, col(name).cast("string"))
        for name, is_invalid in checks.items()
    }
    return (
        raw.withColumns(bad_values)
        .unpivot(
            ["posting_id", "ingested_at", "source_name"],
            list(checks),
            "field_name",
            "bad_value",
        )
        .filter("bad_value IS NOT NULL")
    )
