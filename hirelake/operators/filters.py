"""Dashboard filters for area, seniority, work mode, publication date range and company.

A predicate is skipped if its filter value is empty or the postings lack its column. Null values
never match an active predicate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    transform,
    unix_date,
    xxhash64,
)

from hirelake.functions.dates import utc_date, within_utc_days
from hirelake.functions.labels import SENIORITY_BY_LABEL, map_lookup

ALL_AREAS = "Todas"
DEFAULT_VIEW_DAYS = 30
# Column holding the number of postings in a pre-aggregated row.
COUNT_COLUMN = "tally"
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class PostingFilter:
    """A dashboard filter selection. Its predicates are simple enough to push down to the Parquet scan."""

    area: str | None = None
    seniorities: Sequence[str | None] | None = None
    work_modes: Sequence[str | None] | None = None
    date_from: date | None = None
    date_to: date | None = None
    companies: Sequence[str | None] | None = None

    @classmethod
    def default_view(cls, today: date) -> "PostingFilter":
        """Return the filter applied when the dashboard opens."""
        return cls(
            seniorities=("Júnior", "Pleno", "Sênior"),
            work_modes=("Remoto", "Híbrido", "Presencial"),
            date_from=today - timedelta(days=DEFAULT_VIEW_DAYS),
            date_to=today,
        )

    def apply(self, postings: DataFrame) -> DataFrame:
        allowed_values = {
            "main_area": (
                [self.area.lower()] if self.area and self.area != ALL_AREAS else []
            ),
            "seniority": [
                level
                for label, level in SENIORITY_BY_LABEL.items()
                if label in (self.seniorities or ())
            ],
            "work_mode": [mode and mode.lower() for mode in self.work_modes or ()],
            "company": list(self.companies or ()),
        }
        for column, values in allowed_values.items():
            if values and column in postings.columns:
                postings = postings.filter(col(column).isin(values))
        if self.date_from and self.date_to and "published_at" in postings.columns:
            postings = postings.filter(
                within_utc_days("published_at", self.date_from, self.date_to)
            )
        return postings


# Saved filter predicate for each posting column. Area is handled separately, as a join key.
_SAVED_FILTER_PREDICATES = {
    "seniority": "IF(size(_levels) > 0, array_contains(_levels, seniority), true)",
    "work_mode": "IF(size(_modes) > 0, array_contains(_modes, work_mode), true)",
    "company": "IF(size(_companies) > 0, array_contains(_companies, company), true)",
    "published_at": "(_date_from IS NULL OR _date_to IS NULL OR _day BETWEEN _date_from AND _date_to)",
}


def match_saved_filters(postings: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return one row per posting and matching saved filter, with its ``filter_id``, in a single scan.

    A posting joins only to filters for its own area and to all-area filters, keyed by the empty string.
    This low-cardinality join key is salted to avoid skew when the filters are not broadcast.
    """
    seniority_levels = transform(
        "seniorities", lambda label: map_lookup(SENIORITY_BY_LABEL, label)
    )
    filters = saved_filters.withColumn(
        "_levels", array_compact(seniority_levels)
    ).selectExpr(
        "filter_id",
        f"IF(area <> '{ALL_AREAS}', lower(area), '') AS _area",
        "_levels",
        "transform(work_modes, mode -> lower(mode)) AS _modes",
        "companies AS _companies",
        "date_from AS _date_from",
        "date_to AS _date_to",
    )
    columns = postings.columns
    if "published_at" in columns:
        postings = postings.withColumn("_day", utc_date("published_at"))
    if "main_area" not in columns:
        postings = postings.withColumn("main_area", lit(""))
        filters = filters.withColumn("_area", lit(""))
    keyed_postings = postings.withColumn(
        "_posting_area", expr("explode(array(nullif(main_area, ''), ''))")
    )
    predicates = [
        predicate
        for column, predicate in _SAVED_FILTER_PREDICATES.items()
        if column in columns
    ]
    num_salts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_columns = (
        ["posting_id"]
        if "posting_id" in columns
        else [columns[0], *sorted(_SAVED_FILTER_PREDICATES.keys() & columns)]
    )
    salt = pmod(xxhash64(*salt_columns), lit(num_salts))
    filters = filters.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    join_condition = expr(" AND ".join(["_posting_area = _area", *predicates])) & (
        salt == col("_salt")
    )
    return keyed_postings.join(filters, join_condition).select("filter_id", *columns)


def count_saved_filter_matches(
    postings: DataFrame, saved_filters: DataFrame
) -> DataFrame:
    """Like ``match_saved_filters``, but return counts by area, seniority, work mode and publication date.

    Postings are pre-aggregated on the filterable columns, with the row count in ``tally``. Timestamps
    are truncated to the UTC day and companies that no filter references are grouped together, so the
    join size doesn't grow with the number of postings.
    """
    filter_companies = saved_filters.select(
        explode("companies").alias("_named")
    ).distinct()
    day_start = timestamp_seconds(
        unix_date(utc_date("published_at")).cast("bigint") * _SECONDS_PER_DAY
    )
    grouped = postings.join(filter_companies, expr("company = _named"), "left").groupBy(
        "main_area",
        "seniority",
        "work_mode",
        day_start.alias("published_at"),
        col("_named").alias("company"),
    )
    return match_saved_filters(
        grouped.agg(count("*").alias(COUNT_COLUMN)), saved_filters
    ).drop("company")
