"""Parse landed feed responses into posting records. A malformed response never fails the job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    when,
)

from hirelake.functions import documents
from hirelake.functions.dates import parse_instant
from hirelake.operators.relational import prefilter_by_keys, with_costly_column
from hirelake.schemas import FEED_KEYS, POSTING_FIELDS

# Maps each declared type to a JSON extraction type and a SQL cast that returns null on a type mismatch.
# Spark's own casts would coerce 5 to a string and "5" to a number. Only JSON strings cast to binary.
_STRICT_READERS = {
    "string": ("binary", "CAST({0} AS STRING)"),
    "bigint": (
        "variant",
        "IF(schema_of_variant({0}) = 'BIGINT', CAST({0} AS BIGINT), NULL)",
    ),
    "boolean": (
        "variant",
        "IF(schema_of_variant({0}) = 'BOOLEAN', CAST({0} AS BOOLEAN), NULL)",
    ),
    "array<string>": (
        "array<variant>",
        "IF(forall({0}, e -> schema_of_variant(e) IN ('STRING', 'VOID')), CAST({0} AS ARRAY<STRING>), NULL)",
    ),
}
# Sources send ids as strings or as integers, which may exceed 64 bits.
_ID_READER = (
    "variant",
    "IF(schema_of_variant({0}) LIKE ANY ('STRING', 'BIGINT', 'DECIMAL(%,0)'), CAST({0} AS STRING), NULL)",
)


def _with_elements(pages: DataFrame, element_type: str) -> DataFrame:
    """Replace status and payload with ``elements``: the ``data`` array, or null if the response is unusable."""
    documents.allow_duplicate_keys(pages.sparkSession)
    body = F.expr("IF(http_status BETWEEN 200 AND 299, payload, NULL)")
    data = documents.get_field("document", ".data", f"array<{element_type}>")
    is_data_missing = ~array_contains(documents.get_field_names("document"), "data")
    return (
        documents.with_parsed_document(pages, body)
        .withColumn("elements", coalesce(data, when(is_data_missing, array())))
        .drop("http_status", "payload", "document")
    )


def parse_responses(
    pages: DataFrame, fields: Iterable[str] = POSTING_FIELDS
) -> DataFrame:
    """Parse each response into ``records``, an array of structs with the selected posting fields.

    ``records`` is null unless the status is 2xx and the payload is a JSON object whose ``data`` is an
    array or absent. A missing value or type mismatch nulls only the affected field.
    """
    schema_fields, field_exprs = [], []
    for name in fields:
        extract_type, cast_template = (
            _ID_READER
            if name == "posting_id"
            else _STRICT_READERS[POSTING_FIELDS[name]]
        )
        schema_fields.append(f"{FEED_KEYS[name]}: {extract_type}")
        field_exprs.append(
            f"'{name}', " + cast_template.format(f"element.{FEED_KEYS[name]}")
        )
    responses = _with_elements(pages, f"struct<{', '.join(schema_fields)}>")
    records = F.expr(
        f"transform(elements, element -> named_struct({', '.join(field_exprs)}))"
    )
    return with_costly_column(responses, "records", records).drop("elements")


def explode_records(responses: DataFrame) -> DataFrame:
    """Return one row per record, with its response's columns and a zero-based ``record_pos``."""
    exploded = responses.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (record_pos, record)"
    )
    return exploded.selectExpr("* EXCEPT (record)", "record.*")


def select_record_dates(responses: DataFrame) -> DataFrame:
    """Prune ``records`` to ``published_date`` so that scans of stored responses skip the other text fields."""
    dates = F.expr(
        "transform(records.published_date, text -> named_struct('published_date', text))"
    )
    return responses.withColumn("records", dates)


def select_records(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the records matching ``keys`` on ``page_id`` and ``record_pos``, plus the other columns of ``keys``."""
    per_page = keys.groupBy(*keys.drop("record_pos").columns).agg(
        collect_list("record_pos").alias("positions")
    )
    records = explode_records(
        prefilter_by_keys(responses, keys, "page_id").join(per_page, "page_id")
    )
    return records.filter("array_contains(positions, record_pos)").drop("positions")


def with_published_at(records: DataFrame) -> DataFrame:
    """Add the ``published_at`` timestamp. Records where it is null fail validation."""
    return records.withColumn("published_at", parse_instant("published_date"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return records that fail publication date validation, with the ``reason``: missing or unparseable."""
    reason = F.expr("IF(published_date <> '', 'unparseable', 'missing')")
    return records.filter(parse_instant("published_date").isNull()).withColumn(
        "reason", reason
    )


def with_ingestion_time(records: DataFrame) -> DataFrame:
    """Derive ``ingested_at`` and ``load_date`` from the fetch time, not the current time, for deterministic reruns."""
    return records.selectExpr(
        "* EXCEPT (fetched_at)",
        "fetched_at AS ingested_at",
        "CAST(fetched_at AS DATE) AS load_date",
    )


def response_health(pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each source's response count, failure counts by type, and latest usable response timestamp."""
    count_exprs = {
        "responses": "count(*)",
        "timeouts": "count_if(status IS NULL)",
        "http_errors": "count_if(status NOT BETWEEN 200 AND 299)",
        "broken_payloads": "count_if(status BETWEEN 200 AND 299 AND records IS NULL)",
    }
    load_metrics = (
        parse_responses(
            pages.withColumn("status", col("http_status")), ["published_date"]
        )
        .groupBy("load_id")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr(
                "max(fetched_at) FILTER (WHERE records IS NOT NULL) AS last_usable_at"
            ),
        )
    )
    return (
        loads.join(load_metrics, "load_id", "left")
        .groupBy("source_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max("last_usable_at").alias("last_usable_at"),
        )
        .fillna(0)
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Report each observed JSON key and value type, with its count, first-seen time and whether the key is declared."""
    json_kind = F.expr("""CASE left(schema_of_variant(value), 4)
             WHEN 'VOID' THEN 'null' WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean'
             WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END""")
    is_declared = col("json_key").isin(*FEED_KEYS.values())
    return (
        _with_elements(pages, "map<string,variant>")
        .selectExpr("fetched_at", "explode_outer(elements) AS members")
        .selectExpr("fetched_at", "explode(members) AS (json_key, value)")
        .groupBy("json_key", json_kind.alias("json_kind"))
        .agg(count("*").alias("occurrences"), F.min("fetched_at").alias("first_seen"))
        .select(
            "json_key",
            "json_kind",
            "occurrences",
            is_declared.alias("declared"),
            "first_seen",
        )
    )
