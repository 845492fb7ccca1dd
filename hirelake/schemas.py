"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Fields of a job board's feed record: (column name, source JSON key, Spark SQL type).
_FEED_RECORD_FIELDS = (
    ("posting_id", "id", "string"),
    ("company_id", "companyId", "bigint"),
    ("title", "name", "string"),
    ("description", "description", "string"),
    ("career_page_id", "careerPageId", "bigint"),
    ("career_page_name", "careerPageName", "string"),
    ("career_page_logo", "careerPageLogo", "string"),
    ("career_page_url", "careerPageUrl", "string"),
    ("posting_type", "type", "string"),
    ("published_date", "publishedDate", "string"),
    ("application_deadline", "applicationDeadline", "string"),
    ("is_remote_work", "isRemoteWork", "boolean"),
    ("city", "city", "string"),
    ("state_code", "state", "string"),
    ("country", "country", "string"),
    ("job_url", "jobUrl", "string"),
    ("badges", "badges", "array<string>"),
    ("workplace_type", "workplaceType", "string"),
    ("disabilities", "disabilities", "boolean"),
)
POSTING_FIELDS = {column: data_type for column, _, data_type in _FEED_RECORD_FIELDS}
FEED_KEYS = {column: json_key for column, json_key, _ in _FEED_RECORD_FIELDS}

RAW_POSTINGS = {
    **POSTING_FIELDS,
    "ingested_at": "timestamp_ntz",
    "source_name": "string",
    "page_offset": "bigint",
    "load_mode": "string",
    "load_date": "date",
}

CLEAN_POSTINGS = {
    "posting_id": "string",
    "company_id": "bigint",
    "title": "string",
    "company": "string",
    "company_logo": "string",
    "company_url": "string",
    "clean_description": "string",
    "place": "string",
    "work_mode": "string",
    "seniority": "tinyint",
    "main_area": "string",
    "skills_tech": "array<string>",
    "skills_soft": "array<string>",
    "total_skills": "int",
    "is_tech": "boolean",
    "areas": "array<string>",
    "job_url": "string",
    "published_at": "timestamp",
    "expires_on": "date",
    "disabilities": "boolean",
    "processed_at": "timestamp_ntz",
    "source_name": "string",
    "pub_year": "int",
    "pub_month": "tinyint",
    "ingested_at": "timestamp_ntz",
    "load_date": "date",
}

PUBLICATION_MONTH = ("pub_year", "pub_month")

DIMENSION = {
    name: CLEAN_POSTINGS[name]
    for name in (
        "posting_id",
        "title",
        "clean_description",
        "company",
        "place",
        "work_mode",
        "seniority",
        "main_area",
        "is_tech",
        "expires_on",
        "published_at",
        "pub_year",
        "pub_month",
        "job_url",
        "skills_tech",
        "skills_soft",
    )
}

SERVED_POSTINGS = {
    "posting_id": "string",
    "title": "string",
    "clean_description": "string",
    "company": "string",
    "place": "string",
    "work_mode": "string",
    "seniority": "string",
    "main_area": "string",
    "skills_tech": "string",
    "skills_soft": "string",
    "is_tech": "boolean",
    "published_at": "timestamp",
    "expires_on": "date",
    "job_url": "string",
}

FEED_SOURCES = {"source_name": "string", "enabled": "boolean", "processor": "string"}

FEED_LOADS = {
    "load_id": "bigint",
    "source_name": "string",
    "started_at": "timestamp_ntz",
    "requested_mode": "string",
    "checkpoint_json": "string",
}

FEED_PAGES = {
    "page_id": "bigint",
    "load_id": "bigint",
    "page_offset": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "payload": "string",
}

LOAD_SUMMARY = {
    "load_id": "bigint",
    "source_name": "string",
    "started_at": "timestamp_ntz",
    "load_mode": "string",
    "kept": "bigint",
    "stale": "bigint",
    "rejected": "bigint",
    "stop_offset": "bigint",
    "stop_pos": "int",
    "newest_seen": "timestamp",
}

TERM_LISTS = {
    "term_id": "bigint",
    "list_kind": "string",
    "list_name": "string",
    "term": "string",
}

STOP_WORDS = {"word": "string", "lang": "string"}

SAVED_FILTERS = {
    "filter_id": "bigint",
    "area": "string",
    "seniorities": "array<string>",
    "work_modes": "array<string>",
    "date_from": "date",
    "date_to": "date",
    "companies": "array<string>",
}

RESUMES = {"resume_id": "bigint", "headline": "string", "resume_text": "string"}

SEARCH_REQUESTS = {"search_id": "bigint", "search_text": "string"}

INPUT_TABLES = {
    "raw_postings": RAW_POSTINGS,
    "clean_postings": CLEAN_POSTINGS,
    "served_postings": SERVED_POSTINGS,
    "feed_sources": FEED_SOURCES,
    "feed_loads": FEED_LOADS,
    "feed_pages": FEED_PAGES,
    "term_lists": TERM_LISTS,
    "stop_words": STOP_WORDS,
    "saved_filters": SAVED_FILTERS,
    "resumes": RESUMES,
    "search_requests": SEARCH_REQUESTS,
}
