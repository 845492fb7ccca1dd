"""A Spark data lake for job postings: feed ingestion, text tagging, market analytics and serving."""

__version__ = "0.1.0"
