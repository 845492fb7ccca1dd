"""Batch jobs that move postings from one storage layer to the next."""
