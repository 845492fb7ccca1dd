"""Queries on skills, employers and locations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import employers, estimates, market, phrases, skill_graph
from hirelake.operators.terms import term_dictionary
from hirelake.queries.setting import TODAY, postings, read

ONE_YEAR_AGO = TODAY - timedelta(days=364)


def skill_penetration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of postings that require each skill, by area."""
    return market.skill_penetration(postings(spark, sf_dir))


def skill_monthly_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the month-over-month change in demand for each technical skill."""
    return market.skill_monthly_change(postings(spark, sf_dir))


def skill_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-occurring pairs of technical skills with their lift."""
    return skill_graph.skill_pairs(postings(spark, sf_dir))


def skill_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of 2 to 4 technical skills with at least 1% support among postings with skills."""
    return skill_graph.skill_bundles(postings(spark, sf_dir))


def skill_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each technical skill's centrality in the co-occurrence graph."""
    return skill_graph.skill_centrality(postings(spark, sf_dir))


def company_hiring_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize what each employer hires for and when."""
    return market.company_profiles(postings(spark, sf_dir))


def employer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group company ids into connected components linked by shared career pages."""
    return employers.employer_groups(read(spark, sf_dir, "raw_postings"))


def place_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings and employers by location."""
    return market.place_distribution(postings(spark, sf_dir))


def open_postings_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings open for applications on each day of the past year, by area."""
    return market.open_postings_per_day(postings(spark, sf_dir), ONE_YEAR_AGO, TODAY)


def key_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the top 5 key phrases from each posting's description."""
    return phrases.keywords(postings(spark, sf_dir), read(spark, sf_dir, "stop_words"))


def area_key_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest new terms: each area's 20 most frequent key phrases that are not yet in any term list."""
    stop_words = read(spark, sf_dir, "stop_words")
    known_terms = term_dictionary(read(spark, sf_dir, "term_lists"))
    return phrases.suggest_terms(postings(spark, sf_dir), stop_words, known_terms)


def approx_hiring_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate company and posting counts by month and area, with monthly and overall totals."""
    return estimates.hiring_companies(read(spark, sf_dir, "clean_postings"))


def approx_application_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of the application window in days, by area."""
    return estimates.estimate_application_window(postings(spark, sf_dir))


def approx_frequent_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent job titles in the raw layer, with approximate counts."""
    return estimates.estimate_frequent_titles(read(spark, sf_dir, "raw_postings"))
