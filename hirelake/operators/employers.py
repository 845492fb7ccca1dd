"""Entity resolution for employers with multiple company ids, matched on shared career pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from hirelake.operators.components import EDGES_PER_TASK, connected_components, relabel
from hirelake.operators.relational import null_safe_join
from hirelake.sources.scratch import materialize


def employer_groups(raw: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each company id with its group's minimum id, company count and distinct posting count."""
    postings = raw.filter("company_id IS NOT NULL")
    company_pages = materialize(
        postings.select("company_id", "career_page_id").distinct()
    )
    # Linking each company to the page's minimum company id connects them without generating all pairs.
    min_company_ids = (
        company_pages.dropna()
        .groupBy("career_page_id")
        .agg(F.min("company_id").alias("b"))
    )
    edges = null_safe_join(
        company_pages, min_company_ids, ["career_page_id"]
    ).selectExpr("company_id AS a", "b")
    labels = connected_components(edges, edges_per_task)

    def with_component(df: DataFrame) -> DataFrame:
        return relabel(
            df.withColumn("component", col("company_id")), "component", labels
        )

    groups = (
        with_component(postings.select("company_id", "posting_id"))
        .groupBy("component")
        .agg(
            F.min("company_id").alias("group_id"),
            count_distinct("company_id").alias("group_companies"),
            count_distinct("posting_id").alias("group_postings"),
        )
    )
    companies = with_component(company_pages.select("company_id").distinct())
    return null_safe_join(companies, groups, ["component"]).drop("component")
