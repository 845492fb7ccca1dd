"""Market segmentation: cluster postings by technical skills, independently of the configured areas."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from hirelake.functions.lists import skill_set
from hirelake.operators.relational import with_costly_column
from hirelake.operators.skill_graph import build_skill_baskets
from hirelake.sources.scratch import materialize


def fit_skill_vectorizer(baskets: DataFrame) -> CountVectorizerModel:
    """Fit a vectorizer from ``skills`` to ``features`` whose vocabulary covers every distinct skill."""
    vocab_size = baskets.select(explode("skills")).distinct().count()
    return CountVectorizer(
        inputCol="skills", outputCol="features", vocabSize=vocab_size
    ).fit(baskets)


def assign_segments(
    postings: DataFrame, num_segments: int = 10, seed: int = 1
) -> DataFrame:
    """Return the postings that have at least one skill, with their ``skills`` and k-means ``segment``.

    The model is fitted on distinct skill sets weighted by posting count. This minimizes the same
    objective as fitting on all postings, with far fewer rows.
    """
    postings_with_skills = with_costly_column(
        postings, "skills", skill_set("skills_tech")
    ).filter("size(skills) > 0")
    baskets = materialize(build_skill_baskets(postings))
    # Spark's k-means fails if initialized with fewer than k centroids. Random initialization from the
    # distinct skill sets always yields k.
    k = min(num_segments, baskets.count())
    if k < 2:
        return postings_with_skills.withColumn("segment", lit(0))
    vectorizer = fit_skill_vectorizer(baskets)
    kmeans = KMeans(
        k=k, initMode="random", seed=seed, weightCol="postings", predictionCol="segment"
    )
    return (
        kmeans.fit(vectorizer.transform(baskets))
        .transform(vectorizer.transform(postings_with_skills))
        .drop("features")
    )


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``postings`` count and ``mean_vector``, the fraction of its postings with each skill."""
    return (
        assignments.selectExpr("segment", "posexplode(skills) AS (pos, skill)")
        .groupBy("segment", "skill")
        .agg(
            expr("count(*) AS having_skill"),
            expr("count_if(pos = 0) AS starting_with_skill"),
        )
        .groupBy("segment")
        .agg(
            expr("sum(starting_with_skill) AS postings"),
            expr(
                "map_from_entries(sort_array(collect_list(struct(skill, having_skill)))) AS counts"
            ),
        )
        .selectExpr(
            "segment",
            "postings",
            "transform_values(counts, (skill, n) -> n / postings) AS mean_vector",
        )
    )
