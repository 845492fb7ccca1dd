"""Co-occurrence analysis of technical skills.

Postings with identical skill sets are first aggregated into one weighted basket. Itemsets are generated
only within a basket, never across postings, so their number per row is bounded by the term lists.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from hirelake.functions.lists import skill_set
from hirelake.operators.relational import null_safe_join, union_all
from hirelake.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def build_skill_baskets(postings: DataFrame) -> DataFrame:
    """Count the ``postings`` for each distinct, non-empty set of ``skills``."""
    skill_sets = postings.select(skill_set("skills_tech").alias("skills")).filter(
        "size(skills) > 0"
    )
    return skill_sets.groupBy("skills").agg(count("*").alias("postings"))


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr(
        "postings", "CAST(array() AS ARRAY<STRING>) AS bundle", "skills AS later_skills"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each subsequent skill in its basket, generating every subset exactly once."""
    return itemsets.selectExpr(
        "*", "posexplode(later_skills) AS (pos, skill)"
    ).selectExpr(
        "postings",
        "array_append(bundle, skill) AS bundle",
        "slice(later_skills, pos + 2, size(later_skills)) AS later_skills",
    )


def _count_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("bundle").agg(F.sum("postings").alias("postings"))


def _count_pairs(baskets: DataFrame) -> DataFrame:
    pairs = _count_itemsets(_extend_itemsets(_extend_itemsets(_init_itemsets(baskets))))
    return pairs.selectExpr(
        "bundle[0] AS skill_a", "bundle[1] AS skill_b", "postings AS together"
    )


def skill_pairs(postings: DataFrame) -> DataFrame:
    """Return each pair of skills that co-occur in a posting, with its ``lift``."""
    baskets = materialize(build_skill_baskets(postings))
    skill_counts = _count_itemsets(
        _extend_itemsets(_init_itemsets(baskets))
    ).selectExpr("bundle[0]", "postings")
    pairs = _count_pairs(baskets)
    for side in "ab":
        pairs = null_safe_join(
            pairs,
            skill_counts.toDF(f"skill_{side}", f"postings_{side}"),
            [f"skill_{side}"],
        )
    total_postings = baskets.agg(F.sum("postings").cast("double")).scalar()
    return pairs.withColumn(
        "lift",
        col("together") * total_postings / expr("double(postings_a) * postings_b"),
    )


def skill_bundles(
    postings: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 100),
    min_postings: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` skills, measuring support over postings that have skills.

    Uses level-wise Apriori search, extending only frequent itemsets (Agrawal and Srikant, 1994). Spark's
    FP-growth has no size limit and would enumerate every subset of a long, frequent skill list.
    """
    baskets = materialize(build_skill_baskets(postings))
    total_postings = baskets.agg(F.sum("postings")).first()[0] or 0
    min_count = max(min_postings, ceil(min_support * total_postings))
    candidates = _extend_itemsets(_init_itemsets(baskets))
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            candidates = candidates.join(levels[-1], "bundle", "left_semi")
        candidates = _extend_itemsets(candidates)
        levels.append(
            materialize(_count_itemsets(candidates).filter(f"postings >= {min_count}"))
        )
    return union_all(levels).withColumn(
        "support", try_divide("postings", lit(total_postings))
    )


def skill_centrality(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the skill graph, with edges weighted by co-occurrence count."""
    edges = materialize(
        _count_pairs(build_skill_baskets(postings))
        .selectExpr(
            "stack(2, skill_a, skill_b, skill_b, skill_a) AS (skill, neighbour)",
            "together",
        )
        .selectExpr(
            "skill",
            "neighbour",
            "together / sum(together) OVER (PARTITION BY skill) AS share",
        )
    )
    vertices = edges.groupBy("skill").agg(count("*").alias("neighbours"))
    uniform_score = 1 / max(vertices.count(), 1)
    scores = vertices.withColumn("centrality", lit(uniform_score))
    updated_score = expr(
        f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(centrality * share) AS centrality"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        scores = (
            edges.join(scores, "skill")
            .groupBy(expr("neighbour AS skill"))
            .agg(expr("count(*) AS neighbours"), updated_score)
        )
    return scores
