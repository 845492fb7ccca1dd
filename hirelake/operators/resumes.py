"""Top-k matching of resumes to job postings.

Both methods are exact but score few pairs. Each resume is first scored against a few likely matches,
and the k-th highest score becomes its threshold. Terms are then ordered rarest first. A pair's score is
bounded by both sides' suffixes starting at their rarest shared term, so only pairs whose upper bound
reaches the threshold are fully scored (prefix filtering; Bayardo et al., 2007).

The steps take one row per item and ``term``: ``query_terms`` is keyed by ``query`` and ``target_terms``
by ``target``. Both have the term's ``weight`` in the item, its document frequency among the targets
(``uses``) and the suffix upper bound (``rest``).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    rank,
    size,
    sqrt,
)

from hirelake.functions.lists import skill_set
from hirelake.functions.text import plain_description, words
from hirelake.operators import tagging
from hirelake.operators.relational import (
    null_safe_join,
    top_per_group,
    with_costly_column,
)
from hirelake.operators.terms import Dictionary
from hirelake.sources.scratch import materialize

MATCHES_PER_RESUME = 10
_PROBE_TERMS = 10
_ROWS_PER_SALT = 10_000
# Scores are rounded to nine decimals, so a pair this far below the threshold may still tie with it.
_EPSILON = 1e-8

Scorer = Callable[[DataFrame], DataFrame]


def _compute_similarity_thresholds(
    query_terms: DataFrame, target_terms: DataFrame, score: Scorer, k: int
) -> DataFrame:
    """Compute a lower bound on each query's k-th best similarity, omitting queries with under ``k`` seed pairs."""
    top_terms = top_per_group(
        query_terms, ["query"], [desc("weight"), "uses", "term"], _PROBE_TERMS, "place"
    )
    top_targets = top_per_group(
        target_terms, ["term"], [desc("weight"), "target"], k, "place"
    )
    seed_pairs = null_safe_join(
        top_terms.select("query", "term"),
        top_targets.select("target", "term"),
        ["term"],
    )
    top_pairs = top_per_group(
        score(seed_pairs.drop("term").distinct()),
        ["query"],
        [desc("similarity")],
        k,
        "place",
    )
    return top_pairs.filter(f"place = {k}").selectExpr(
        "query", f"similarity - {_EPSILON} AS bar"
    )


def contending_pairs(
    query_terms: DataFrame,
    target_terms: DataFrame,
    score: Scorer,
    k: int,
    upper_bound_sql: str,
    term_score_sql: str | None = None,
) -> DataFrame:
    """Generate candidate pairs: each ``query`` with every target that could rank in its top ``k``.

    ``rest`` bounds the score of an item's suffix from the current term, and ``upper_bound_sql`` bounds
    a pair's score, using the aliases ``q`` and ``t``. Frequent terms are salted to avoid join skew.

    If the score is the sum of ``term_score_sql`` over shared terms, terms are joined until the bound drops
    below half the threshold, and a pair is kept only if its partial score covers the other half.
    """
    num_salts_sql = f"ceil(uses / {_ROWS_PER_SALT})"
    min_bound_sql = "bar / 2" if term_score_sql else "bar"
    probes = null_safe_join(
        query_terms,
        _compute_similarity_thresholds(query_terms, target_terms, score, k),
        ["query"],
        "left",
    ).fillna(0, "bar")
    probes = probes.filter(f"rest >= {min_bound_sql}").withColumn(
        "salt", expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    salted_targets = target_terms.withColumn(
        "salt", expr(f"pmod(xxhash64(target), {num_salts_sql})")
    )
    join_condition = expr(
        f"q.term = t.term AND q.salt = t.salt AND {upper_bound_sql} >= {min_bound_sql}"
    )
    term_matches = salted_targets.alias("t").join(
        materialize(probes).alias("q"), join_condition
    )
    if not term_score_sql:
        return term_matches.select("query", "target").distinct()
    partial_scores = term_matches.groupBy("query", "target", "bar").agg(
        expr(f"sum({term_score_sql}) AS gained")
    )
    return partial_scores.filter(f"gained >= bar - {min_bound_sql}").select(
        "query", "target"
    )


def _with_suffix_bounds(
    terms: DataFrame, item: str, suffix_bound_sql: str
) -> DataFrame:
    """L2-normalize weights and derive the bound ``rest`` from ``left``, the suffix sum of squared weights."""
    item_window = Window.partitionBy(item)
    sum_of_squares = expr("sum(weight * weight)")
    normalized = terms.withColumn(
        "weight", col("weight") / sqrt(sum_of_squares.over(item_window))
    )
    suffix_sum = sum_of_squares.over(item_window.orderBy(desc("uses"), desc("term")))
    return materialize(
        normalized.withColumn("left", suffix_sum)
        .withColumn("rest", expr(suffix_bound_sql))
        .filter("uses > 0")
    )


def _prepare_term_rows(
    queries: DataFrame, targets: DataFrame, weight_sql: str, suffix_bound_sql: str
) -> tuple[DataFrame, DataFrame]:
    doc_frequencies = materialize(targets.groupBy("term").agg(count("*").alias("uses")))

    def with_weights_and_bounds(terms: DataFrame, item: str) -> DataFrame:
        weighted = (
            null_safe_join(terms, doc_frequencies, ["term"], "left")
            .fillna(0, "uses")
            .withColumn("weight", expr(weight_sql))
        )
        return _with_suffix_bounds(weighted, item, suffix_bound_sql)

    return with_weights_and_bounds(queries, "query"), with_weights_and_bounds(
        targets, "target"
    )


def _with_jaccard_similarity(pairs: DataFrame) -> DataFrame:
    overlaps = pairs.withColumn(
        "shared_skills", size(array_intersect("query", "target"))
    )
    return overlaps.withColumn(
        "similarity",
        expr("shared_skills / (size(query) + size(target) - shared_skills)"),
    )


def match_by_skills(
    resumes: DataFrame,
    postings: DataFrame,
    dictionary: Dictionary,
    k: int = MATCHES_PER_RESUME,
) -> DataFrame:
    """Return each resume's top ``k`` postings by Jaccard similarity of technical skills, newest first on ties."""
    newest_first = [desc_nulls_last("published_at"), asc_nulls_last("posting_id")]
    resumes_as_postings = resumes.selectExpr(
        "resume_id", "headline AS title", "resume_text AS description"
    )
    tagged_resumes = tagging.with_skills_and_seniority(resumes_as_postings, dictionary)
    resume_skills = materialize(
        tagged_resumes.selectExpr("resume_id", "skills_tech AS query")
    )

    # Postings with the same skill set always tie, so only the latest k of them can rank in the top k.
    postings_with_skills = with_costly_column(
        postings, "target", skill_set("skills_tech")
    ).filter("size(target) > 0")
    latest_postings = top_per_group(
        postings_with_skills, ["target"], newest_first, k, "recency"
    )
    latest_postings = materialize(
        latest_postings.select("target", "posting_id", "published_at")
    )

    def explode_skills(skill_sets: DataFrame, item: str) -> DataFrame:
        return skill_sets.select(item).distinct().withColumn("term", explode(item))

    query_terms, target_terms = _prepare_term_rows(
        explode_skills(resume_skills, "query"),
        explode_skills(latest_postings, "target"),
        "1D",
        "left",
    )
    max_overlap_sql = "least(q.left * size(query), t.left * size(target))"
    candidate_pairs = contending_pairs(
        query_terms,
        target_terms,
        _with_jaccard_similarity,
        k,
        f"{max_overlap_sql} / (size(query) + size(target) - {max_overlap_sql})",
    )
    similarity_rank = rank().over(
        Window.partitionBy("query").orderBy(desc("similarity"))
    )
    top_skill_sets = (
        _with_jaccard_similarity(candidate_pairs)
        .withColumn("place", similarity_rank)
        .filter(f"place <= {k}")
    )
    order_by = [desc("similarity"), *newest_first]
    top_matches = top_per_group(
        null_safe_join(top_skill_sets, latest_postings, ["target"]),
        ["query"],
        order_by,
        k,
        "match_rank",
    )
    matches = null_safe_join(resume_skills, top_matches, ["query"])
    return matches.select(
        "resume_id", "match_rank", "posting_id", "shared_skills", "similarity"
    )


def _count_terms(texts: DataFrame, key: str, item: str, *columns: str) -> DataFrame:
    terms = explode(words(plain_description(concat_ws(" ", *columns)))).alias("term")
    return (
        texts.hint("repartition", key)
        .select(col(key).alias(item), terms)
        .groupBy(item, "term")
        .count()
    )


def match_by_text(
    resumes: DataFrame, postings: DataFrame, k: int = MATCHES_PER_RESUME
) -> DataFrame:
    """Return each resume's top ``k`` postings by TF-IDF cosine similarity of their full text.

    IDF is computed from the postings and smoothed so it is always positive. Both sides use the same
    weighting, so a posting with exactly the same words as a resume scores 1.
    """
    query_terms, target_terms = _prepare_term_rows(
        _count_terms(resumes, "resume_id", "query", "headline", "resume_text"),
        materialize(
            _count_terms(postings, "posting_id", "target", "title", "clean_description")
        ),
        f"(1 + ln(count)) * ln(({postings.count()} + 1) / (uses + 0.5D))",
        "sqrt(left)",
    )

    def compute_cosine_similarity(pairs: DataFrame) -> DataFrame:
        posting_terms = null_safe_join(
            pairs,
            target_terms.selectExpr("target", "term", "weight AS in_posting"),
            ["target"],
        )
        shared_terms = null_safe_join(
            posting_terms, query_terms, ["query", "term"]
        ).groupBy("query", "target")
        similarity = expr("round(sum(weight * in_posting), 9) AS similarity")
        return shared_terms.agg(expr("int(count(*)) AS shared_words"), similarity)

    scores = compute_cosine_similarity(
        contending_pairs(
            query_terms,
            target_terms,
            compute_cosine_similarity,
            k,
            "q.rest * t.rest",
            "q.weight * t.weight",
        )
    )
    top_matches = top_per_group(
        scores,
        ["query"],
        [desc("similarity"), asc_nulls_last("target")],
        k,
        "match_rank",
    )
    return top_matches.selectExpr(
        "query AS resume_id",
        "match_rank",
        "target AS posting_id",
        "shared_words",
        "similarity",
    )
