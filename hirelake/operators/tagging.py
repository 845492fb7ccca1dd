"""Extract skills, seniority and subject areas from a posting's ``title`` and ``description``.

Tagging is a chain of projections over whole texts, with no joins or shuffles. Each text is scanned
once for passages containing any term, and the individual term lists are matched only against those.
"""

import unicodedata
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_count,
    regexp_like,
    sort_array,
    struct,
    transform,
    when,
)

from hirelake.functions import text
from hirelake.functions.labels import UNKNOWN_SENIORITY
from hirelake.functions.patterns import standalone_pattern, term_pattern
from hirelake.operators.terms import SKILL_KINDS, Dictionary

# Maps each level list to its seniority, highest first.
SENIORITY_BY_LIST_NAME = {"lead": 5, "senior": 4, "pleno": 3, "junior": 2, "estagio": 1}
# The fallback area for unmatched postings, and the areas that do not require a technical skill.
GENERAL_AREA = "geral"
AREAS_WITHOUT_TECH_SKILLS = ("design", "produto", "qa", "seguranca")
TITLE_WEIGHT = 3
MIN_TECH_POSTING_SKILLS = 3

_EMPTY_AREAS_SQL = "CAST(array() AS ARRAY<STRUCT<area: STRING, title_matches: INT, description_matches: INT>>)"


def with_skills_and_seniority(postings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add the technical and soft skills matched in the search text, their totals, and the highest ``seniority``."""
    skill_terms = {f"skills_{kind}": dictionary.terms(kind) for kind in SKILL_KINDS}
    level_terms = {
        level: dictionary.lists("level").get(name, [])
        for name, level in SENIORITY_BY_LIST_NAME.items()
    }
    passages = text.extract_passages(
        text.search_text("title", "description"),
        set().union(*skill_terms.values(), *level_terms.values()),
    )
    skill_matches = {
        column: text.distinct_matches("_passages", term_pattern(terms))
        for column, terms in skill_terms.items()
    }
    level_matches = (
        when(regexp_like("_passages", lit(term_pattern(terms))), level)
        for level, terms in level_terms.items()
    )
    return (
        postings.withColumn("_passages", passages)
        .withColumns(
            {
                **skill_matches,
                "seniority": coalesce(*level_matches, lit(UNKNOWN_SENIORITY)).cast(
                    "tinyint"
                ),
            }
        )
        .withColumn("total_skills", expr("size(skills_tech) + size(skills_soft)"))
        .withColumn("is_tech", expr(f"size(skills_tech) >= {MIN_TECH_POSTING_SKILLS}"))
        .drop("_passages")
    )


def with_area_scores(postings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``area_scores``: the match counts and score of each matching area, in configured order.

    Title and description are searched separately and without cleaning, so terms with punctuation can match.
    """
    text_cols = ("title", "description")
    passages = {
        f"_{name}": text.extract_passages(
            lower(text.or_empty(name)), dictionary.terms("area")
        )
        for name in text_cols
    }

    def count_matches(area: str, terms: Collection[str]) -> Column:
        pattern = lit(term_pattern(terms))
        matches = (
            regexp_count(f"_{name}", pattern).alias(f"{name}_matches")
            for name in text_cols
        )
        return struct(lit(area).alias("area"), *matches)

    def with_score(area: Column) -> Column:
        return area.withField(
            "score", TITLE_WEIGHT * area.title_matches + area.description_matches
        )

    match_counts = [
        count_matches(area, terms) for area, terms in dictionary.lists("area").items()
    ]
    scored_areas = transform(
        array(*match_counts) if match_counts else expr(_EMPTY_AREAS_SQL), with_score
    )
    matched_areas = F.filter(scored_areas, lambda area: area.score > 0)
    return (
        postings.withColumns(passages)
        .withColumn("area_scores", matched_areas)
        .drop(*passages)
    )


def with_areas(postings: DataFrame) -> DataFrame:
    """Add ``top_score``, ``main_area`` and ``areas`` from ``area_scores`` and ``skills_tech``.

    Ties go to the area configured first. A technical area matched without any technical skill is
    treated as incidental, so ``main_area`` falls back to the general area.
    """
    top_area = expr(
        "get(area_scores.area, int(array_position(area_scores.score, top_score)) - 1)"
    )
    is_eligible = top_area.isin(*AREAS_WITHOUT_TECH_SKILLS) | expr(
        "size(skills_tech) > 0"
    )
    fallback_area = lit(GENERAL_AREA)
    return postings.withColumn(
        "top_score", expr("coalesce(array_max(area_scores.score), 0)")
    ).withColumns(
        {
            "main_area": coalesce(when(is_eligible, top_area), fallback_area),
            "areas": when(
                expr("top_score > 0"), sort_array("area_scores.area")
            ).otherwise(array(fallback_area)),
        }
    )


def tag(postings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add skills, seniority and areas."""
    return (
        postings.transform(with_skills_and_seniority, dictionary)
        .transform(with_area_scores, dictionary)
        .transform(with_areas)
        .drop("area_scores")
    )


def with_exact_skills(postings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``skills_tech`` and ``skills_soft``, preserving accents and symbols (e.g. 'c++')."""
    skill_terms = {
        f"skills_{kind}": {
            unicodedata.normalize("NFC", term) for term in dictionary.all_terms(kind)
        }
        for kind in SKILL_KINDS
    }
    full_text = text.collapse_white_space(
        lower(text.normalize_nfc(concat_ws(" ", "title", "description")))
    )
    skill_matches = {
        column: text.distinct_matches("_passages", standalone_pattern(terms))
        for column, terms in skill_terms.items()
    }
    passages = text.extract_passages(full_text, set().union(*skill_terms.values()))
    return (
        postings.withColumn("_passages", passages)
        .withColumns(skill_matches)
        .drop("_passages")
    )
