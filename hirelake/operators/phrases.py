"""Key phrase extraction from descriptions using Rapid Automatic Keyword Extraction (RAKE; Rose et al., 2010).

Phrases are built and scored within each posting's row, so memory use is bounded by one description
regardless of partition size. Tokens are exploded and joined only when the stop word list is very large.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    desc,
    expr,
    flatten,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.functions.lists import flatten_list
from hirelake.functions.patterns import WHITE_SPACE, WORD_CHAR
from hirelake.functions.text import or_empty
from hirelake.operators.relational import null_safe_join, top_per_group

PHRASES_PER_POSTING = 5
# Punctuation and symbols yield an empty token, which occupies a position and so acts as a phrase delimiter.
_TOKEN_PATTERN = f"({WORD_CHAR}++)|[^{WORD_CHAR}{WHITE_SPACE}]++"
# Maximum number of distinct stop words to inline before falling back to a join. Both give the same phrases.
_STOP_WORDS_IN_LOOKUP = 10_000


def _extract_candidate_phrases(
    postings: DataFrame, stop_words: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Split each posting's description into candidate ``phrases`` at stop words and punctuation."""
    tokens = regexp_extract_all(
        lower(or_empty("clean_description")), lit(_TOKEN_PATTERN), 1
    )
    stop_words = stop_words.selectExpr("lower(word) AS word").dropna().distinct()
    postings = postings.hint("repartition", "posting_id")
    stop_list = [row.word for row in stop_words.take(_STOP_WORDS_IN_LOOKUP + 1)]
    if len(stop_list) > _STOP_WORDS_IN_LOOKUP:
        return _extract_phrases_by_join(postings, tokens, stop_words, key)
    delimited_text = array_join(
        transform(
            tokens, lambda word: when(word.isin("", *stop_list), "\n").otherwise(word)
        ),
        " ",
    )
    return postings.select(
        *key,
        regexp_extract_all(delimited_text, lit(r"[^ \n][^\n]*(?<! )"), 0).alias(
            "phrases"
        ),
    )


def _extract_phrases_by_join(
    postings: DataFrame, tokens: Column, stop_words: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Extract phrases with a stop word anti join. A trailing null token preserves postings with no phrases."""
    exploded_tokens = posexplode_outer(array_append(tokens, lit(None))).alias(
        "pos", "word"
    )
    words = postings.select(*key, exploded_tokens)
    delimited_words_sql = r"transform(words, (own, i) -> IF(own.pos = get(words, i - 1).pos + 1, ' ', '\n') || own.word)"
    return (
        words.filter("word IS DISTINCT FROM ''")
        .join(stop_words, "word", "left_anti")
        .groupBy(*key)
        .agg(expr("sort_array(collect_list(struct(pos, word))) AS words"))
        .selectExpr(
            *key,
            rf"array_remove(split(array_join({delimited_words_sql}, ''), '\n'), '') AS phrases",
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _group_by_first_field(entries: Column, field: str) -> Column:
    """Group an array of structs into one subarray per value of their first field, in O(n log n) time."""

    def split_into_groups(sorted_entries: Column) -> Column:
        group_ends = transform(
            sorted_entries,
            lambda entry, i: when(
                ~entry[field].eqNullSafe(get(sorted_entries, i + 1)[field]), i
            ),
        )

        def build_index_ranges(end_indices: Column) -> Column:
            return transform(
                end_indices,
                lambda end, i: sequence(
                    coalesce(get(end_indices, i - 1) + 1, lit(0)), end
                ),
            )

        return transform(
            _evaluate_once(array_compact(group_ends), build_index_ranges),
            lambda indices: transform(indices, lambda i: sorted_entries[i]),
        )

    return _evaluate_once(sort_array(entries), split_into_groups)


def _rank_phrases(phrases: Column) -> Column:
    """Sort a posting's phrases by descending RAKE score."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def build_occurrences(words: Column, phrase_index: Column) -> Column:
        phrase_fields = phrase_index.alias("phrase_no"), size(words).alias("length")
        return transform(words, lambda word: struct(word.alias("word"), *phrase_fields))

    def score_word(occurrences: Column) -> Column:
        def with_score(mean_length: Column) -> Column:
            return transform(
                occurrences,
                lambda entry: struct(
                    entry["phrase_no"].alias("phrase_no"), mean_length.alias("score")
                ),
            )

        return _evaluate_once(
            sum_array(occurrences["length"]) / size(occurrences), with_score
        )

    all_occurrences = flatten(
        transform(
            transform(phrases, lambda phrase: split(phrase, " ")), build_occurrences
        )
    )
    word_scores = flatten(
        transform(_group_by_first_field(all_occurrences, "word"), score_word)
    )
    phrase_scores = transform(
        _group_by_first_field(word_scores, "phrase_no"),
        lambda words: F.round(sum_array(words["score"]), 9),
    )
    scored_phrases = zip_with(
        phrase_scores,
        phrases,
        lambda score, phrase: struct(score.alias("score"), phrase.alias("phrase")),
    )
    return sort_array(scored_phrases, asc=False)["phrase"]


def extract_key_phrases(
    postings: DataFrame,
    stop_words: DataFrame,
    carry: Sequence[str] = (),
    k: int = PHRASES_PER_POSTING,
) -> DataFrame:
    """Extract each posting's top ``k`` phrase occurrences into ``phrases``, highest score first.

    A word's score is the mean length of the phrases containing it, and a phrase's score is the sum of its
    word scores. ``postings`` must have one row per ID; ``carry`` lists small columns to pass through.
    """
    key = ["posting_id", *carry]
    top_phrases = F.slice(_evaluate_once(col("phrases"), _rank_phrases), 1, k)
    return _extract_candidate_phrases(postings, stop_words, key).select(
        *key, top_phrases.alias("phrases")
    )


def keywords(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each posting's key phrases as a single string."""
    return extract_key_phrases(postings, stop_words).select(
        "posting_id", flatten_list("phrases").alias("keywords")
    )


def with_keywords(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    return null_safe_join(postings, keywords(postings, stop_words), ["posting_id"])


def suggest_terms(
    postings: DataFrame, stop_words: DataFrame, dictionary: DataFrame, k: int = 20
) -> DataFrame:
    """Return each area's ``k`` most frequent key phrases that are not yet a ``term`` in the dictionary."""
    phrase_counts = (
        extract_key_phrases(postings, stop_words, carry=["main_area"])
        .selectExpr("main_area", "explode(array_distinct(phrases)) AS phrase")
        .groupBy("main_area", "phrase")
        .agg(count("*").alias("postings"))
    )
    new_phrases = null_safe_join(
        phrase_counts, dictionary.selectExpr("term AS phrase"), ["phrase"], "left_anti"
    )
    return top_per_group(
        new_phrases, ["main_area"], [desc("postings"), "phrase"], k, "phrase_rank"
    )
