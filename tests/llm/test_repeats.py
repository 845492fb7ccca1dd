import random
import re

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.repeats import (
    find_deep_nodes,
    find_frequent_prefixes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, run_sql


def reference_remove_repeats(rows, window: int) -> list[tuple]:
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]

    def iter_ngrams(doc_id, words):
        return (
            enumerate(zip(*(words[offset:] for offset in range(window))))
            if doc_id is not None
            else []
        )

    min_doc_ids, result = {}, []
    for doc_id, words in tokenized:
        for _, ngram in iter_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized:
        repeat_starts = [
            start
            for start, ngram in iter_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), kept_text))
    return result


@pytest.mark.parametrize(
    ("window", "vocabulary", "group_suffixes"),
    [(1, 900, 4000), (4, 7, 80), (13, 2, 80)],
)
def test_removal_matches_brute_force(spark, window, vocabulary, group_suffixes):
    rng, passage = random.Random(window), prose(0, 20)
    rows = [(i, prose(i, rng.randrange(60), vocabulary)) for i in range(70)]
    rows += [(i, f"{prose(i, 9)} {passage}\n{prose(-i, 9)}") for i in range(100, 160)]
    rows += [
        (200, rows[5][1]),
        (201, rows[5][1]),
        (None, passage),
        (99, f"{passage} {passage}"),
        (3, passage),
    ]
    rows += EDGE_CASE_ROWS[:-1]
    cleaned = remove_repeated_passages(
        make_texts_df(spark, rows), window=window, group_suffixes=group_suffixes
    )
    assert_rows(
        cleaned,
        "doc_id n_words n_removed kept_text",
        reference_remove_repeats(rows, window),
    )


def test_spans_are_maximal_and_long_texts_are_not_truncated(spark):
    passage = prose(1, 40)
    rows = [(1, f"{prose(2, 250_000)} {passage}"), (2, f"a b {passage} c {passage}")]
    first, second = records(
        remove_repeated_passages(
            with_conflicting_columns(make_texts_df(spark, rows))
        ).orderBy("doc_id")
    )
    assert first["removed"] == [] and first["n_words"] == 250_040
    assert second["removed"] == [{"start": 2, "words": 40}, {"start": 43, "words": 40}]
    assert second["kept_text"] == "a b c"
    assert_conflicting_columns_preserved([first, second])


def test_only_frequent_prefixes_are_extended(spark):
    texts = make_texts_df(spark, [(i, f"the same u{i} v{i} x{i}") for i in range(30)])
    assert {
        length: len(prefixes)
        for length, prefixes in find_frequent_prefixes(texts, 5, 10).items()
    } == {1: 1, 2: 1, 4: 0}


def test_deep_nodes_require_full_depth_match():
    suffix_indices, nodes = find_deep_nodes(
        np.array([[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [6, 6, 6]])
    )
    assert (
        suffix_indices.tolist() == [0, 2, 3, 4]
        and nodes[0] == nodes[2] != nodes[1] == nodes[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_tables):
    _, expected = run_sql(queries.REPEATED_PASSAGES_SQL, medium_tables)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(queries.repeated_passages(spark, medium_tables), "*", expected)
