import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries
from hirelake.llm.decontamination import (
    find_benchmark_leaks,
    drop_contaminated,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_tuples, values

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tiles(item: list[str], document: list[str], min_tile: int) -> list[tuple]:
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_tile - 1, -1):
        for start in range(len(item) - length + 1):
            for doc_start in range(len(document) - length + 1):
                if (
                    item[start : start + length]
                    == document[doc_start : doc_start + length]
                ):
                    tiles.append((start, doc_start, length))
                    (
                        item[start : start + length],
                        document[doc_start : doc_start + length],
                    ) = [0] * length, [1] * length
    return tiles


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("abc", max_size=16), st.text("abcd", max_size=30), st.integers(1, 4))
def test_tiling_matches_brute_force(item, document, min_tile):
    assert greedy_string_tiling(item, document, min_tile) == reference_tiles(
        item, document, min_tile
    )


def test_leaks_match_all_pairs_tiling(spark):
    rng = random.Random(3)
    items = {i: prose(i, rng.randrange(2, 18), 5) for i in range(25)}
    docs = {i: prose(100 + i, rng.randrange(70), 5) for i in range(60)}
    expected = {}
    for doc_id, text in docs.items():
        for item_id, item in items.items():
            tiles = reference_tiles(item.split(), text.split(), 3)
            if sum(length for _, _, length in tiles) / len(item.split()) >= 0.6:
                expected[doc_id, item_id] = tiles
    benchmark = make_df(spark, ITEMS_SCHEMA, items.items())
    leaks = records(
        find_benchmark_leaks(
            make_texts_df(spark, docs.items()), benchmark, min_tile=3, min_coverage=0.6
        )
    )
    assert 50 < len(expected) < 1000
    actual = {
        (leak["doc_id"], leak["item_id"]): [
            tuple(tile.values()) for tile in leak["tiles"]
        ]
        for leak in leaks
    }
    assert actual == expected


def test_detects_obfuscated_copies_and_preserves_edge_case_rows(spark):
    words = prose(1, 30).split()
    item = " ".join(words)
    thirds = [" ".join(words[start : start + 10]) for start in (20, 0, 10)]
    contaminated_rows = [
        (1, f"{thirds[0]} {prose(2, 50)} {thirds[1]}. Also: {thirds[2]}"),
        (2, "“" + "” — “".join(words).upper()),
        (3, f"{prose(3, 200_000)} {item}"),
        (4, "请回答：太阳系中最大的行星是哪一颗？"),
        (5, item),
        (5, item),
        (None, item),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (5, "the same id, but clean"),
        (6, f"{thirds[0]} {thirds[0]} {thirds[0]}"),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, contaminated_rows + clean_rows)
    )
    items = [
        (8, item),
        (7, item),
        (9, None),
        (10, ""),
        (11, "a row"),
        (None, "太阳系中最大的行星是哪一颗"),
    ]
    leaks = find_benchmark_leaks(docs, make_df(spark, ITEMS_SCHEMA, items))
    assert_rows(
        flag_contaminated(docs, leaks),
        "doc_id contaminated leaked_items coverage item_id",
        [
            (doc_id, True, 1, 1.0, None if doc_id == 4 else 7)
            for doc_id, _ in contaminated_rows
        ]
        + [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean_rows],
    )
    decontaminated = drop_contaminated(docs, leaks)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated, "doc_id text", clean_rows)
    assert_conflicting_columns_preserved(records(decontaminated))


def test_empty_inputs_produce_no_leaks(spark):
    docs = make_texts_df(spark, [(1, prose(1, 9))])
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, prose(1, 9))])
    assert find_benchmark_leaks(docs.limit(0), benchmark).isEmpty()
    assert (
        drop_contaminated(docs, find_benchmark_leaks(docs, benchmark.limit(0))).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, small_tables):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(
        map(
            normalize_text,
            values(queries.read_table(spark, small_tables, "benchmark"), "text"),
        )
    )
    docs = collect_tuples(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_contamination(spark, small_tables),
        "doc_id contaminated",
        expected,
    )
