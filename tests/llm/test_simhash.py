import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import queries
from hirelake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    iter_near_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius: int) -> set[frozenset]:
    groups = set()
    for value in fingerprints:
        matching_groups = {
            group
            for group in groups
            if any((value ^ other).bit_count() <= radius for other in group)
        }
        groups = groups - matching_groups | {frozenset({value}.union(*matching_groups))}
    return groups


def make_clustered_fingerprints(seed: int, count: int, free_bits: int) -> list[int]:
    """Generate fingerprints around three cluster centres by randomly flipping bits from a fixed set per centre."""
    rng = random.Random(seed)
    centres = [
        (rng.getrandbits(64), [63, *rng.sample(range(63), free_bits)]) for _ in range(3)
    ]
    sampled_centres = rng.choices(centres, k=count)
    return list(
        {
            centre ^ sum(rng.getrandbits(1) << bit for bit in bits)
            for centre, bits in sampled_centres
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    values = make_clustered_fingerprints(radius, 300, 10) * 2
    starts = np.repeat([0, 1, 70], [1, 69, len(values) - 70])
    actual = [
        pair
        for batch in iter_near_pairs(np.array(values, np.uint64), starts, radius)
        for pair in zip(*batch)
    ]
    pairs = ((i, j) for i in range(len(values)) for j in range(starts[i], i))
    assert actual and sorted(actual) == [
        (a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_size", [2048, 12])
def test_groups_match_brute_force_even_when_buckets_are_split(spark, bucket_size):
    values = make_clustered_fingerprints(1, 600, 14)
    df = make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in values],
    )
    groups = {}
    for value, label in collect_tuples(group_fingerprints(df, 2, bucket_size)):
        groups.setdefault(label, set()).add(value % (1 << 64))
    assert 3 < len(groups) < 500 and set(
        map(frozenset, groups.values())
    ) == reference_groups(values, 2)


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = prose(1, 5000)
    rows = [
        *EDGE_CASE_ROWS,
        (3, text.upper()),
        (2, f"{text} more"),
        (None, text),
        (4, "two words"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    duplicate_of = {902: 901, 903: 901, 3: 2}
    expected = [
        (
            doc_id,
            reference_simhash(doc_text),
            2 if doc_text == text else duplicate_of.get(doc_id, doc_id),
        )
        for doc_id, doc_text in rows
    ]
    actual = [
        (doc_id, value % (1 << 64), group)
        for doc_id, value, group in collect_tuples(near_duplicate_groups(docs))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated,
        "doc_id text",
        {row for row in rows if row[0] not in duplicate_of and row[1] != text},
    )
    assert_conflicting_columns_preserved(records(deduplicated))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_texts_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    docs = collect_tuples(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    hashes = {doc_id: reference_simhash(text) for doc_id, text in docs}
    members = [
        [doc_id for doc_id in hashes if hashes[doc_id] in group]
        for group in reference_groups(hashes.values(), 2)
    ]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min(ids))
        for ids in members
        for doc_id in ids
    ]
    assert_rows(queries.near_duplicate_components(spark, small_tables), "*", expected)
