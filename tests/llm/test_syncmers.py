import numpy as np
import pytest
from pyspark.sql.functions import lit

from hirelake.llm.syncmers import (
    compare_versions,
    decode_anchors,
    shared_passages,
    smer_hashes,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    prose,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df


def reference_anchors(data: bytes, k: int, s: int) -> list[int]:
    hashes = smer_hashes(np.frombuffer(data, np.uint8), s).tolist()
    windows = (
        (start, hashes[start : start + k - s + 1]) for start in range(len(data) - k + 1)
    )
    return [start for start, smers in windows if min(smers) in (smers[0], smers[-1])]


@pytest.mark.parametrize(("k", "s"), [(32, 6), (9, 8), (5, 1)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 300),
        *((length, prose(1, 99)[:length]) for length in range(2, 90)),
    ]
    results = records(
        with_fingerprints(
            with_conflicting_columns(make_texts_df(spark, rows)), k=k, s=s
        )
    )
    hash_by_kmer = {}
    for row in results:
        data, (positions, hashes) = (row["text"] or "").encode(), decode_anchors(
            row["fingerprint"]
        )
        expected = reference_anchors(data, k, s)
        assert positions.tolist() == (expected or [0] * bool(data))
        for start, kmer_hash in zip(expected, hashes):
            assert (
                hash_by_kmer.setdefault(data[start : start + k], kmer_hash) == kmer_hash
            )
    assert len(results) == len(rows) and len(set(hash_by_kmer.values())) > 0.999 * len(
        hash_by_kmer
    )
    assert_conflicting_columns_preserved(results)


def test_similarity_approximates_overlap_fraction(spark):
    text = prose(1, 2000)
    midpoint = len(text) // 2
    pairs = [
        (text, text, 1),
        (text, text[midpoint:] + text[:midpoint], 1),
        (text, text[:midpoint] + prose(2, 1000), 0.5),
        (text, prose(3, 2000), 0),
        ("short", "short", 1),
        ("short", "other", 0),
        (None, "", 1),
        (text, None, 0),
    ]
    docs_df = make_df(
        spark, "text string, other string, expected double", pairs
    ).withColumn("fingerprint", lit(7))
    for row in records(compare_versions(docs_df, {"other": "other"})):
        assert row["near_other"] == pytest.approx(row["expected"], abs=0.03)


def test_shared_passages_locates_moved_passage(spark):
    passage = prose(1, 300)
    prefix = prose(2, 100)
    other_prefix = prose(3, 700)
    pairs = [(f"{prefix}!{passage}!end", f"{other_prefix}?{passage}"), (None, "")]
    docs_df = make_df(spark, "text string, other string", pairs)
    compared_df = compare_versions(docs_df, {"other": "other"}).orderBy("text")
    null_text_matches, [match] = (
        compared_df.select(shared_passages("fingerprint", "other_fingerprint"))
        .toArrow()[0]
        .to_pylist()
    )
    assert null_text_matches == [] and match["other_start"] - match["start"] == len(
        other_prefix
    ) - len(prefix)
    assert (
        0 < match["start"] - len(prefix) <= 27
        and len(passage) - 32 - 2 * 26 <= match["span"] <= len(passage) - 32
    )


def test_with_fingerprints_handles_empty_input(spark):
    assert with_fingerprints(make_texts_df(spark, [])).collect() == []
