import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.arrays import Words, sliding_min, iter_slices

FAST_SETTINGS = settings(max_examples=150, deadline=None, database=None)


@FAST_SETTINGS
@given(st.lists(st.none() | st.text("ab \t\né😀 \0", max_size=40), max_size=8))
def test_tokenization_matches_regex(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.phrases(
        np.arange(len(words)), words.count_of_text
    ).to_pylist() == list(map(" ".join, expected))
    all_words = [word for text in expected for word in text]
    for word_ids in (words.hashes().tolist(), words.symbols().tolist()):
        assert (
            len(set(zip(all_words, word_ids)))
            == len(set(all_words))
            == len(set(word_ids))
        )


@FAST_SETTINGS
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == expected


def test_slices_are_bounded_and_cover_all_items():
    assert list(iter_slices(np.array([3, 3, 20, 0, 5, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
