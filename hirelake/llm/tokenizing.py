"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from hirelake.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 500
# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether a space before a visible character always starts a token, regardless of the preceding text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_span_words = any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    )
    covers_all_bytes = None not in map(
        tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet()
    )
    return (
        is_plain_byte_level
        and covers_all_bytes
        and tokenizer.normalizer is None
        and not can_span_words
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by ID. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space followed by a visible character in the same text. The mask includes the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_positions] = ~_MAY_BE_SPACE[data[space_positions + 1]]
    is_word_start[offsets - 1] = False
    return is_word_start


class Encoder:
    """Encode text to the same IDs as the tokenizer, without adding special tokens, padding or truncating.

    When the tokenizer allows it, texts are split into words and only uncached words are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._sizes = (
            _token_byte_lengths(self._tokenizer)
            if _splits_at_word_boundaries(self._tokenizer)
            else None
        )
        if self._sizes is not None and isinstance(self._tokenizer.model, models.BPE):
            # Disable the BPE cache: words are already cached here, and it would linger in worker memory.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [encode([text])[0].ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts_to_offsets(
            list(map(len, encoded))
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode words in chunks and cache their IDs, using token byte lengths to recover word boundaries."""
        data, offsets = to_utf8_buffers(words)
        is_chunk_start = ~_word_start_mask(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(from_utf8_buffers(data, offsets[is_chunk_start]))
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            [self._ids, ids]
        )
        self._counts = np.concatenate(
            [
                self._counts,
                np.diff(np.searchsorted(counts_to_offsets(self._sizes[ids]), offsets)),
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them. Null is treated as empty."""
        if self._sizes is None:
            return self._encode_whole(texts.fill_null(""))
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = _word_start_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, word_offsets).dictionary_encode()
        # Build the hash table on the batch's distinct words (the smaller side) and probe it with the cache.
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(batch_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(batch_indices) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        cache_indices = cache_indices[words.indices.to_numpy()]
        token_counts = self._counts[cache_indices]
        ids = self._ids[
            concat_ranges(counts_to_offsets(self._counts)[cache_indices], token_counts)
        ]
        return (
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )
