"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer of UTF-8 bytes is an anchor if its first or last s-mer has the minimum hash. Selection
depends only on the k-mer itself, so an edit affects only the anchors it overlaps and a passage has
the same anchors regardless of its position. About 2 in ``k - s + 1`` k-mers are anchors, and
consecutive anchors are at most ``k - s`` bytes apart.

A fingerprint is a Base64 string encoding, for each anchor, a one-byte distance from the previous
anchor and a four-byte hash. Stored fingerprints can be compared and aligned without the source text.
"""

from base64 import b64decode, b64encode
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hirelake.llm.arrays import (
    sliding_uint64,
    hash_ranges,
    concat_ranges,
    runs,
    sliding_min,
    iter_text_slices,
    to_utf8_buffers,
)
from hirelake.llm.frames import column, batched_text_udf, unique_name
from hirelake.schemas import to_ddl

KMER_BYTES = 32
SMER_BYTES = 6
_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
_PASSAGE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "other_start", "span", "anchors")]
)


def smer_hashes(data: np.ndarray, s: int) -> np.ndarray:
    """Compute the hash used to order the s-mer at each byte offset."""
    smers = sliding_uint64(data)[: max(len(data) - s + 1, 0)] & (1 << 8 * s) - 1
    return (smers * 0x9E3779B97F4A7C15 >> 32).astype(np.uint32)


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, offsets = to_utf8_buffers(texts)
    hashes = smer_hashes(data, s)
    lengths = np.diff(offsets)
    min_hashes = sliding_min(hashes, k - s + 1)
    is_anchor = np.zeros(len(data), bool)
    is_anchor[: len(min_hashes)] = (hashes[: len(min_hashes)] == min_hashes) | (
        hashes[k - s :] == min_hashes
    )
    tail_lengths = np.minimum(lengths, k - 1)
    is_anchor[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    starts = np.flatnonzero(is_anchor)
    needs_fallback = (np.diff(np.searchsorted(starts, offsets)) == 0) & (lengths > 0)
    insert_indices = np.searchsorted(starts, offsets[:-1][needs_fallback])
    widths = np.insert(np.full(len(starts), k), insert_indices, lengths[needs_fallback])
    starts = np.insert(starts, insert_indices, offsets[:-1][needs_fallback])

    bounds = np.searchsorted(starts, offsets)
    anchors = np.empty(len(starts), _ANCHOR_DTYPE)
    anchors["gap"] = np.minimum(
        np.diff(starts, prepend=0), starts - np.repeat(offsets[:-1], np.diff(bounds))
    )
    anchors["hash"] = hash_ranges(data, starts, widths) >> 32
    return pa.array(
        [
            b64encode(anchors[start:end].tobytes())
            for start, end in zip(bounds, bounds[1:])
        ],
        pa.string(),
    )


def fingerprint(text: Column, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Fingerprint the full text. Text too short for a syncmer becomes one anchor; null or empty text returns ""."""
    if not (1 <= s <= 8 and 0 < k - s < 256):
        raise ValueError("s must lie between 1 and 8, and k above it by 1 to 255")
    return batched_text_udf(partial(_compute_fingerprints, k=k, s=s), "string")(text)


def decode_anchors(encoded: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into the byte positions and hashes of its anchors."""
    anchors = np.frombuffer(b64decode(encoded or ""), _ANCHOR_DTYPE)
    return np.cumsum(anchors["gap"], dtype=np.int64), anchors["hash"]


def _index_by_occurrence(encoded: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (hash, occurrence index) keys, packed as integers, and their anchor positions."""
    positions, hashes = decode_anchors(encoded)
    packed = np.sort(hashes.astype(np.int64) << 31 | positions)
    hash_bits = packed >> 31 << 31
    return (
        hash_bits + np.arange(len(hash_bits)) - np.searchsorted(hash_bits, hash_bits),
        packed - hash_bits,
    )


def _matches(left: str | None, right: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Match equal anchors in occurrence order; return their left and right positions and the total anchor count."""
    (left_keys, left_positions), (right_keys, right_positions) = _index_by_occurrence(
        left
    ), _index_by_occurrence(right)
    right_indices = np.searchsorted(right_keys, left_keys)
    is_matched = np.append(right_keys, -1)[right_indices] == left_keys
    return (
        left_positions[is_matched],
        right_positions[right_indices[is_matched]],
        len(left_keys) + len(right_keys),
    )


def _dice_similarity(left: str | None, right: str | None) -> float:
    matched_positions, _, total_anchors = _matches(left, right)
    return 2 * len(matched_positions) / total_anchors if total_anchors else 1.0


def _passages(left: str | None, right: str | None) -> list[tuple[int, int, int, int]]:
    left_positions, right_positions, _ = _matches(left, right)
    order = np.argsort(left_positions)
    left_positions, right_positions = left_positions[order], right_positions[order]
    ranks = np.searchsorted(decode_anchors(left)[0], left_positions)
    run_starts, run_lengths = runs(
        right_positions - left_positions, ranks - np.arange(len(ranks))
    )
    spans = left_positions[run_starts + run_lengths - 1] - left_positions[run_starts]
    return list(
        zip(
            *(
                field.tolist()
                for field in (
                    left_positions[run_starts],
                    right_positions[run_starts],
                    spans,
                    run_lengths,
                )
            )
        )
    )


def _apply_pairwise(
    compare: Callable, return_type: pa.DataType, left: pa.Array, right: pa.Array
) -> pa.Array:
    return pa.array(
        list(map(compare, left.to_pylist(), right.to_pylist())), return_type
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1."""
    return batched_text_udf(
        partial(_apply_pairwise, _dice_similarity, pa.float64()), "double"
    )(left, right)


def shared_passages(left: Column, right: Column) -> Column:
    """Find runs of consecutive anchors that appear in both fingerprints at a constant relative offset.

    Each passage has the byte position of its first anchor on both sides, the ``span`` from its first
    to its last anchor, and its number of ``anchors``. Null is treated as empty.
    """
    return_type = "array<struct<start: int, other_start: int, span: int, anchors: int>>"
    return batched_text_udf(
        partial(_apply_pairwise, _passages, pa.list_(_PASSAGE_TYPE)), return_type
    )(left, right)


def with_fingerprints(
    docs: DataFrame, *, text_col: str = "text", k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the text alone, without a shuffle. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(column(text_col), k, s))


def compare_versions(
    docs: DataFrame, versions: dict[str, str], *, text_col: str = "text"
) -> DataFrame:
    """Fingerprint each text and compare it with the row's other ``versions``, a mapping of label to column name.

    Adds ``fingerprint`` and, for each label, ``<label>_fingerprint`` and the similarity score ``near_<label>``.
    """
    output_schema = {"fingerprint": "string"}
    for label in versions:
        output_schema |= {f"{label}_fingerprint": "string", f"near_{label}": "double"}

    def compare_batch(texts: pa.Array, *other_versions: pa.Array) -> pa.Array:
        columns = [_compute_fingerprints(texts, KMER_BYTES, SMER_BYTES)]
        for version in other_versions:
            chunks = [
                _compute_fingerprints(version[rows], KMER_BYTES, SMER_BYTES)
                for rows in iter_text_slices(version)
            ]
            fingerprints = pa.chunked_array(chunks, pa.string()).combine_chunks()
            columns += [
                fingerprints,
                _apply_pairwise(
                    _dice_similarity, pa.float64(), columns[0], fingerprints
                ),
            ]
        return pa.StructArray.from_arrays(columns, list(output_schema))

    temp_col = unique_name("compared")
    input_cols = map(column, [text_col, *versions.values()])
    compared = docs.withColumn(
        temp_col,
        batched_text_udf(compare_batch, f"struct<{to_ddl(output_schema)}>")(
            *input_cols
        ),
    )
    return compared.withColumns(
        {field: column(temp_col)[field] for field in output_schema}
    ).drop(temp_col)
