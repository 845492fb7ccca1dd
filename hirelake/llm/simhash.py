"""Group near-duplicate documents using bit-sliced comparison of SimHash fingerprints.

Two fingerprints within Hamming distance ``radius`` must match on at least one of any ``radius + 1``
disjoint bit sets, so only those sharing a bucket are compared (Manku et al., 2007). Oversized buckets
are split recursively by the same rule, without missing any pair. Each task stores its fingerprints as
bit planes, so one word operation updates 64 distances. Fingerprints are deduplicated first, and each
task emits only a spanning forest, so duplicates never expand into all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hirelake.llm.arrays import Words, concat_ranges, runs, iter_slices
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    choose_group_count,
    select_keyed_texts,
    project,
    reliable_checkpoint,
    batched_text_udf,
    unique_name,
)
from hirelake.operators.components import connected_components, union_edges
from hirelake.operators.relational import first_per_key, null_safe_join, union_all

HASH_SEED = 42
BUCKET_SIZE = 2048
_FINGERPRINTS_PER_TASK = 200_000
_EDGES_PER_TASK = 500_000
_COMPARISONS_PER_BATCH = 1 << 15
_LANES = 64
_ALL_LANES_MASK = (1 << _LANES) - 1
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.count_of_text, shingle_words)
    shingle_counts = np.where(widths > 0, words.count_of_text - widths + 1, 0)
    first_word_idx = concat_ranges(words.first_of_text, shingle_counts)
    starts = words.offsets[first_word_idx]
    ends = words.offsets[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    data = words.data.tobytes()
    digests = (
        xxh64_intdigest(data[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, "<u8", len(first_word_idx))
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as one shingle. Null or blank text has fingerprint 0.
    """
    return batched_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: ``planes[bit, block]`` holds that bit of a block's 64 fingerprints, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block and return the probe index and lane of each match.

    ``counters[digit]`` holds one binary digit of 64 Hamming distances. Counters are initialized to
    overflow when a distance exceeds the radius, and a block is pruned once all its lanes overflow.
    """
    n_digits = max(radius.bit_length(), 1)
    initial = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (initial >> digit & 1), np.uint64)
        for digit in range(n_digits)
    ]
    active_idx = np.arange(len(probes))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[plane, blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        parity = low_diff ^ high_diff
        counters[0], carry = (
            counters[0] ^ parity,
            low_diff & high_diff | counters[0] & parity,
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            keep_idx = np.flatnonzero(lane_masks)
            active_idx, probes, blocks, lane_masks, *counters = (
                arr[keep_idx]
                for arr in (active_idx, probes, blocks, lane_masks, *counters)
            )
    match_idx, lanes = np.nonzero(_bits(lane_masks))
    return active_idx[match_idx], lanes


def iter_near_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs of fingerprints within Hamming distance ``radius``, in bounded batches.

    Each fingerprint is compared only with those before it in the same bucket.
    """
    planes = to_bit_planes(fingerprints)
    positions = np.flatnonzero(bucket_starts < np.arange(len(fingerprints)))
    first_blocks = bucket_starts[positions] // _LANES
    block_counts = (positions - 1) // _LANES - first_blocks + 1
    for batch_slice in iter_slices(block_counts, _COMPARISONS_PER_BATCH):
        probe_idx = np.repeat(positions[batch_slice], block_counts[batch_slice])
        blocks = concat_ranges(first_blocks[batch_slice], block_counts[batch_slice])
        low, high = (
            _LOW_LANE_MASKS[np.clip(bound - blocks * _LANES, 0, _LANES)]
            for bound in (bucket_starts[probe_idx], probe_idx)
        )
        match_idx, lanes = _find_lanes_within_radius(
            planes, fingerprints[probe_idx], blocks, high & ~low, radius
        )
        yield probe_idx[match_idx], blocks[match_idx] * _LANES + lanes


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend the mask with each of ``radius + 1`` disjoint subsets of its unset bits, as signed 64-bit integers."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    submasks = (
        sum(1 << bit for bit in unset_bits[offset :: radius + 1])
        for offset in range(radius + 1)
    )
    return [mask | submask - (submask >> 63 << 64) for submask in submasks]


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded (``mask``, ``key``) buckets so near duplicates share a bucket."""
    pending, masks, buckets = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = map_from_arrays(
            lit(masks).cast("array<bigint>"),
            array(
                *(
                    lit(_refine_mask(mask, radius)).cast("array<bigint>")
                    for mask in masks
                )
            ),
        )
        members = pending.withColumn("mask", explode(refined_masks[col("mask")]))
        members = members.withColumn("key", expr("fingerprint & mask"))
        if buckets:
            members = reliable_checkpoint(members.distinct())
        oversized = reliable_checkpoint(
            members.groupBy("mask", "key")
            .count()
            .filter(col("count") > max(bucket_size, 1 << radius))
        )
        buckets.append(null_safe_join(members, oversized, ["mask", "key"], "left_anti"))
        pending = null_safe_join(members, oversized, ["mask", "key"], "left_semi").drop(
            "key"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    return union_all(buckets)


def group_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add a ``label`` identifying each row's connected component. ``fingerprint`` values must be distinct."""
    if not 0 <= radius <= 16:
        raise ValueError("the radius must lie between 0 and 16 bits")

    def build_spanning_forest(members: pa.Table) -> pa.Table:
        members = members.sort_by([("mask", "ascending"), ("key", "ascending")])
        values = members["fingerprint"].to_numpy()
        starts, sizes = runs(members["mask"].to_numpy(), members["key"].to_numpy())
        roots = np.arange(len(values))
        for probe_idx, match_idx in iter_near_pairs(
            values.view(np.uint64), np.repeat(starts, sizes), radius
        ):
            roots = union_edges(roots, probe_idx, match_idx)
        non_root_idx = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[non_root_idx], "b": values[roots[non_root_idx]]})

    n_tasks = choose_group_count(
        fingerprints, fingerprints.count() * (radius + 1) ** 2, _FINGERPRINTS_PER_TASK
    )
    task_id = pmod(xxhash64("mask", "key"), lit(n_tasks))
    members = _bucket_fingerprints(fingerprints, radius, bucket_size).withColumn(
        "task", task_id
    )
    edges = members.groupBy("task").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )
    labels = connected_components(edges, _EDGES_PER_TASK).toDF("fingerprint", "label")
    labelled = null_safe_join(fingerprints, labels, ["fingerprint"], "left")
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _fingerprints_and_groups(
    texts: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, ...]:
    """Return each row's fingerprint, each fingerprint's component label, and each label's ``first`` document."""
    fingerprinted = reliable_checkpoint(
        texts.select(
            *DOCUMENT_KEY, simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("anonymous"), *DOCUMENT_KEY)
    unique_fingerprints = reliable_checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labelled = reliable_checkpoint(group_fingerprints(unique_fingerprints, radius))
    return (
        fingerprinted,
        labelled.drop("first"),
        labelled.groupBy("label").agg(F.min("first").alias("first")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and blank texts
    have fingerprint 0, which is matched like any other. Duplicate rows and rows that share an id each
    produce an output row. ``component_id`` is null only if every id in the component is null. Empty
    input produces empty output.
    """
    fingerprinted, labels, groups = _fingerprints_and_groups(
        select_keyed_texts(docs, id_col, text_col), shingle_words, radius
    )
    components = null_safe_join(
        labels, groups.selectExpr("label", "first.doc_id AS component_id"), ["label"]
    )
    return null_safe_join(fingerprinted, components, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicate_groups`` component, choosing the minimum id."""
    _, _, groups = _fingerprints_and_groups(
        select_keyed_texts(docs, id_col, text_col), shingle_words, radius
    )
    key_cols = [unique_name(prefix) for prefix in ("anonymous", *DOCUMENT_KEY)]

    def build_join_key(doc_id: Column, text_hash: Column) -> dict[str, Column]:
        return dict(
            zip(key_cols, [doc_id.isNull(), coalesce(doc_id, lit(0)), text_hash])
        )

    canonical_keys = project(
        groups, **build_join_key(col("first.doc_id"), col("first.text_hash"))
    )
    # Duplicate rows are reduced before the shuffle. The keys are non-null, so the join can reuse that shuffle.
    deduplicated = first_per_key(
        docs.withColumns(build_join_key(**document_key(id_col, text_col))),
        key_cols,
        [lit(0)],
    )
    return deduplicated.join(canonical_keys, key_cols, "left_semi").drop(*key_cols)
