"""Deduplicate passages across documents using prefix-partitioned suffix trees.

The corpus's word-level suffix tree is never built on one machine. Following ERA (Mansour et al.,
2011), prefixes are extended until each matches few enough suffixes, then partitioned into groups
that fit in task memory. Each task builds the subtrees for its prefixes. An internal node at window
depth represents a repeated window, and its leaves are the occurrences. Consecutive occurrences in a
document merge into a maximal repeat, so subtrees never need to be deeper than one window.

Two optimizations reduce the shuffle without changing the result. First, a window can only repeat if
its minimizer (the shorter n-gram with the smallest hash) occurs in another document, so only segments
of such windows become candidates. Second, identical segments are deduplicated and processed once,
since their suffixes reach the same leaves.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    flatten,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
    unhex,
    when,
)

from hirelake.llm.arrays import (
    Words,
    flatten_lists,
    hash_ngrams,
    lists,
    concat_ranges,
    runs,
    mix64,
    sliding_min,
    split_batches,
)
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    choose_group_count,
    select_keyed_texts,
    reliable_checkpoint,
    batched_text_udf,
    unique_name,
    join_results,
)
from hirelake.operators.relational import null_safe_join

WINDOW_WORDS = 13
SUFFIXES_PER_GROUP = 150_000
# Caps the frequent-prefix table sent to tasks, per prefix length. Past the cap, groups get larger instead.
MAX_FREQUENT_PREFIXES = 1 << 22
_TEXT_BYTES_PER_ANCHOR_GROUP = 16 << 20
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: int, words: int>>, kept_text string"

# Maps each prefix length to the sorted hashes of prefixes that match too many suffixes for one group.
FrequentPrefixes = dict[int, np.ndarray]


def _encode_span(start, n_windows):
    """Pack a start position and window count into one integer. Accepts arrays or columns of 64-bit integers."""
    return start * (1 << 32) + n_windows


def _coverage_mask(words: Words, spans: pa.Array, trailing_words: int) -> np.ndarray:
    """Return a mask of the words that start a window in ``spans``, plus the ``trailing_words`` after each."""
    text_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, window_counts = np.divmod(flatten_lists(spans), 1 << 32)
    text_starts = words.first_of_text[text_idx]
    word_counts = words.count_of_text[text_idx]
    start_counts, end_counts = (
        np.bincount(
            text_starts + np.minimum(bound, word_counts), minlength=len(words) + 1
        )
        for bound in (starts, starts + window_counts + trailing_words)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_consecutive_runs(
    text_idx: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and length of each run of consecutive positions within a text."""
    run_starts, lengths = runs(text_idx, positions - np.arange(len(positions)))
    return text_idx[run_starts], positions[run_starts], lengths


def _extract_minimizers(
    batches: Iterable[pa.RecordBatch], window: int, groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizers of all windows and the spans they cover, packed into one row per group and batch.

    If a minimizer already occurs in several documents of a batch, only two occurrences go to its
    hash group, enough to detect the repeat there. The rest are flagged as confirmed (``sure``) and
    spread across groups, so a common passage does not cause skew.
    """
    length = (window + 1) // 2
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        text_idx, starts = words.windows(window)
        minimizers = sliding_min(
            hash_ngrams(words.hashes(), length), window - length + 1
        )[starts]
        run_starts, counts = runs(text_idx, minimizers)
        anchors = mix64(minimizers[run_starts])
        doc_ids = batch["doc_id"].to_numpy()[text_idx[run_starts]]
        spans = _encode_span(
            starts[run_starts] - words.first_of_text[text_idx[run_starts]], counts
        )

        order = np.lexsort([doc_ids, anchors])
        run_starts, counts = runs(anchors[order])
        is_recurring = (
            doc_ids[order[run_starts]] != doc_ids[order[run_starts + counts - 1]]
        )
        is_confirmed = np.zeros(len(anchors), bool)
        is_confirmed[
            order[concat_ranges(run_starts[is_recurring] + 1, counts[is_recurring] - 2)]
        ] = True
        group = (
            np.where(
                is_confirmed, np.arange(len(anchors)), (anchors >> 32).astype(np.int64)
            )
            % groups
        )

        order = np.argsort(group, kind="stable")
        run_starts, counts = runs(group[order])
        columns = {
            "anchors": anchors.astype(np.int32),
            "ids": doc_ids,
            "spans": spans,
            "sure": is_confirmed,
        }
        list_columns = {
            name: lists(values[order], counts) for name, values in columns.items()
        }
        yield pa.record_batch({"group": group[order[run_starts]], **list_columns})


def _find_recurring_spans(group: pa.Table) -> pa.Table:
    anchors, doc_ids, spans, is_confirmed = (
        flatten_lists(group[name]) for name in ("anchors", "ids", "spans", "sure")
    )
    order = np.argsort(anchors)
    run_starts, counts = runs(anchors[order])
    is_recurring = np.minimum.reduceat(
        doc_ids[order], run_starts
    ) != np.maximum.reduceat(doc_ids[order], run_starts)
    selected_idx = order[np.repeat(is_recurring, counts) | is_confirmed[order]]
    selected_idx = selected_idx[np.argsort(doc_ids[selected_idx])]
    return pa.table({"doc_id": doc_ids[selected_idx], "span": spans[selected_idx]})


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        text_idx, starts = words.windows(window)
        is_candidate = _coverage_mask(words, batch["spans"], 0)[starts]
        text_idx, starts, counts = _find_consecutive_runs(
            text_idx[is_candidate], starts[is_candidate]
        )
        segments = {
            "start": starts - words.first_of_text[text_idx],
            "windows": counts,
            "text": words.phrases(
                concat_ranges(starts, counts + window - 1), counts + window - 1
            ),
        }
        yield pa.record_batch(
            {**{name: batch[name].take(text_idx) for name in DOCUMENT_KEY}, **segments}
        )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find maximal runs of windows whose minimizers also occur in another document.

    Each row has the document key, ``start``, ``windows`` and ``text``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchors = texts.select("doc_id", "text").mapInArrow(
        partial(
            _extract_minimizers,
            window=window,
            groups=choose_group_count(texts, total_bytes, _TEXT_BYTES_PER_ANCHOR_GROUP),
        ),
        "group bigint, anchors array<int>, ids array<bigint>, spans array<bigint>, sure array<boolean>",
    )
    recurring_spans = anchors.groupBy("group").applyInArrow(
        _find_recurring_spans, "doc_id bigint, span bigint"
    )
    spans = reliable_checkpoint(
        recurring_spans.groupBy("doc_id").agg(collect_set("span").alias("spans"))
    )
    schema = (
        "doc_id bigint, text_hash bigint, start bigint, windows bigint, text string"
    )
    return null_safe_join(texts, spans, ["doc_id"]).mapInArrow(
        partial(_extract_segments, window=window), schema
    )


def _prefixes(
    hashes: np.ndarray, starts: np.ndarray, frequent: FrequentPrefixes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest infrequent prefix, and the indices of suffixes without one."""
    prefixes = np.zeros(len(starts), np.uint64)
    frequent_idx = np.arange(len(starts))
    for length, frequent_hashes in frequent.items():
        prefixes[frequent_idx] = keys = hash_ngrams(hashes, length)[
            starts[frequent_idx]
        ]
        frequent_idx = frequent_idx[
            np.searchsorted(frequent_hashes, keys)
            < np.searchsorted(frequent_hashes, keys, "right")
        ]
    return prefixes, frequent_idx


def _count_prefixes(
    batches: Iterable[pa.RecordBatch],
    window: int,
    length: int,
    frequent: FrequentPrefixes,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        hashes, (_, starts) = words.hashes(), words.windows(window)
        _, frequent_idx = _prefixes(hashes, starts, frequent)
        prefixes, counts = np.unique(
            hash_ngrams(hashes, length)[starts[frequent_idx]], return_counts=True
        )
        yield pa.record_batch({"prefix": prefixes.view(np.int64), "suffixes": counts})


def find_frequent_prefixes(
    texts: DataFrame, window: int, max_suffixes: int
) -> FrequentPrefixes:
    """Find prefixes that match more than ``max_suffixes`` suffixes.

    Starts with one-word prefixes and doubles the length of frequent ones each pass, up to ``window``.
    """
    frequent, length = {}, 1
    while length not in frequent:
        count_prefixes = partial(
            _count_prefixes, window=window, length=length, frequent=frequent
        )
        counts = (
            texts.select("text")
            .mapInArrow(count_prefixes, "prefix bigint, suffixes bigint")
            .groupBy("prefix")
        )
        over_limit = (
            counts.agg(F.sum("suffixes").alias("suffixes"))
            .filter(col("suffixes") > max_suffixes)
            .toArrow()
        )
        frequent[length] = np.sort(over_limit["prefix"].to_numpy().view(np.uint64))
        length = min(2 * length, window) if len(over_limit) else length
    return frequent


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch],
    window: int,
    frequent: FrequentPrefixes,
    groups: int,
) -> Iterator[pa.RecordBatch]:
    """Truncate suffixes to one window and partition them by prefix, salting frequent windows across all groups."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        text_idx, starts = words.windows(window)
        prefixes, frequent_idx = _prefixes(words.hashes(), starts, frequent)
        is_salted = np.zeros(len(starts), bool)
        is_salted[frequent_idx] = True
        prefixes[frequent_idx] += mix64(frequent_idx.astype(np.uint64))
        group = (prefixes % groups).astype(np.int64)
        order = np.argsort(group, kind="stable")
        text_idx, starts = text_idx[order], starts[order]
        run_starts, counts = runs(group[order])
        leaves = {
            "stretch": batch["stretch"].take(text_idx),
            "offset": (starts - words.first_of_text[text_idx]).astype(np.int32),
            "doc_id": batch["first_id"].take(text_idx),
            "split": is_salted[order],
        }
        labels = words.phrases(
            (starts[:, None] + np.arange(window)).ravel(), counts * window
        )
        # Path labels dominate this shuffle, and Spark's own codec compresses short words poorly.
        labels = pa.array(
            [zstandard.compress(text.as_buffer(), 1) for text in labels], pa.binary()
        )
        list_columns = {name: lists(values, counts) for name, values in leaves.items()}
        yield pa.record_batch(
            {"group": group[order[run_starts]], "labels": labels, **list_columns}
        )


def find_deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree level by level from a matrix with one row of symbols per suffix.

    Each node's suffixes branch on their next symbol, and a branch with a single suffix ends as a leaf.
    Returns the indices of the suffixes under last-level internal nodes, and the node id of each.
    """
    suffix_idx = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for symbols in suffixes.T:
        _, nodes, leaf_counts = np.unique(
            nodes << 32 | symbols[suffix_idx], return_inverse=True, return_counts=True
        )
        is_internal = leaf_counts[nodes] > 1
        suffix_idx = suffix_idx[is_internal]
        nodes = nodes[is_internal]
    return suffix_idx, nodes


def _search_subtrees(group: pa.Table, window: int) -> pa.Table:
    """Return leaves whose window occurs in an earlier document, plus all salted leaves with their path labels."""
    words = Words.of(
        pa.array(
            list(map(zstandard.decompress, group["labels"].to_pylist())), pa.string()
        )
    )
    segment_ids, offsets, doc_ids, is_salted = (
        flatten_lists(group[name]) for name in ("stretch", "offset", "doc_id", "split")
    )
    suffix_idx, nodes = find_deep_nodes(words.symbols().reshape(-1, window))
    min_id_by_node = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_id_by_node, nodes, doc_ids[suffix_idx])
    first_ids = doc_ids.copy()
    first_ids[suffix_idx] = min_id_by_node[nodes]
    output_idx = np.flatnonzero((first_ids < doc_ids) | is_salted)
    labels = words.phrases(
        concat_ranges(output_idx * window, is_salted[output_idx] * window),
        is_salted[output_idx] * window,
    )
    leaves = {
        "stretch": segment_ids,
        "offset": offsets,
        "doc_id": doc_ids,
        "first_id": first_ids,
    }
    return pa.table(
        {
            **{name: values[output_idx] for name, values in leaves.items()},
            "label": labels,
        }
    )


def _find_repeated_suffixes(
    segments: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return the segment id (``stretch``) and ``offset`` of windows seen before the segment's first document."""

    def search_group(group: pa.Table) -> pa.Table:
        return _search_subtrees(group, window)

    n_suffixes = segments.agg(F.sum("windows")).first()[0] or 0
    frequent = find_frequent_prefixes(
        segments, window, max(group_suffixes // 4, n_suffixes // MAX_FREQUENT_PREFIXES)
    )
    groups = choose_group_count(segments, n_suffixes, group_suffixes)
    partitioned = segments.select("stretch", "first_id", "text").mapInArrow(
        partial(_partition_suffixes, window=window, frequent=frequent, groups=groups),
        "group bigint, labels binary, "
        "stretch array<bigint>, offset array<int>, doc_id array<bigint>, split array<boolean>",
    )
    schema = "stretch bigint, offset int, doc_id bigint, first_id bigint, label string"
    leaves = reliable_checkpoint(
        partitioned.groupBy("group").applyInArrow(search_group, schema)
    )
    salted_leaves = leaves.filter("label <> ''")
    first_id_by_label = salted_leaves.groupBy("label").agg(
        F.min("first_id").alias("first_id")
    )
    merged_leaves = null_safe_join(
        salted_leaves.drop("first_id"), first_id_by_label, ["label"]
    )
    return (
        leaves.filter("label = ''")
        .unionByName(merged_leaves.filter("first_id < doc_id"))
        .select("stretch", "offset")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return, per affected document, the ``spans`` of windows that also occur in an earlier document."""
    candidates = reliable_checkpoint(
        _find_candidate_segments(texts, window).withColumn(
            "digest", unhex(sha2("text", 256))
        )
    )
    unique_segments = candidates.groupBy("digest", "text", "windows").agg(
        F.min("doc_id").alias("first_id")
    )
    unique_segments = reliable_checkpoint(
        unique_segments.withColumn("stretch", monotonically_increasing_id())
    )
    repeated = _find_repeated_suffixes(unique_segments, window, group_suffixes)
    repeated = repeated.groupBy("stretch").agg(collect_list("offset").alias("offsets"))
    segment_matches = null_safe_join(
        unique_segments.select("digest", "stretch", "first_id"),
        repeated,
        ["stretch"],
        "left",
    )
    start = col("start")
    spans = when(
        col("doc_id") > col("first_id"), array(_encode_span(start, col("windows")))
    )
    spans = spans.otherwise(
        transform("offsets", lambda offset: _encode_span(start + offset, 1))
    )
    doc_matches = null_safe_join(candidates.drop("text"), segment_matches, ["digest"])
    return doc_matches.groupBy(*DOCUMENT_KEY).agg(
        flatten(collect_set(spans)).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    words = Words.of(texts)
    is_removed = _coverage_mask(words, spans, window - 1)
    text_idx = np.repeat(np.arange(len(texts)), words.count_of_text)
    n_removed = np.bincount(text_idx[is_removed], minlength=len(texts))
    text_idx, starts, lengths = _find_consecutive_runs(
        text_idx[is_removed], np.flatnonzero(is_removed)
    )
    span_fields = [
        (starts - words.first_of_text[text_idx]).astype(np.int32),
        lengths.astype(np.int32),
    ]
    removed = lists(
        pa.StructArray.from_arrays(span_fields, ["start", "words"]),
        np.bincount(text_idx, minlength=len(texts)),
    )
    kept_text = words.phrases(
        np.flatnonzero(~is_removed), words.count_of_text - n_removed
    )
    result = {
        "n_words": words.count_of_text,
        "n_removed": n_removed,
        "removed": removed,
        "kept_text": kept_text,
    }
    return pa.record_batch(result).to_struct_array()


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal spans with zero-based word offsets) and
    ``kept_text`` (the remaining words joined by single spaces). Words are split on ASCII whitespace
    and compared exactly. Windows are matched against the original input, and passages that repeat
    only within one document are kept.

    Null or blank text has no words and produces an empty string. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from
    matching: they lose no words and cause no removals. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must hold a word at least")
    spans = reliable_checkpoint(
        _find_repeated_spans(
            select_keyed_texts(docs, id_col, text_col).dropna(), window, group_suffixes
        )
    )
    remove_spans_udf = batched_text_udf(
        partial(_remove_spans, window=window), _RESULT_SCHEMA
    )
    result_col = unique_name("result")

    def build_result_columns(matched: Column) -> dict[str, Column]:
        return {result_col: remove_spans_udf(column(text_col), matched["spans"])}

    joined = join_results(
        docs, spans, document_key(id_col, text_col), build_result_columns
    )
    return joined.withColumns(
        {
            field: col(result_col)[field]
            for field in joined.schema[result_col].dataType.names
        }
    ).drop(result_col)
