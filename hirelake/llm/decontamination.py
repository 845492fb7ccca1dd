"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

A tile is a run of tokens shared by a benchmark item and a document; tiles never overlap on either
side. An item counts as leaked when tiles cover enough of it. Tiles may appear in any order, so
reordered or interrupted copies are also detected.

A single scan uses a bounded Bloom filter of the benchmark's seeds (n-gram hashes) to reduce each
document to a candidate excerpt. Excerpts are joined to items on seed, and the resulting pairs are tiled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from hirelake.llm.arrays import (
    Words,
    hash_ngrams,
    lists,
    concat_ranges,
    runs,
    split_batches,
)
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    select_keyed_texts,
    project,
    reliable_checkpoint,
    unique_name,
    join_results,
)
from hirelake.operators.relational import null_safe_join

MIN_TILE_TOKENS = 4
MIN_COVERAGE = 0.5
_ASCII_DELIMITERS = bytes(code for code in range(128) if not chr(code).isalnum())
# In scripts without spaces, each character is a token. Non-ASCII punctuation and symbols are delimiters.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
# Cap the Bloom filter at 32 MB. A larger benchmark only sends more false positives to the join.
_BLOOM_FILTER_WORD_RANGE = range(1 << 16, 1 << 22)
_BASE, _MODULUS = 1_000_000_007, (1 << 61) - 1
_TILES_SCHEMA = "array<struct<item_start: int, document_start: int, length: int>>"


class Tile(NamedTuple):
    item_start: int
    document_start: int
    length: int


class _TokenSequence:
    """Token ids for one side of a tiling, where 0 marks a token as unavailable for new tiles."""

    def __init__(self, symbols: list[int]):
        self.symbols = symbols
        self._prefixes = list(
            accumulate(
                symbols,
                lambda acc, symbol: (acc * _BASE + symbol) % _MODULUS,
                initial=0,
            )
        )

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the Karp-Rabin rolling hash and start index of each window with no marked tokens."""
        shift = pow(_BASE, length, _MODULUS)
        unmarked_run = 0
        for end, symbol in enumerate(self.symbols, 1):
            unmarked_run = unmarked_run + 1 if symbol else 0
            if unmarked_run >= length:
                yield (
                    self._prefixes[end] - self._prefixes[end - length] * shift
                ) % _MODULUS, end - length

    def window(self, start: int, length: int) -> list[int]:
        return self.symbols[start : start + length]

    def mark(self, start: int, length: int) -> None:
        self.symbols[start : start + length] = [0] * length


def _matches(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Match each unmarked item window to the first identical unmarked document window, if any."""
    starts_by_hash = defaultdict(deque)
    for window_hash, start in document.free_windows(length):
        starts_by_hash[window_hash].append(start)
    for window_hash, start in list(item.free_windows(length)):
        candidates, tokens = starts_by_hash.get(window_hash), item.window(start, length)
        while candidates and not all(document.window(candidates[0], length)):
            candidates.popleft()
        if candidates and all(tokens):
            matching_starts = (
                pos for pos in candidates if document.window(pos, length) == tokens
            )
            if (document_start := next(matching_starts, None)) is not None:
                yield Tile(start, document_start, length)


def greedy_string_tiling(
    item: Sequence[str], document: Sequence[str | None], min_tile: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked matches, down to ``min_tile`` tokens. Ties go to the earliest match."""
    token_ids = {token: token_id for token_id, token in enumerate(item, 1)}
    pattern, text = (
        _TokenSequence([token_ids.get(token, 0) for token in tokens])
        for tokens in (item, document)
    )
    tiles = []
    upper_bound = min(len(item), len(document)) + 1
    while True:
        longest = min_tile - 1
        while longest + 1 < upper_bound:
            length = (longest + upper_bound) // 2
            longest, upper_bound = (
                (length, upper_bound)
                if any(_matches(pattern, text, length))
                else (longest, length)
            )
        if longest < min_tile:
            return tiles
        for tile in _matches(pattern, text, longest):
            pattern.mark(tile.item_start, longest)
            text.mark(tile.document_start, longest)
            tiles.append(tile)
        upper_bound = longest


def _extract_seeds(
    texts: pa.Array, min_tile: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens, plus the text index, start index and hash of each n-gram of ``min_tile`` tokens."""
    tokens = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
        ),
        _ASCII_DELIMITERS,
    )
    text_indices, starts = tokens.windows(min_tile)
    return (
        tokens,
        text_indices,
        starts,
        hash_ngrams(tokens.hashes(), min_tile)[starts].view(np.int64),
    )


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens, text_indices, _, seeds = _extract_seeds(batch["text"], min_tile)
        normalized_texts = tokens.phrases(np.arange(len(tokens)), tokens.count_of_text)
        seeds = lists(seeds, np.bincount(text_indices, minlength=len(batch)))
        yield pa.record_batch(
            {"item_id": batch["item_id"], "tokens": normalized_texts, "seeds": seeds}
        )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    seeds = items.select(explode("seeds").alias("seed"))
    num_words = min(
        max(1 << (4 * seeds.count()).bit_length(), _BLOOM_FILTER_WORD_RANGE.start),
        _BLOOM_FILTER_WORD_RANGE.stop,
    )
    bitmask = expr(
        "shiftleft(1L, int(shiftright(seed, 32) & 63)) | shiftleft(1L, int(shiftright(seed, 40) & 63))"
    )
    nonzero_words = (
        seeds.groupBy(col("seed").bitwiseAND(num_words - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words


def _extract_candidate_excerpts(
    batches: Iterable[pa.RecordBatch], seed_filter: np.ndarray, min_tile: int
) -> Iterator[pa.RecordBatch]:
    """For each document with Bloom filter hits, emit those seeds, the tokens they cover and the token positions."""
    for batch in split_batches(batches):
        tokens, text_indices, starts, seeds = _extract_seeds(batch["text"], min_tile)
        filter_words = seed_filter[seeds & (len(seed_filter) - 1)]
        hits = np.flatnonzero(
            (filter_words >> (seeds >> 32 & 63))
            & (filter_words >> (seeds >> 40 & 63))
            & 1
        )
        run_starts, seed_counts = runs(text_indices[hits])
        row_indices = text_indices[hits[run_starts]]
        covered = np.unique(concat_ranges(starts[hits], np.full(len(hits), min_tile)))
        counts = np.diff(
            np.searchsorted(covered, tokens.first_of_text[row_indices]),
            append=len(covered),
        )
        excerpt = {
            "seeds": lists(seeds[hits], seed_counts),
            "excerpt": tokens.phrases(covered, counts),
            "places": lists(
                (covered - np.repeat(tokens.first_of_text[row_indices], counts)).astype(
                    np.int32
                ),
                counts,
            ),
        }
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                **excerpt,
            }
        )


def _select_join_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys for each item (prefix filtering).

    Seeds with the highest document frequency are skipped while their combined coverage stays below
    ``min_coverage``. This keeps common phrases from generating candidate pairs without missing any leaks.
    """

    def prune_seeds(seeds: list[dict], size: int) -> list[int]:
        covered = set()
        for num_skipped, seed in enumerate(seeds):
            covered.update(range(seed["pos"], seed["pos"] + min_tile))
            if len(covered) / size >= min_coverage:
                return list({seed["seed"] for seed in seeds[num_skipped:]})
        return []

    @arrow_udf("array<bigint>")
    def prune_seeds_udf(seed_lists: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            [
                prune_seeds(seeds.as_py(), size.as_py())
                for seeds, size in zip(seed_lists, sizes)
            ],
            pa.list_(pa.int64()),
        )

    item_seeds = items.select("item", "size", posexplode("seeds").alias("pos", "seed"))
    seed_frequencies = null_safe_join(
        item_seeds, doc_seeds.groupBy("seed").count(), ["seed"]
    )
    seeds_by_frequency = sort_array(
        collect_list(struct("count", "pos", "seed")), asc=False
    )
    ranked = seed_frequencies.groupBy("item", "size").agg(
        seeds_by_frequency.alias("seeds")
    )
    return ranked.select(
        "item", explode(prune_seeds_udf("seeds", "size")).alias("seed")
    )


def _tile_excerpt(
    item: str, excerpt: str, positions: list[int], min_tile: int
) -> list[Tile]:
    """Tile an excerpt without matching across its gaps, and map tile offsets back to the full document."""
    tokens, doc_positions = [], []
    for token, position in zip(excerpt.split(" "), positions):
        if doc_positions and doc_positions[-1] != position - 1:
            tokens.append(None)
            doc_positions.append(None)
        tokens.append(token)
        doc_positions.append(position)
    tiles = greedy_string_tiling(item.split(" "), tokens, min_tile)
    return [
        tile._replace(document_start=doc_positions[tile.document_start])
        for tile in tiles
    ]


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile: int = MIN_TILE_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item's tokens.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``tiles``, with
    zero-based token offsets. Tokens are lowercased runs of letters and digits. Null or empty texts,
    items shorter than ``min_tile`` tokens and empty inputs produce no matches. Null ids are treated
    as regular values. Duplicate documents are reported once, and items with identical tokens are
    deduplicated, keeping the lowest id.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )

    @arrow_udf(_TILES_SCHEMA)
    def tile_udf(items: pa.Array, excerpts: pa.Array, positions: pa.Array) -> pa.Array:
        tiles = [
            _tile_excerpt(*(value.as_py() for value in row), min_tile)
            for row in zip(items, excerpts, positions)
        ]
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
        )

    items = project(
        benchmark,
        item_id=column(item_id_col).cast("bigint"),
        text=column(item_text_col),
    )
    extract_seeds = partial(_extract_item_seeds, min_tile=min_tile)
    items = items.mapInArrow(
        extract_seeds, "item_id bigint, tokens string, seeds array<bigint>"
    )
    items = (
        items.filter("size(seeds) > 0")
        .groupBy("tokens", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = reliable_checkpoint(
        items.withColumns(
            {"item": unhex(sha2("tokens", 256)), "size": F.size("seeds") + min_tile - 1}
        )
    )

    extract_excerpts = partial(
        _extract_candidate_excerpts,
        seed_filter=_build_bloom_filter(items),
        min_tile=min_tile,
    )
    schema = "doc_id bigint, text_hash bigint, seeds array<bigint>, excerpt string, places array<int>"
    excerpts = reliable_checkpoint(
        select_keyed_texts(docs, id_col, text_col)
        .mapInArrow(extract_excerpts, schema)
        .distinct()
    )
    doc_seeds = excerpts.select(
        *DOCUMENT_KEY, explode(array_distinct("seeds")).alias("seed")
    )
    pairs = (
        null_safe_join(
            doc_seeds,
            _select_join_seeds(items, doc_seeds, min_tile, min_coverage),
            ["seed"],
        )
        .drop("seed")
        .distinct()
    )
    pairs = null_safe_join(
        null_safe_join(pairs, items.drop("seeds"), ["item"]),
        excerpts.drop("seeds"),
        DOCUMENT_KEY,
    )
    tiled = reliable_checkpoint(
        pairs.select(
            *DOCUMENT_KEY,
            "item_id",
            "size",
            tile_udf("tokens", "excerpt", "places").alias("tiles"),
        )
    )
    coverage = aggregate(
        "tiles.length", lit(0), lambda acc, length: acc + length
    ) / col("size")
    return tiled.filter(coverage >= min_coverage).select(
        *DOCUMENT_KEY, "item_id", coverage.alias("coverage"), "tiles"
    )


def _summarize_leaks(leaks: DataFrame) -> DataFrame:
    return leaks.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("leaked_items"),
        F.max("coverage").alias("coverage"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
    )


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``contaminated``, ``leaked_items``, and the ``coverage`` and ``item_id`` of the highest-coverage item.

    Ties go to the lowest item id. Uncontaminated rows get false, 0, 0 and null, respectively.
    """

    def build_flag_columns(leak: Column) -> dict[str, Column]:
        metrics = {
            name: coalesce(leak[name], lit(0)) for name in ("leaked_items", "coverage")
        }
        return {"contaminated": leak.isNotNull(), **metrics, "item_id": leak["item_id"]}

    return join_results(
        docs,
        reliable_checkpoint(_summarize_leaks(leaks)),
        document_key(id_col, text_col),
        build_flag_columns,
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, leaving the other rows unchanged."""
    contaminated_keys = reliable_checkpoint(leaks.select(*DOCUMENT_KEY).distinct())
    is_clean_col = unique_name("clean")
    flagged = join_results(
        docs,
        contaminated_keys,
        document_key(id_col, text_col),
        lambda leak: {is_clean_col: leak.isNull()},
    )
    return flagged.filter(is_clean_col).drop(is_clean_col)
