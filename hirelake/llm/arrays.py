"""NumPy views of Arrow text columns, for the work inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays are many times larger than their text, so batches are taken this many bytes at a time.
SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + count - 1``, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger item is a slice of its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` is of bounded size. No text is cut."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_text_slices(batch["text"], limit))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``."""
    offsets = pa.array(offsets).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists in a column."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one (the finaliser of SplitMix64)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    numbers = sliding_uint64(data)
    hashes = mix64(
        numbers[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, counts)
    place = 8 * concat_ranges(1, counts)
    tails = (
        numbers[starts[owner] + place]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - place, 8)]
    )
    tails = mix64(tails + place.astype(np.uint64) * 0x9E3779B97F4A7C15)
    hashes[longer] += np.add.reduceat(tails, counts_to_offsets(counts)[:-1])
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive hashes."""
    grams = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for place in range(length):
        grams *= 0x9E3779B97F4A7C15
        grams += hashes[place : place + len(grams)]
    return mix64(grams)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, in logarithmically many passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class Words:
    """The words of some texts, numbered through. In ``data`` each is followed by one space."""

    data: np.ndarray
    offsets: np.ndarray
    first_of_text: np.ndarray
    count_of_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, bounds = to_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(
            data.tobytes().translate(
                bytes.maketrans(separators, b" " * len(separators))
            ),
            np.uint8,
        )
        inside = data != _SPACE
        closing = np.zeros(len(data), bool)
        closing[1:] = inside[:-1] & ~inside[1:]
        firsts = np.searchsorted(np.flatnonzero(closing), bounds)
        data = data[inside | closing]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]),
            firsts[:-1],
            np.diff(firsts),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.offsets[:-1], np.diff(self.offsets) - 1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of each ``length`` consecutive words within one text."""
        counts = np.maximum(self.count_of_text - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first_of_text, counts
        )

    def symbols(self) -> np.ndarray:
        """Small numbers that are equal exactly where the words are."""
        return (
            from_utf8_buffers(self.data, self.offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def phrases(self, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The chosen words joined by single spaces, ``counts`` of them to a phrase."""
        data, offsets = to_utf8_buffers(
            from_utf8_buffers(self.data, self.offsets).take(chosen)
        )
        return pc.ascii_rtrim(
            from_utf8_buffers(data, offsets[counts_to_offsets(counts)]), " "
        )
