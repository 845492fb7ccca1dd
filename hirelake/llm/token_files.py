"""Read and write binary files of token IDs, bit-packed to the minimum width for the vocabulary.

A dataset is a folder of ``.tokens`` files, sorted by ascending document ID, and a Parquet
``manifest`` that lists them and is written last. All integers in a file are little-endian::

    blocks   one per document: its token IDs at a fixed bit width, least significant bit first
    index    four int64 per block: document ID, ID validity flag, byte offset, token count
    trailer  int64 block count, int64 bits per token ID, the eight magic bytes "TOKBITS1"

Any token's location can be computed from its block's offset, and a range is unpacked in one step.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from hirelake.llm.arrays import (
    sliding_uint64,
    lists,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
    split_batches,
    from_utf8_buffers,
)
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    frugally,
    choose_group_count,
    select_keyed_texts,
)
from hirelake.llm.tokenizing import Encoder
from hirelake.sources.files import Location

_MAGIC = b"TOKBITS1"
_TRAILER_FORMAT = "<qq8s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "<i8"), ("offset", "<i8"), ("tokens", "<i8")]
)
_TOKENS_PER_BATCH = 1 << 19
_TOKENS_PER_READER = 1 << 24


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` of each ID contiguously, padding the result to a byte boundary."""
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, bit_offsets: np.ndarray, bits: int) -> np.ndarray:
    """Unpack the IDs at the given bit offsets."""
    windows = sliding_uint64(np.frombuffer(data, np.uint8))[bit_offsets >> 3]
    return (windows >> (bit_offsets & 7).astype(np.uint8) & (1 << bits) - 1).astype(
        np.uint32
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri({"file": rest, "s3a": f"s3:{rest}"}.get(scheme, uri))


class TokenFile:
    """Random-access token file reader, usable without Spark. Loads the index, then reads only requested ranges."""

    def __init__(self, uri: str):
        self._files, self._path = _resolve_filesystem(uri)
        trailer_offset = self._files.get_file_info(self._path).size - struct.calcsize(
            _TRAILER_FORMAT
        )
        num_blocks, self.bits, magic = struct.unpack(
            _TRAILER_FORMAT,
            self._read(trailer_offset, struct.calcsize(_TRAILER_FORMAT)),
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        self.index = np.frombuffer(
            self._read(
                trailer_offset - num_blocks * _INDEX_ENTRY_DTYPE.itemsize,
                num_blocks * _INDEX_ENTRY_DTYPE.itemsize,
            ),
            _INDEX_ENTRY_DTYPE,
        )
        self.starts = counts_to_offsets(self.index["tokens"])

    def _read(self, offset: int, size: int) -> bytes:
        with self._files.open_input_file(self._path) as file:
            return file.read_at(size, offset)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token IDs at positions ``[start, stop)``, counted across all documents in the file."""
        start = max(start, 0)
        stop = min(stop, self.starts[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first_block, last_block = (
            np.searchsorted(self.starts, [start, stop - 1], "right") - 1
        )
        bounds = np.clip(self.starts[first_block : last_block + 2], start, stop)
        counts = np.diff(bounds)
        positions = concat_ranges(
            bounds[:-1] - self.starts[first_block : last_block + 1], counts
        )
        bit_offsets = (
            np.repeat(self.index["offset"][first_block : last_block + 1] * 8, counts)
            + positions * self.bits
        )
        start_byte = int(bit_offsets[0]) // 8
        end_byte = (int(bit_offsets[-1]) + self.bits + 7) // 8
        return unpack_ids(
            self._read(start_byte, end_byte - start_byte),
            bit_offsets - start_byte * 8,
            self.bits,
        )

    def document(self, block_index: int) -> np.ndarray:
        return self.tokens(self.starts[block_index], self.starts[block_index + 1])


def _write_file(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    definition: str,
    bits: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to a temporary file and rename it on completion, so task retries are idempotent."""
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(definition)
    index_chunks = []
    filename = f"part-{TaskContext.get().partitionId():08}.tokens"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{filename}.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            ids, bounds = encoder.encode(batch["text"])
            packed = [
                pack_ids(np.append(ids[start:end], end_id), bits)
                for start, end in zip(bounds, bounds[1:])
            ]
            index_entries = np.empty(len(batch), _INDEX_ENTRY_DTYPE)
            index_entries["doc_id"], index_entries["has_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            index_entries["offset"] = (
                file.tell() + counts_to_offsets(list(map(len, packed)))[:-1]
            )
            index_entries["tokens"] = np.diff(bounds) + 1
            file.write(b"".join(packed))
            index_chunks.append(index_entries)
        index_entries = np.concatenate(index_chunks)
        file.write(
            index_entries.tobytes()
            + struct.pack(_TRAILER_FORMAT, len(index_entries), bits, _MAGIC)
        )
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "file": [filename],
            "documents": [len(index_entries)],
            "tokens": [index_entries["tokens"].sum()],
        }
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document in full, append ``end_id`` and write the dataset to a new folder.

    The folder must be on a filesystem that all executors can access through Arrow. The tokenizer file
    is needed only on the driver. Null or empty text is stored as ``end_id`` alone. Null document IDs
    sort first. Duplicate rows and rows that share an ID each get a block, in an order determined by
    their text. Other columns are ignored, and empty input produces an empty manifest.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(
        end_id, 1, *Tokenizer.from_str(definition).get_vocab().values()
    ).bit_length()
    if end_id < 0 or bits > 31:
        raise ValueError("token ids must lie between 0 and 2**31 - 1")
    folder = Location(docs.sparkSession, path).create_folder()
    sorted_docs = (
        select_keyed_texts(docs, id_col, text_col)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    write_partition = partial(
        _write_file, folder=folder, definition=definition, bits=bits, end_id=end_id
    )
    with frugally(docs.sparkSession):
        sorted_docs.mapInArrow(
            write_partition, "file string, documents bigint, tokens bigint"
        ).write.parquet(f"{folder}/manifest")


def _ids_to_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return from_utf8_buffers(
        ids.astype("<i4").view(np.uint8), 4 * counts_to_offsets(counts)
    ).view(pa.binary())


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file = TokenFile(f"{folder}/{manifest_entry['file']}")
        for rows in iter_slices(file.index["tokens"], _TOKENS_PER_BATCH):
            index_entries = file.index[rows]
            ids = file.tokens(file.starts[rows.start], file.starts[rows.stop])
            columns = {
                "doc_id": pa.array(
                    index_entries["doc_id"].copy(), mask=index_entries["has_id"] == 0
                ),
                "start": manifest_entry["start"] + file.starts[rows],
                "n_tokens": index_entries["tokens"].copy(),
                "ids": (_ids_to_bytes if as_bytes else lists)(
                    ids.view(np.int32), index_entries["tokens"]
                ),
            }
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (token offset across all files), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``as_bytes`` is set.
    """
    folder = Location(spark, path).uri()
    manifest = spark.read.parquet(f"{folder}/manifest")
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    num_partitions = choose_group_count(
        manifest, manifest.agg(F.sum("tokens")).first()[0] or 0, _TOKENS_PER_READER
    )
    files = manifest.select("file", start_offset.alias("start")).repartition(
        num_partitions
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return files.mapInArrow(
        partial(_read_files, folder=folder, as_bytes=as_bytes), schema
    )
