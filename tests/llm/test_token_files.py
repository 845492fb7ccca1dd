import os
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.token_files import (
    TokenFile,
    pack_ids,
    read_token_files,
    unpack_ids,
    write_token_files,
)
from hirelake.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "7",
    "é",
    "😀",
    "!",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31])
def test_bit_packing_uses_minimum_bytes_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=100), (1 << bits) - 1
    )
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    )
    assert unpack_ids(packed, np.arange(101) * bits, bits).tolist() == ids.tolist()


def test_files_round_trip_in_id_order_with_random_access(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i, prose(i, i)) for i in range(80))]
    path, eos_id = tmp_path / "a b", 70_000
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(make_texts_df(spark, rows)),
            str(path),
            tokenizer_file(),
            eos_id,
        )
    stored_rows = collect_tuples(read_token_files(spark, str(path)).orderBy("start"))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, eos_id)) for doc_id, text in rows
    ]
    assert sorted(
        ((doc_id, ids) for doc_id, _, _, ids in stored_rows), key=repr
    ) == sorted(expected, key=repr)
    doc_ids, starts, counts, _ = zip(*stored_rows)
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == list(accumulate(counts[:-1], initial=0))

    files = [TokenFile(str(file)) for file in sorted(path.glob("*.tokens"))]
    first_file_tokens = [token for *_, ids in stored_rows for token in ids][
        : files[0].starts[-1]
    ]
    assert len(files) > 1 and {file.bits for file in files} == {17}
    assert tuple(files[0].document(1)) == stored_rows[1][3]
    for start, stop in [
        (0, 1),
        (5, 5),
        (3, 70_001),
        (len(first_file_tokens) - 40, len(first_file_tokens) + 9),
    ]:
        assert files[0].tokens(start, stop).tolist() == first_file_tokens[start:stop]
    with pytest.raises(FileExistsError):
        write_token_files(
            make_texts_df(spark, rows), str(path), tokenizer_file(), eos_id
        )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        make_texts_df(spark, []), str(tmp_path / "none"), tokenizer_file(), 2
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_rejects_truncated_file(tmp_path):
    (tmp_path / "cut.tokens").write_bytes(pack_ids(np.arange(99), 16))
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(str(tmp_path / "cut.tokens"))


def test_packed_tokens_query_matches_per_document_encoding(spark, small_tables):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    start = 0
    for doc_id, text in sorted(
        collect_tuples(
            queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                crc32(b"".join(token.to_bytes(4, "little") for token in ids)),
            )
        )
        start += len(ids)
    assert_rows(
        queries.packed_tokens(spark, small_tables),
        "doc_id start n_tokens ids_crc32",
        expected,
    )
