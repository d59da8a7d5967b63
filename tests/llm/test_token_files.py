import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, spark_options
from tickweave.llm.encoding import Encoder
from tickweave.llm.queries import token_file_export
from tickweave.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_files,
    write_token_files,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "the",
    "É",
    "7",
    "!",
    "中",
    "<|endoftext|>",
]


def vocabulary(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encoder = Encoder.from_file(vocabulary(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_same_token_ids(texts):
        ((_, token_ids, offsets),) = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(16, pad_id=9, tokens_per_file=300),
        PackingConfig(4096, pad_id=70_000),
    ],
)
def test_edge_case_rows_round_trip_exactly(spark, folder, encode, packing):
    rows = [(200 - n, generate_text(n, n) + "!") for n in range(60)] + edge_case_rows()
    with spark_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(create_documents_df(spark, rows)),
            folder / "é t",
            vocabulary(),
            packing,
        )
    actual = collect_rows(read_token_files(folder / "é t").orderBy("start"))
    assert_same_rows(
        [(doc_id, token_ids) for doc_id, _, token_ids in actual],
        [(doc_id, encode(text)) for doc_id, text in rows],
    )
    assert [row[0] for row in actual] == sorted(
        row[0] for row in rows if row[0] is not None
    ) + [None, None]
    assert [row[1] for row in actual] == np.cumsum(
        [0] + [len(row[2]) for row in actual[:-1]]
    ).tolist()

    token_files = [
        TokenFile(path.as_uri())
        for path in sorted(Path(folder.uri, "é t").glob("*.arrow"))
    ]
    sequences = [
        token_file[index]
        for token_file in token_files
        for index in range(len(token_file))
    ]
    assert len(token_files) > 1 and {
        (len(token_ids), len(mask)) for token_ids, mask in sequences
    } == {(packing.sequence_length,) * 2}
    token_ids = np.concatenate([token_ids for token_ids, _ in sequences])
    mask = np.concatenate([mask for _, mask in sequences])
    assert token_ids[mask].tolist() == [token for row in actual for token in row[2]]
    assert set(token_ids[~mask].tolist()) == {packing.pad_id}


def test_sequence_reads_are_zero_copy(spark, folder):
    write_token_files(
        create_documents_df(spark, [(1, generate_text(1, 20_000))]),
        folder,
        vocabulary(),
    )
    (path,) = Path(folder.uri).glob("*.arrow")
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(str(path))
    assert not token_file[len(token_file) // 2][0].flags.owndata
    assert pa.total_allocated_bytes() - allocated_before < path.stat().st_size / 20
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), folder, vocabulary())


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(token_file_export(spark, sample_dir), expected)


def test_empty_table_returns_no_rows(spark, folder):
    write_token_files(create_documents_df(spark, []), folder, vocabulary())
    assert read_token_files(folder).collect() == []
