"""Store token IDs as Arrow IPC files that a training job can memory-map for zero-copy random access.

Documents are concatenated in ``doc_id`` order, each followed by an end-of-document token, and split into fixed-length
sequences. Each row of a file is one sequence:

* ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file.
* ``documents``: the ``doc_id`` and ``n_tokens`` of each document that starts in this sequence.

No document spans two files. The ``manifest`` Parquet table in the same folder lists the files and their sizes, and is
complete only after all files are written. Tasks write through PyArrow, which must be able to access the folder.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tickweave.folders import Location
from tickweave.llm.encoding import Encoder
from tickweave.llm.frames import text_or_empty, with_exclusive_prefix_sum
from tickweave.llm.words import (
    to_list_array,
    to_struct_array,
    chunk_batches,
    lengths_to_offsets,
)
from tickweave.session import get_shuffle_partitions

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"

# Each distinct word is encoded once per chunk, so larger chunks benefit more from repeated words.
_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Token file layout. A task rolls over to a new file once the current one reaches ``tokens_per_file``."""

    sequence_length: int = 2048
    end_id: int = 0
    pad_id: int = 0
    tokens_per_file: int = 2**27


def write_token_files(
    docs_df: DataFrame,
    folder: Location,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
) -> None:
    """Tokenize ``docs_df`` (doc_id, text) with a ``tokenizers`` library file and write to a new or empty ``folder``.

    The tokenizer is loaded on the driver and broadcast, with its truncation and padding settings disabled. Null or
    empty text produces only the end-of-document token, and long text spans as many sequences as needed. Null IDs sort
    last, ties on ID are broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces an empty manifest.

    Each file is renamed to its final name only when complete, and a retried task rewrites the same files.
    """
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty.")
    encoder = Encoder.from_file(tokenizer_file, max(config.end_id, config.pad_id))
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(vars(encoder))
    uri = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = _tokenize_batches(
            batches, Encoder(**broadcast_encoder.value), config
        )
        for file_idx, first_chunk in zip(count(), encoded_chunks):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_idx:05d}.arrow"
            )
            yield _write_file(
                uri,
                file_name,
                _pack_sequences(chain([first_chunk], encoded_chunks), config),
            )

    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    keyed_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumn("tie", xxhash64("text"))
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    (folder / "manifest").save(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def read_token_files(folder: Location) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset) and its token ``ids``."""

    def build_ids_column(documents: list[np.ndarray]) -> dict:
        return {
            "ids": pa.array(
                [document.astype(np.int32) for document in documents],
                pa.list_(pa.int32()),
            )
        }

    return _scan_token_files(folder, build_ids_column, "ids array<int>")


def checksum_token_files(folder: Location) -> DataFrame:
    """Like ``read_token_files``, but return ``n_tokens`` and ``ids_crc32`` (CRC-32 of the little-endian uint32 IDs)."""

    def compute_checksums(documents: list[np.ndarray]) -> dict:
        return {
            "n_tokens": pa.array(map(len, documents), pa.int64()),
            "ids_crc32": pa.array(
                [zlib.crc32(document.astype("<u4")) for document in documents],
                pa.int64(),
            ),
        }

    return _scan_token_files(folder, compute_checksums, "n_tokens long, ids_crc32 long")


class TokenFile:
    """Random access to the sequences in a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        self._batches = list(_batches(uri))
        self._bounds = lengths_to_offsets([batch.num_rows for batch in self._batches])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask."""
        index = range(len(self))[index]
        batch_idx = np.searchsorted(self._bounds, index, side="right") - 1
        batch = self._batches[batch_idx]
        row_idx = index - self._bounds[batch_idx]
        return (
            batch["input_ids"][row_idx].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row_idx].values,
        )


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[tuple]:
    """Yield (document IDs, token IDs, offsets) per chunk, appending an end-of-document token to each document."""
    for chunk in chunk_batches(batches, min(_CHUNK_BYTES, config.tokens_per_file)):
        for row_slice, token_ids, offsets in encoder.encode(chunk["text"]):
            yield chunk["doc_id"][row_slice], np.insert(
                token_ids, offsets[1:], config.end_id
            ), offsets + np.arange(len(offsets))


def _pack_sequences(
    encoded_chunks: Iterator[tuple], config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Pack chunks into sequences until a file is full. Leftover tokens are buffered for the next chunk."""
    seq_length = config.sequence_length
    total_tokens = 0
    buffer, doc_starts = None, np.zeros(0, np.int64)
    doc_metadata = to_struct_array(doc_id=doc_starts, n_tokens=doc_starts)
    for doc_ids, token_ids, offsets in encoded_chunks:
        buffer = token_ids if buffer is None else np.concatenate([buffer, token_ids])
        doc_starts = np.concatenate(
            [doc_starts, len(buffer) - len(token_ids) + offsets[:-1]]
        )
        doc_metadata = pa.concat_arrays(
            [doc_metadata, to_struct_array(doc_id=doc_ids, n_tokens=np.diff(offsets))]
        )
        if flush_size := len(buffer) // seq_length * seq_length:
            num_started = np.searchsorted(doc_starts, flush_size)
            yield _build_record_batch(
                buffer[:flush_size],
                doc_metadata[:num_started],
                doc_starts[:num_started],
                config,
            )
            buffer = buffer[flush_size:]
            doc_metadata = doc_metadata[num_started:]
            doc_starts = doc_starts[num_started:] - flush_size
        if (total_tokens := total_tokens + len(token_ids)) >= config.tokens_per_file:
            break
    if len(buffer):
        yield _build_record_batch(buffer, doc_metadata, doc_starts, config)


def _build_record_batch(
    token_ids: np.ndarray,
    doc_metadata: pa.Array,
    doc_starts: np.ndarray,
    config: PackingConfig,
) -> pa.RecordBatch:
    seq_length = config.sequence_length
    padding = (0, -len(token_ids) % seq_length)
    token_ids, mask = np.pad(token_ids, padding, constant_values=config.pad_id), np.pad(
        np.ones(len(token_ids), bool), padding
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(token_ids), seq_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_length
            ),
            "documents": to_list_array(
                doc_metadata,
                np.searchsorted(
                    doc_starts, np.arange(0, len(token_ids) + 1, seq_length)
                ),
            ),
        }
    )


def _write_file(
    folder_uri: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write one token file and return its manifest entry."""
    filesystem, folder = _resolve(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.unfinished"
    first_batch = next(batches)
    entry = {"file": file_name, "n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["documents"].flatten())
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            entry["n_sequences"] += batch.num_rows
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return pa.RecordBatch.from_pylist([entry])


def _batches(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve(uri)
    with filesystem.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        yield from map(reader.get_batch, range(reader.num_record_batches))


def _read_documents(uri: str) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield the ``doc_id`` values and token IDs of the documents that end in each batch of a file."""
    token_chunks, pending_docs = [], []
    for batch in _batches(uri):
        token_chunks.append(
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        doc_metadata = pa.concat_arrays([*pending_docs, batch["documents"].flatten()])
        doc_ends = np.cumsum(pc.struct_field(doc_metadata, "n_tokens").to_numpy())
        num_complete = np.searchsorted(
            doc_ends, sum(map(len, token_chunks)), side="right"
        )
        *complete_docs, remainder = np.split(
            np.concatenate(token_chunks), doc_ends[:num_complete]
        )
        token_chunks = [remainder]
        pending_docs = [doc_metadata[num_complete:]]
        yield pc.struct_field(doc_metadata[:num_complete], "doc_id"), complete_docs


def _scan_token_files(
    folder: Location, build_columns, columns_schema: str
) -> DataFrame:
    uri = folder.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for doc_ids, documents in _read_documents(f"{uri}/{entry['file']}"):
                offsets = start + lengths_to_offsets(
                    [len(document) for document in documents]
                )
                start = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": offsets[:-1],
                        **build_columns(documents),
                    }
                )

    manifest_df = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").uri
    )
    files_df = with_exclusive_prefix_sum(
        manifest_df, col("file"), col("n_tokens"), "start"
    ).select("file", "start")
    return files_df.repartition(get_shuffle_partitions(folder.spark)).mapInArrow(
        read_partition, f"doc_id long, start long, {columns_schema}"
    )
