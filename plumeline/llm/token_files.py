"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

Each Spark task writes one Arrow IPC file to the output folder. All batches in a file except the
last have the same row count, which allows random access to any sequence. Documents are packed
contiguously, and only the last sequence of a file is padded. The columns are:

- `input_ids`: a fixed-size list of uint16 ids, or uint32 for a large vocabulary.
- `attention_mask`: a fixed-size list of booleans, false for padding.
- `documents`: `doc_id`, `offset` and `n_tokens` of the documents that start in this sequence.

The Parquet table `manifest` is written last and lists the files in order. Each task attempt uses a
unique file name, so a failed attempt leaves at most an orphan file that is not in the manifest.
"""

from __future__ import annotations

import itertools
import uuid
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, xxhash64, zeroifnull

from plumeline.llm.arrays import to_list_array, offsets
from plumeline.llm.tokenizing import Encoding, encoder_for
from plumeline.llm.words import Texts, slice_by_bytes
from plumeline.sources.files import SharedPath
from plumeline.workspace import ship_package

_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_STRUCT = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_READ_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TEXT_BYTES = 6 * 2**20
_DOCUMENTS_PER_BATCH = 512


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
) -> DataFrame:
    """Tokenize `docs` into a new `folder` in ascending `doc_id` order and return the manifest.

    Texts are not truncated or deduplicated. A null or empty text produces only the end-of-document
    token. Null ids sort last, and ties on `doc_id` are broken by a hash of the text. Empty input
    produces an empty manifest. Only `doc_id` and `text` are read. The folder must be on a file
    system that PyArrow supports.
    """
    spark = docs.sparkSession
    output_dir = SharedPath(spark, folder)
    output_dir.make_folder()
    ship_package(spark)
    uri = output_dir.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["text"], _TEXT_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = encoder_for(encoding, uri)
        shard = TaskContext.get().partitionId()
        file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
        packer = _SequencePacker(encoding, sequence_length, batch_sequences)
        filesystem, path = fs.FileSystem.from_uri(f"{uri}/{file_name}")
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, packer.schema
        ) as writer:
            for chunk in itertools.chain([first_chunk], chunks):
                packer.add(
                    chunk["doc_id"], *encoder.encode(Texts(chunk["text"].to_pylist()))
                )
                while packer.has_full_batch():
                    writer.write_batch(packer.take_batch())
            if packer.has_ids():
                writer.write_batch(packer.take_batch())
        manifest_row = {
            "shard": pa.scalar(shard, pa.int32()),
            "file": file_name,
            **packer.totals(),
        }
        yield pa.RecordBatch.from_pylist([manifest_row])

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        str(output_dir / "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its zero-based `number` and global token offset `start`."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        str(SharedPath(spark, folder) / "manifest")
    )
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    start = zeroifnull(F.sum("n_tokens").over(preceding))
    return manifest.withColumns(
        {"number": count("*").over(preceding).cast("int"), "start": start}
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds little-endian
    unsigned 32-bit integers.
    """
    ship_package(spark)
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                doc_id,
                manifest_row["start"] + start,
                len(ids),
                ids.astype("<u4").tobytes(),
            )
            for batch in batches
            for manifest_row in batch.to_pylist()
            for doc_id, start, ids in TokenFile(
                f"{uri}/{manifest_row['file']}"
            ).documents()
        )
        while chunk := list(itertools.islice(rows, _DOCUMENTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_READ_SCHEMA)

    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartitionById(max(1, manifest.count()), "number")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self._batch_sequences = int(self._file.schema.metadata[b"batch_sequences"])

    def __len__(self) -> int:
        n_full_batches = self._file.num_record_batches - 1
        return n_full_batches * self._batch_sequences + len(
            self._file.get_batch(n_full_batches)
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as read-only views of the file."""
        batch_index, row = divmod(number, self._batch_sequences)
        if not 0 <= batch_index < self._file.num_record_batches:
            raise IndexError(f"there is no sequence {number}")
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterable[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within this file and token ids."""
        pending_docs: deque[dict] = deque()
        buffer, start = np.empty(0, np.uint16), 0
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            buffer = np.concatenate([buffer, unpadded_ids.to_numpy()])
            pending_docs.extend(batch["documents"].flatten().to_pylist())
            while pending_docs and (n_tokens := pending_docs[0]["n_tokens"]) <= len(
                buffer
            ):
                yield pending_docs.popleft()["doc_id"], start, buffer[:n_tokens]
                buffer = buffer[n_tokens:]
                start = start + n_tokens


class _SequencePacker:
    """Packs a stream of tokenized documents into batches of fixed-length sequences."""

    def __init__(
        self, encoding: Encoding, sequence_length: int, batch_sequences: int
    ) -> None:
        columns = {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(encoding.id_type), sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT_STRUCT),
        }
        metadata = {
            "batch_sequences": str(batch_sequences),
            "end_id": str(encoding.end_id),
        }
        self.schema = pa.schema(columns, metadata)
        self._length = sequence_length
        self._batch_ids = sequence_length * batch_sequences
        self._padding = encoding.end_id
        self._ids = np.empty(0, encoding.id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._sizes = np.empty(0, np.int64)
        self._documents = self._tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + offsets(token_counts)[:-1]]
        )
        self._sizes = np.concatenate([self._sizes, token_counts])
        self._ids = np.concatenate([self._ids, ids])
        self._documents += len(token_counts)
        self._tokens += len(ids)

    def has_ids(self) -> bool:
        return len(self._ids) > 0

    def has_full_batch(self) -> bool:
        return len(self._ids) >= self._batch_ids

    def take_batch(self) -> pa.RecordBatch:
        ids, self._ids = self._ids[: self._batch_ids], self._ids[self._batch_ids :]
        pad_width = (0, -len(ids) % self._length)
        padded = np.pad(ids, pad_width, constant_values=self._padding)
        mask = np.pad(np.ones(len(ids), bool), pad_width)
        bounds = np.searchsorted(
            self._starts, np.arange(0, len(padded) + 1, self._length)
        )
        n_docs = int(bounds[-1])
        fields = [
            self._doc_ids[:n_docs],
            self._starts[:n_docs] % self._length,
            self._sizes[:n_docs],
        ]
        self._doc_ids, self._sizes = self._doc_ids[n_docs:], self._sizes[n_docs:]
        self._starts = self._starts[n_docs:] - len(ids)
        columns = [
            pa.FixedSizeListArray.from_arrays(flat, self._length)
            for flat in (padded, mask)
        ]
        documents = to_list_array(
            pa.StructArray.from_arrays(fields, type=_DOCUMENT_STRUCT), bounds
        )
        return pa.record_batch([*columns, documents], schema=self.schema)

    def totals(self) -> dict[str, int]:
        n_sequences = -(-self._tokens // self._length)
        return {
            "n_documents": self._documents,
            "n_tokens": self._tokens,
            "n_sequences": n_sequences,
        }
