"""Token ids as Arrow files of equal-length sequences.

Documents are written in ascending doc_id order, each followed by an end id,
as one long run of ids per file. The run is cut into sequences of equal
length. A file is in the Arrow IPC file format and has two fixed-size-list
columns, `ids` and `mask` (false where the last sequence is padded). All
record batches but the last hold the same number of sequences, so sequence i
is found by arithmetic and read from a memory map without copying. A second
Arrow file beside it says where each document starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tokens import word_cached_encoder

SEQUENCES_PER_BATCH = 256
# Texts encoded, and documents read back, at a time within a task.
_TEXTS_AT_A_TIME = 256
_READ_TOKENS_AT_A_TIME = 4_000_000

_MANIFEST = "file_number int, file string, n_docs long, n_tokens long, n_sequences long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder URI or an absolute path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceWriter:
    """Cuts a run of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self._schema = _sequence_schema(length, id_type)
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length, self._type = length, id_type
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self.n_tokens = self.n_sequences = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_tokens += len(ids)
        full = SEQUENCES_PER_BATCH * self._length
        if self._n_waiting >= full:
            run = np.concatenate(self._waiting)
            whole = len(run) - len(run) % full
            for i in range(0, whole, full):
                self._write(run[i : i + full], full)
            self._waiting, self._n_waiting = [run[whole:]], len(run) - whole

    def _write(self, run: np.ndarray, size: int) -> None:
        ids = np.zeros(size, dtype=self._type.to_pandas_dtype())
        ids[: len(run)] = run
        mask = np.arange(size) < len(run)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length) for values in (ids, mask)
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += size // self._length

    def close(self) -> None:
        if self._n_waiting:
            self._write(np.concatenate(self._waiting), -(-self._n_waiting // self._length) * self._length)
        self._writer.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 2
) -> DataFrame:
    """Encode docs (doc_id, text) into Arrow files under folder; returns the list of files.

    The documents are sorted by ranges of doc_id, one file per range. A NULL
    text counts as empty and gives the end id alone; NULL doc_ids come first;
    rows with equal doc_id are all kept, next to each other. Other columns are
    ignored. Ids are stored as 16-bit integers where the vocabulary allows.

    Each attempt of a task writes under a name of its own, and the list of
    files, itself stored under folder, names only those of the attempts that
    succeeded. A repeated task therefore never mixes with an earlier one. The
    folder must be storage that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        encoder = word_cached_encoder(tokenizer_file)
        id_type = pa.uint16() if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else pa.uint32()
        end = np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId()
        name = f"part-{number:06d}-{uuid.uuid4().hex}"
        n_docs, sequences, index = 0, None, None
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                if sequences is None:
                    store.create_dir(path, recursive=True)
                    sink = store.open_output_stream(f"{path}/{name}.tokens.arrow")
                    index_sink = store.open_output_stream(f"{path}/{name}.docs.arrow")
                    sequences = _SequenceWriter(sink, sequence_length, id_type)
                    index = pa.ipc.new_file(index_sink, _INDEX)
                piece = batch.slice(i, _TEXTS_AT_A_TIME)
                encoded = [ids + end for ids in encoder.encode(piece.column("text").to_pylist())]
                sizes = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
                starts = sequences.n_tokens + np.cumsum(sizes) - sizes
                sequences.add(np.frombuffer(b"".join(encoded), dtype="<u4"))
                index.write_batch(pa.record_batch([piece.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=_INDEX))
                n_docs += piece.num_rows
        if sequences is not None:
            sequences.close()
            index.close()
            sink.close()
            index_sink.close()
            row = {"file_number": [number], "file": [name], "n_docs": [n_docs],
                   "n_tokens": [sequences.n_tokens], "n_sequences": [sequences.n_sequences]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema(
                [("file_number", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()),
                 ("n_tokens", pa.int64()), ("n_sequences", pa.int64())]))

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents back from the files: doc_id, start, n_tokens and ids.

    start counts the ids of all documents before, over all files; ids are
    little-endian unsigned 32-bit integers. Each file is read by one task.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so that this running total stays small.
    files = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            docs = pa.ipc.open_file(store.open_input_file(f"{path}/{file['file']}.docs.arrow")).read_all()
            starts = docs.column("start").to_numpy()
            ends = starts + docs.column("n_tokens").to_numpy()
            with store.open_input_file(f"{path}/{file['file']}.tokens.arrow") as source:
                sequences = SequenceFile(source)
                i = 0
                while i < len(starts):
                    j = max(i + 1, int(np.searchsorted(ends, starts[i] + _READ_TOKENS_AT_A_TIME)))
                    run = sequences.tokens(int(starts[i]), int(ends[j - 1])).astype("<u4").tobytes()
                    at = 4 * (np.append(starts[i:j], ends[j - 1]) - starts[i])
                    ids = [run[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    part = docs.slice(i, j - i)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").combine_chunks(), pa.array(starts[i:j] + file["first"]),
                         part.column("n_tokens").combine_chunks(), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    i = j

    n_files = max(1, files.count())
    return files.repartitionByRange(n_files, "file_number").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


class SequenceFile:
    """Random access to the sequences of one .tokens.arrow file.

    source is an open file or memory map. With pyarrow.memory_map, the arrays
    returned by sequence() are views of the map.
    """

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self.length = self._file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        batches = self._file.num_record_batches
        return (batches - 1) * SEQUENCES_PER_BATCH + self._file.get_batch(batches - 1).num_rows if batches else 0

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of sequence i."""
        batch = self._file.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        span = slice(row * self.length, (row + 1) * self.length)
        return batch.column("ids").values.to_numpy()[span], batch.column("mask").values[span]

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from start to end, counted over all sequences of the file."""
        size = SEQUENCES_PER_BATCH * self.length
        found = []
        for number in range(start // size, -(-end // size)):
            ids = self._file.get_batch(number).column("ids").values.to_numpy()
            found.append(ids[max(0, start - number * size) : end - number * size])
        return np.concatenate(found) if found else np.empty(0, dtype=np.uint16)
