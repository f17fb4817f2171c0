"""Token ids in Arrow files of equal-length sequences, for random access without copies.

A file holds record batches of two fixed-size-list columns, ``tokens`` and
``mask`` (true for a token, false for padding after the last one).  All batches but
the last have the same number of sequences, so sequence ``i`` is found by
division.  A second file beside it lists the documents: key, first token and
number of tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.llm.columns import slices
from clusterlens.llm.components import stored
from clusterlens.llm.tokens import encoder

#: Sequences in a record batch.
BATCH = 256
#: Documents in a batch of the list of documents.
LISTED = 1 << 16


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, of a URI or a plain path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI of the file system that Spark itself takes it for."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


class SequenceWriter:
    """Cuts a run of token ids into sequences and writes them in full batches.

    Ids take two bytes if the vocabulary allows it.
    """

    def __init__(self, path: str, length: int, vocabulary: int):
        self.length, self.held, self.size = length, [], 0
        self.type = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
        system, name = opened(path)
        self.schema = pa.schema({"tokens": pa.list_(self.type, length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 4 * self.length * BATCH:
            whole = b"".join(self.held)
            full = len(whole) - len(whole) % (4 * self.length * BATCH)
            for i in range(0, full, 4 * self.length * BATCH):
                self.put(np.frombuffer(whole, "<u4", self.length * BATCH, i))
            self.held, self.size = [whole[full:]], len(whole) - full

    def put(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        mask = np.arange(rows * self.length) < len(ids)
        padded = np.zeros(rows * self.length, self.type.to_pandas_dtype())
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self.put(np.frombuffer(b"".join(self.held), "<u4"))
        self.file.close()
        self.sink.close()


class TokenFile:
    """Random access to one file's sequences; a local file is mapped, not read."""

    def __init__(self, path: str):
        system, name = opened(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        with system.open_input_file(name + ".documents") as listed:
            reader = pa.ipc.open_file(listed)
            self.documents = pa.Table.from_batches([reader.get_batch(i) for i in range(reader.num_record_batches)], reader.schema)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of sequence ``i``, as views of the file."""
        batch = self.file.get_batch(i // BATCH)
        return batch.column("tokens")[i % BATCH].values.to_numpy(), batch.column("mask")[i % BATCH].values

    def tokens(self) -> Iterator[np.ndarray]:
        """All token ids in order, one batch at a time, without the padding."""
        for i in range(self.file.num_record_batches):
            batch = self.file.get_batch(i)
            yield batch.column("tokens").flatten().to_numpy()[: batch.column("mask").flatten().true_count]


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    blanks: str = "leading",
    end: int = 0,
    length: int = 2048,
) -> list[tuple[str, int]]:
    """Write the ids of all texts in ascending key order and list the files.

    Each text (null: empty) gives its ids and then ``end``.  Returns (path,
    tokens in earlier files) for each file, in order.  A file's name is new in
    each attempt of a task, and only files of attempts that Spark accepted are
    listed, so a repeated task does no harm.  Rows with a null key come first;
    rows with equal keys are ordered by their text.
    """

    folder = qualified(df.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(tokenizer, blanks).encode, np.array([end], "<u4").tobytes()
        path = f"{folder.rstrip('/')}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
        opened(folder)[0].create_dir(opened(folder)[1])
        system, name = opened(path)
        schema = pa.schema({"key": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        sequences, at = SequenceWriter(path, length, encoder(tokenizer, blanks).tokenizer.get_vocab_size()), 0
        with system.open_output_stream(name + ".documents") as sink, pa.ipc.new_file(sink, schema) as documents:
            for batch in batches:
                for part in slices(batch, 1):
                    sizes = []
                    for body in part.column(1).to_pylist():
                        ids = encode(body) + last
                        sequences.add(ids)
                        sizes.append(len(ids) // 4)
                    ends = at + np.cumsum(sizes)
                    columns = [part.column(0), pa.array(ends - sizes), pa.array(sizes, pa.int64())]
                    documents.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))
                    at = int(ends[-1])
        sequences.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_tokens": [at]})

    source = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = stored(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "token-files").orderBy("part").collect()
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    return [(f.path, start) for f, start in zip(files, starts)]


def read_documents(spark: SparkSession, files: list[tuple[str, int]], key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, read from token files.

    ``start`` counts the tokens of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                path, before = files[number]
                file = TokenFile(path)
                ends = (file.documents["start"].to_numpy() + file.documents["n_tokens"].to_numpy()).tolist()
                sums, crc, at = [], 0, 0
                for ids in file.tokens():
                    ids = ids.astype("<u4")
                    used = 0
                    while len(sums) < len(ends) and ends[len(sums)] <= at + len(ids):
                        cut = ends[len(sums)] - at
                        sums.append(zlib.crc32(ids[used:cut], crc))
                        used, crc = cut, 0
                    crc = zlib.crc32(ids[used:], crc)
                    at += len(ids)
                start = pa.array(file.documents["start"].to_numpy() + before)
                table = pa.table({key: file.documents["key"], "start": start, "n_tokens": file.documents["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})
                yield from table.to_batches(LISTED)

    numbers = spark.range(0, len(files), 1, max(1, len(files)))
    return numbers.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
