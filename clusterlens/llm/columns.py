"""Add columns that a Python function computes from the texts of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed to a function at once, in bytes; a longer text comes alone.
SLICE_BYTES = 4 << 20

Texts = list[bytes | None]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text."""
    sizes = [0 if s is None else s for s in pc.binary_length(batch.column(column)).to_pylist()]
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame, text: str, fields: str | StructType, prepare: Callable[[], Callable[..., Sequence]], using: Sequence[str] = ()
) -> DataFrame:
    """``df`` with the columns ``fields``, computed from the UTF-8 bytes of column ``text``.

    ``prepare`` runs once in each task and returns the function that turns a
    list of texts (None for null), and the lists of values of the columns in
    ``using``, into one sequence of values per field.  A column of ``df`` that
    has a field's name is replaced; all others stay.
    """
    fields = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    new = {f.name for f in fields}
    kept = [c for c in df.columns if c not in new]
    at = kept.index(text) if text in kept else len(kept)  # a text that stays is sent only once
    source = df.select(*[f"`{c}`" for c in kept], *([df[text].alias("__text")] if at == len(kept) else []))
    schema = StructType([df.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = prepare(), to_arrow_schema(StructType(list(fields)))
        for batch in batches:
            for part in slices(batch, at):
                texts = part.column(at).cast(pa.binary()).to_pylist()
                more = [part.column(kept.index(c)).to_pylist() for c in using]
                made = [
                    pa.array(values, type=f.type, from_pandas=False if isinstance(values, np.ndarray) else None)
                    for values, f in zip(compute(texts, *more), arrow, strict=True)
                ]
                names = [*kept, *arrow.names]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], names=names)

    return source.mapInArrow(run, schema)


def text_rows(
    df: DataFrame, text: str, fields: str, compute: Callable[..., tuple[np.ndarray, Sequence]], using: Sequence[str] = ()
) -> DataFrame:
    """Any number of rows for each text: the other columns of ``df`` but those in ``using``, and ``fields``.

    ``compute`` gets what the function of :func:`with_text_columns` gets.  It
    returns the number of the text that each new row belongs to, and one
    sequence of values per field.
    """
    made = StructType.fromDDL(fields)
    kept = [c for c in df.columns if c != text and c not in using]
    source = df.select(*[f"`{c}`" for c in (*kept, *using, text)])
    schema = StructType([df.schema[c] for c in kept] + list(made))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(made)
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                texts = part.column(part.num_columns - 1).cast(pa.binary()).to_pylist()
                owners, values = compute(texts, *(part.column(len(kept) + i).to_pylist() for i in range(len(using))))
                own = [part.column(i).take(pa.array(owners, pa.int64())) for i in range(len(kept))]
                new = [pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*own, *new], names=[*kept, *arrow.names])

    return source.mapInArrow(run, schema)
