"""Structured Streaming jobs over connection records and landing lines.

Every job checkpoints its progress (``checkpointLocation``), so a stopped job
resumes where it stopped, and writes through a sink that makes each
micro-batch land exactly once:

* stateless scoring appends to a parquet file sink, whose commit log ignores
  a replayed batch;
* per-key first-arrival (de-duplication, alerts) keeps the keys it has emitted
  in the state store, so copies that arrive hours later in other micro-batches
  are dropped;
* hourly counts are a windowed aggregation over event time; updated windows are written per batch id (a replayed batch overwrites its
  own output), and readers take each window's latest version;
* landing-line ingest parses each micro-batch with the batch parser and
  writes accepted rows and quarantined lines per batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterlens.sources.landing import accepted_rows, file_report, parse_lines, quarantined_lines
from clusterlens.streaming.sources import numbered


def _ship_by_value() -> None:
    """Send this module's code with the task, so executors need not have the
    package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Groups that the keys of a micro-batch are dealt over to find each key's earliest row.
KEY_GROUPS = 1024
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` shuffle (and state) partitions.

    A streaming query copies the session settings when it starts and keeps its
    state partition count for life (it is stored in the checkpoint), so the
    settings are only changed for the duration of ``start()``.  The state is kept
    on the executors' disks rather than in their memory.
    """
    if n is None:
        yield
        return
    settings = {"spark.sql.shuffle.partitions": str(n), STATE_STORE: ON_DISK}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_append(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a parquet sink with exactly-once file commits.

    ``state_partitions`` sizes a stateful query's state store (default: the
    session's shuffle partitions); it cannot change after the first start.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with _state_partitions(df.sparkSession, state_partitions):
        return writer.start(sink)


# First arrival per key -----------------------------------------------------------
def first_per_key(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Emit each key once, from its earliest row by ``order``; later copies are dropped.

    The emitted keys live in the state store for good (checkpointed, so a
    restart remembers them), and no row is dropped for its age.  Within a
    micro-batch the earliest copy wins; copies in later micro-batches find the
    key already emitted.  Keys are dealt over KEY_GROUPS groups to find the
    earliest copies, so Python is called once for a group and not for each key.
    State grows by one entry for each key, so start the query with
    ``state_partitions``, which also keeps its state on disk.
    """

    def earliest(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, [(order, "ascending")]))
        codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices
        return rows.take(pa.array(np.unique(codes.to_numpy(), return_index=True)[1]))

    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    return stream.groupBy(group).applyInArrow(earliest, stream.schema).dropDuplicates([key])


# Windowed counts -----------------------------------------------------------------
def hourly_counts(scored: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows, scored rows and anomalies per event-time hour, however late a row comes.

    A wall-clock (NTZ) column is windowed as it stands, in any session time
    zone.  The state is one row for each hour, so nothing ever has to expire.
    """
    return (
        scored.groupBy(F.window(ts, "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("sq_distance").alias("n_scored"),
            F.count(F.when(F.col("is_anomaly"), 1)).alias("n_anomalies"),
        )
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n_rows", "n_scored", "n_anomalies")
    )


def start_versioned(
    df: DataFrame, sink: str, checkpoint: str, output_mode: str = "update", state_partitions: int | None = None
) -> StreamingQuery:
    """Write each micro-batch's rows to ``<sink>/batch_id=<id>``.

    A replayed batch overwrites its own folder, so every batch lands once.
    Readers take the latest version of each key with :func:`read_versioned`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    with _state_partitions(df.sparkSession, state_partitions):
        return writer.start()


def read_versioned(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The latest version of every key written by :func:`start_versioned`."""
    rows = spark.read.parquet(sink)
    cols = [c for c in rows.columns if c != "batch_id"]
    packed = F.struct(*[F.col(c) for c in cols])
    return rows.groupBy(*key).agg(F.max_by(packed, F.col("batch_id")).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols]
    )


# Landing lines -----------------------------------------------------------------
def start_line_ingest(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Parse a stream of ``(source_file, line_no, line)`` rows as the batch ingest does.

    Lines read from text files come with their ``block`` and are numbered first.

    Per micro-batch: accepted records to ``<out>/accepted``, quarantined lines
    with their reason to ``<out>/quarantine`` and per-file counts to
    ``<out>/report``, each under ``batch_id=<id>`` so a replayed batch replaces
    its own output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(numbered(batch) if "block" in batch.columns else batch).persist()
        try:
            accepted_rows(parsed).write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
            quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            file_report(parsed).write.mode("overwrite").parquet(f"{out}/report/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def read_ingested(spark: SparkSession, out: str, part: str = "accepted") -> DataFrame:
    """Rows written by :func:`start_line_ingest`, without the batch id."""
    return spark.read.parquet(f"{out}/{part}").drop("batch_id")


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query, process everything available, then stop it."""
    q = start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
