"""Jobs that start from raw landing lines.

``ingest_connection_csv`` parses the lines into typed records and leaves three
tables behind (accepted records, quarantined lines with their reason, per-file
counts).  ``detect_anomalies_from_landing`` runs the whole detector job from
those lines: ingest, fit the k=180 mixed-feature detector, save it and write
the flagged records.  ``infer_landing_types`` finds the type of each field and
the values that break it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import anomaly as A
from clusterlens.plans.fitted import DETECTOR_K, fit_detector
from clusterlens.schema import RECORD_NAMES
from clusterlens.session import fresh_work_path, read_table
from clusterlens.sources import inference
from clusterlens.sources.landing import ingest_lines


def ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> dict[str, str]:
    """Parse ``conn_lines`` of ``data_dir`` into tables under ``out``; returns their paths."""
    lines = read_table(spark, data_dir, "conn_lines")
    return ingest_lines(spark, lines, out or fresh_work_path(spark, "ingest"))


def ingest_connection_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed connection records from the landing lines (quarantined lines set aside)."""
    paths = ingest(spark, data_dir)
    return spark.read.parquet(paths["accepted"])


def detect_anomalies_from_landing(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest landing lines, fit and save the detector, and write the flagged records.

    Under ``out``: ``accepted``, ``quarantine``, ``report``, ``detector`` and
    ``flagged`` (source_file, line_no, the 42 fields and sq_distance).
    """
    base = out or fresh_work_path(spark, "landing-detector")
    paths = ingest(spark, data_dir, base)
    records = spark.read.parquet(paths["accepted"])
    det = fit_detector(spark, records, DETECTOR_K)
    det.save(spark, f"{base}/detector")
    scored = A.score(det, records, ["source_file", "line_no", *RECORD_NAMES])
    flagged = scored.filter(F.col("sq_distance") >= F.lit(det.threshold)).select(
        "source_file", "line_no", *RECORD_NAMES, "sq_distance"
    )
    flagged.write.mode("overwrite").parquet(f"{base}/flagged")
    return spark.read.parquet(f"{base}/flagged")


def infer_landing_types(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The type of each field of the landing lines, and how many values break it.

    The report is written to ``types`` under ``out``, and every breaking value
    with its file, line and field to ``breaking_values``.
    """
    base = out or fresh_work_path(spark, "landing-types")
    values = inference.field_values(read_table(spark, data_dir, "conn_lines"))
    inference.types_of_counts(inference.type_counts(values)).write.parquet(f"{base}/types")
    types = spark.read.parquet(f"{base}/types")
    inference.breaking_values(values, types).write.parquet(f"{base}/breaking_values")
    return types
