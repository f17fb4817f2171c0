"""Jobs over the connection table itself: profiles, labels, de-duplication,
quarantine of unusable rows, keyed samples and vocabulary drift.

Jobs that must leave a table behind write it under the session's shared work
folder and return the written table, so downstream steps read stored data
instead of re-running the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators import evaluation as E
from clusterlens.operators import tables as T
from clusterlens.schema import CATEGORICAL, NUMERIC, STORED_COLUMNS
from clusterlens.session import fresh_work_path, read_table


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label, largest first, with each label's share."""
    return E.label_distribution(read_table(spark, data_dir, "conn_records"))


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy of the label over all labelled records, in nats."""
    return E.label_entropy(read_table(spark, data_dir, "conn_records"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls, NaN, distinct values and numeric range of every column."""
    return T.profile_columns(read_table(spark, data_dir, "conn_records"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_connections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per connection id, from its earliest-arriving copy; written as a table."""
    records = read_table(spark, data_dir, "conn_records").select(*STORED_COLUMNS)
    path = out or fresh_work_path(spark, "dedupe-connections")
    return write_table(T.dedupe_first_arrival(records, "conn_id", "ingest_ts"), path)


def quarantine_unfit_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows clustering cannot use, with the first failing column and the number of faults.

    The clean rows are written to ``<out>/clean`` and the unfit ones, with their
    reason, to ``<out>/unfit``; the unfit table is returned.
    """
    records = read_table(spark, data_dir, "conn_records")
    order = [c for c in records.columns if c in NUMERIC or c in CATEGORICAL]
    first, n_bad = T.unfit_reasons(NUMERIC, CATEGORICAL, order)
    flagged = records.withColumn("first_bad_column", first).withColumn("n_bad", n_bad)
    base = out or fresh_work_path(spark, "quarantine-unfit")
    write_table(flagged.filter(F.col("n_bad") == 0).select(*records.columns), f"{base}/clean")
    unfit = flagged.filter(F.col("n_bad") > 0).select("conn_id", "ingest_ts", "first_bad_column", "n_bad")
    return write_table(unfit, f"{base}/unfit")


def keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample keyed on connection id, independent of partitioning."""
    return T.keyed_sample(read_table(spark, data_dir, "conn_records").select(*STORED_COLUMNS), "conn_id", 0.01, 42)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of new traffic that the training records never had."""
    live = read_table(spark, data_dir, "live_conns")
    train = read_table(spark, data_dir, "conn_records")
    return T.unseen_values(live, train, CATEGORICAL, "ts").select("column_name", "value", "n_rows", "first_ts")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of every numeric feature in one pass (rank error 0.001)."""
    return T.approx_quantiles(read_table(spark, data_dir, "conn_records"), NUMERIC, (0.5, 0.99), 0.001)


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------
def _bad(col: str) -> str:
    if col in CATEGORICAL:
        return f"({col} IS NULL)"
    # DuckDB can fold isnan() on parquet columns to false from column statistics; the text form is exact.
    return f"({col} IS NULL OR lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


_FIT_ORDER = [c for c in STORED_COLUMNS if c in NUMERIC or c in CATEGORICAL]

LABEL_DISTRIBUTION_SQL = """
SELECT label,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM conn_records) AS share
FROM conn_records
GROUP BY label
"""

LABEL_ENTROPY_SQL = """
WITH c AS (SELECT label, CAST(count(*) AS DOUBLE) AS n FROM conn_records WHERE label IS NOT NULL GROUP BY label),
     t AS (SELECT sum(n) AS total, count(*) AS labels FROM c)
SELECT CAST(coalesce(t.total, 0) AS BIGINT) AS n_rows,
       CAST(t.labels AS BIGINT) AS n_labels,
       coalesce(greatest((SELECT -sum(n / t.total * ln(n / t.total)) FROM c), 0.0), 0.0) AS entropy
FROM t
"""

KEYED_SAMPLE_SQL = """
SELECT * FROM conn_records
WHERE ('0x' || substr(md5('42:' || CAST(conn_id AS VARCHAR)), 1, 8))::UBIGINT < 42949673
"""

DEDUPE_CONNECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts) AS rn FROM conn_records
) WHERE rn = 1
"""

UNSEEN_CATEGORY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, l.{c} AS value, CAST(count(*) AS BIGINT) AS n_rows, min(l.ts) AS first_ts
FROM live_conns l
WHERE l.{c} IS NOT NULL AND l.{c} NOT IN (SELECT {c} FROM conn_records WHERE {c} IS NOT NULL)
GROUP BY l.{c}
"""
    for c in CATEGORICAL
)

QUARANTINE_UNFIT_ROWS_SQL = (
    "SELECT conn_id, ingest_ts, CASE "
    + " ".join(f"WHEN {_bad(c)} THEN '{c}'" for c in _FIT_ORDER)
    + " END AS first_bad_column, CAST("
    + " + ".join(f"CASE WHEN {_bad(c)} THEN 1 ELSE 0 END" for c in _FIT_ORDER)
    + " AS INTEGER) AS n_bad FROM conn_records WHERE "
    + " OR ".join(_bad(c) for c in _FIT_ORDER)
)
