"""Jobs that expose the mixed feature space: vocabularies, slot layout, scales
and the per-record vectors (raw or scaled) that k-means consumes.

Fitting rows are the records with all 38 numerics finite and the three
categoricals non-null; repeats count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.operators.features import FeatureModel, fit_features, fitting_rows
from clusterlens.schema import CATEGORICAL, NUMERIC
from clusterlens.session import read_table


def connection_features(spark: SparkSession, data_dir: str, table: str = "conn_records") -> FeatureModel:
    """The mixed-feature model fitted on the connection records."""
    return fit_features(read_table(spark, data_dir, table), NUMERIC, CATEGORICAL)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each categorical value's frequency rank, count and whether it gets a one-hot slot."""
    model = connection_features(spark, data_dir)
    return spark.createDataFrame(
        model.index_rows(), "column_name string, value string, idx int, n_rows bigint, has_slot boolean"
    )


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slots of the mixed feature vector: numerics, then one-hot values."""
    model = connection_features(spark, data_dir)
    return spark.createDataFrame(
        model.layout_rows(), "position int, feature string, source_column string, category string"
    )


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot's sample standard deviation and its scale factor (0 if constant)."""
    model = connection_features(spark, data_dir)
    return spark.createDataFrame(model.scale_rows(), "position int, feature string, std_dev double, scale double")


def _vectors(spark: SparkSession, data_dir: str, scaled: bool) -> DataFrame:
    records = read_table(spark, data_dir, "conn_records")
    model = fit_features(records, NUMERIC, CATEGORICAL)
    rows = fitting_rows(records, NUMERIC, CATEGORICAL)
    return rows.select("conn_id", "ingest_ts", model.array_column(scaled).alias("features"))


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fitting record's scaled mixed feature vector."""
    return _vectors(spark, data_dir, True)


def assembled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fitting record's numerics and one-hot categories as one unscaled vector."""
    return _vectors(spark, data_dir, False)


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------
_FITTING_ROWS_SQL = (
    "SELECT * FROM conn_records WHERE "
    + " AND ".join(f"{n} IS NOT NULL AND lower(CAST({n} AS VARCHAR)) NOT LIKE '%nan%'" for n in NUMERIC)
    + " AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORICAL)
)

CATEGORY_INDEX_SQL = (
    f"WITH fit AS ({_FITTING_ROWS_SQL}), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM fit GROUP BY {c}" for c in CATEGORICAL
    )
    + """), ranked AS (
  SELECT column_name, value, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") - 1 AS idx,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM counts)
SELECT column_name, value, CAST(idx AS INTEGER) AS idx, CAST(n AS BIGINT) AS n_rows, idx < k - 1 AS has_slot FROM ranked"""
)
