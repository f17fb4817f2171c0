"""Three-dimensional views of the connection records.

``random_projection_seeded`` multiplies the 38 raw numerics by a seeded
standard-normal 38 x 3 matrix whose rows have unit length: cheap, one map-only
pass.  ``pca_projection_3d`` is the slower but truer alternative: one
aggregation pass builds the 38 x 38 covariance, the driver takes its top three
eigenvectors, and a second map-only pass projects every complete record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterlens.operators.projection import pca_projection, project_with_axes, random_matrix
from clusterlens.operators.tables import complete_condition
from clusterlens.schema import NUMERIC
from clusterlens.session import read_table


def random_projection_seeded(spark: SparkSession, data_dir: str, seed: int = 42, normalize: str = "rows") -> DataFrame:
    """Every record projected on a seeded random 38 x 3 matrix (unit rows by default).

    x, y and z are null for records with a null or NaN feature.
    """
    records = read_table(spark, data_dir, "conn_records")
    matrix = random_matrix(len(NUMERIC), 3, seed, normalize)
    return project_with_axes(records.select("conn_id", "ingest_ts", *NUMERIC), matrix).select(
        "conn_id", "ingest_ts", "x", "y", "z"
    )


def pca_projection_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete record projected on the first three principal components."""
    records = read_table(spark, data_dir, "conn_records").filter(complete_condition(NUMERIC))
    return pca_projection(records, NUMERIC, 3, keep=["conn_id", "ingest_ts"])
