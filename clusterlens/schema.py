"""Column layout of connection-summary records.

A connection record carries 42 positional fields: one duration, three
categoricals, 37 further numerics and a class label.  Tables that land in the
warehouse add four bookkeeping columns in front (``conn_id``, ``ts``,
``ingest_ts``, ``src_host``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 positional fields of a connection record with their SQL types, in file order.
RECORD_LAYOUT: list[tuple[str, str]] = [
    ("duration", "bigint"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "bigint"),
    ("dst_bytes", "bigint"),
    ("land", "int"),
    ("wrong_fragment", "int"),
    ("urgent", "int"),
    ("hot", "int"),
    ("num_failed_logins", "int"),
    ("logged_in", "int"),
    ("num_compromised", "int"),
    ("root_shell", "int"),
    ("su_attempted", "int"),
    ("num_root", "int"),
    ("num_file_creations", "int"),
    ("num_shells", "int"),
    ("num_access_files", "int"),
    ("num_outbound_cmds", "int"),
    ("is_host_login", "int"),
    ("is_guest_login", "int"),
    ("count", "int"),
    ("srv_count", "int"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
    ("label", "string"),
]

RECORD_NAMES: list[str] = [name for name, _ in RECORD_LAYOUT]

CATEGORICAL: list[str] = ["protocol_type", "service", "flag"]
LABEL = "label"

# The 38 numeric features: every record field but the categoricals and the label.
NUMERIC: list[str] = [n for n in RECORD_NAMES if n not in CATEGORICAL and n != LABEL]

# Bookkeeping columns that stored tables carry before the record fields.
KEY_COLUMNS: list[str] = ["conn_id", "ts", "ingest_ts", "src_host"]

STORED_COLUMNS: list[str] = KEY_COLUMNS + RECORD_NAMES

_SQL_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def record_schema() -> T.StructType:
    """Spark schema of the 42 record fields."""
    return T.StructType([T.StructField(n, _SQL_TYPES[t], True) for n, t in RECORD_LAYOUT])


def sql_type(name: str) -> str:
    """SQL type name of a record field."""
    return dict(RECORD_LAYOUT)[name]
