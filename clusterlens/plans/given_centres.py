"""Jobs that score connection records against saved centre sets.

A saved centre set is a k-means model fitted elsewhere, stored as one row per
centre.  These jobs validate the sets, assign every record to its nearest
centre over the 38 raw numeric features and report sizes, costs, label purity,
thresholds and flagged records.  Records with a null or NaN feature cannot be
scored: their cluster and distance are null.

Every job takes ``(spark, data_dir)`` and reads ``conn_records``,
``centroid_sets`` and, where named, ``live_conns`` and ``projection_axes`` from
that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.functions.stats import keyed_sample_condition
from clusterlens.operators import centres as C
from clusterlens.operators import evaluation as E
from clusterlens.operators import scoring as S
from clusterlens.operators.projection import load_axis_sets, project_with_axes, projection_columns
from clusterlens.operators.tables import complete_condition
from clusterlens.schema import NUMERIC, STORED_COLUMNS
from clusterlens.session import read_table

THRESHOLD_RANK = 100


def _records(spark: SparkSession, data_dir: str, table: str = "conn_records") -> DataFrame:
    return read_table(spark, data_dir, table)


def _sets(spark: SparkSession, data_dir: str, set_ids=None):
    return C.load_centre_sets(read_table(spark, data_dir, "centroid_sets"), set_ids=set_ids)


def scored_records(
    spark: SparkSession, data_dir: str, keep=("conn_id", "ingest_ts"), table: str = "conn_records"
) -> DataFrame:
    """Every stored row of ``table`` scored against every usable set."""
    return S.score_sets(_records(spark, data_dir, table), _sets(spark, data_dir), list(keep))


def centroid_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate saved centre sets: sizes, vector lengths, duplicate centres, usability."""
    return C.check_centre_sets(read_table(spark, data_dir, "centroid_sets"))


def centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable centres in long form, one value per set, cluster and named feature."""
    return C.centre_table(read_table(spark, data_dir, "centroid_sets"))


def assign_to_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved centre and squared distance of every record, per usable set."""
    return scored_records(spark, data_dir).select("conn_id", "ingest_ts", "set_id", "cluster", "sq_distance")


def cluster_sizes_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per saved centre, zero for empty centres, plus unscorable rows per set."""
    sets = _sets(spark, data_dir)
    scored = S.score_sets(_records(spark, data_dir), sets, [])
    sizes = E.cluster_sizes(scored, ["set_id"])
    every = spark.createDataFrame(
        [(int(s), int(i)) for s, c in sets.items() for i in range(c.shape[0])],
        "set_id bigint, cluster int",
    )
    unscored = spark.createDataFrame([(int(s), None) for s in sets], "set_id bigint, cluster int")
    grid = every.unionByName(unscored).alias("g")
    s = sizes.alias("s")
    # The unscored rows sit under a null cluster, so the match must treat nulls as equal.
    cond = (F.col("g.set_id") == F.col("s.set_id")) & F.col("g.cluster").eqNullSafe(F.col("s.cluster"))
    return grid.join(s, cond, "left").select(
        F.col("g.set_id").alias("set_id"),
        F.col("g.cluster").alias("cluster"),
        F.coalesce(F.col("s.n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def contingency_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-by-label counts per usable set; unscorable and unlabelled rows left out."""
    scored = scored_records(spark, data_dir, keep=["label"])
    kept = scored.filter(F.col("cluster").isNotNull() & F.col("label").isNotNull())
    return E.contingency(kept, ["set_id"]).select("set_id", "cluster", "label", "n_rows")


def cost_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean squared distance to the nearest saved centre, per usable set."""
    scored = scored_records(spark, data_dir, keep=[])
    return E.cost(scored, ["set_id"]).select("set_id", "n_scored", "n_unscored", "total_cost", "mean_cost")


def cluster_entropy_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved-centre cluster's size, label entropy and their product."""
    scored = scored_records(spark, data_dir, keep=["label"])
    return E.cluster_entropy(scored, ["set_id"]).select("set_id", "cluster", "n_rows", "entropy", "weighted")


def conditional_entropy_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy of the label given the saved-centre cluster, per usable set."""
    sets = _sets(spark, data_dir)
    scored = S.score_sets(_records(spark, data_dir), sets, ["label"])
    got = E.conditional_entropy(scored, ["set_id"])
    every = spark.createDataFrame([(int(s),) for s in sets], "set_id bigint")
    return every.join(got, "set_id", "left").select(
        "set_id",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("weighted_entropy", F.lit(0.0)).alias("weighted_entropy"),
    )


def cluster_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label and purity of each saved-centre cluster."""
    scored = scored_records(spark, data_dir, keep=["label"])
    return E.cluster_purity(scored, ["set_id"]).select(
        "set_id", "cluster", "n_labelled", "top_label", "top_rows", "purity"
    )


def threshold_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100th largest distance per usable set and how many rows reach it."""
    sets = _sets(spark, data_dir)
    records = _records(spark, data_dir)
    # Every usable set scores the same rows, the complete ones, so counting them needs no scoring.
    complete = records.filter(complete_condition(NUMERIC)).agg(F.count(F.lit(1)).alias("n_scored"))
    n_scored = complete.select(F.explode(F.lit(list(sets)).cast("array<bigint>")).alias("set_id"), "n_scored")
    th = S.thresholds(S.score_sets(records, sets, []), THRESHOLD_RANK)
    return n_scored.join(th, "set_id", "left").select(
        "set_id",
        "threshold",
        "n_scored",
        F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"),
    )


def threshold_by_rank_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold and flag count when keeping the 10th, 100th or 1000th largest distance."""
    ranks = (10, 100, 1000)
    scored = scored_records(spark, data_dir, keep=[])
    top = S.distance_ranks(scored, max(ranks))
    aggs = []
    for n in ranks:
        aggs.append(F.min(F.when(F.col("dist_rank") <= n, F.col("sq_distance"))).alias(f"t{n}"))
        aggs.append(F.count(F.when(F.col("dist_rank") <= n, 1)).alias(f"f{n}"))
    per_set = top.groupBy("set_id").agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("int").alias("n"),
                    F.col(f"t{n}").alias("threshold"),
                    F.col(f"f{n}").cast("bigint").alias("n_flagged"),
                )
                for n in ranks
            ]
        )
    )
    every = spark.createDataFrame([(int(s),) for s in _sets(spark, data_dir)], "set_id bigint")
    return every.join(per_set, "set_id", "left").fillna(0, [f"f{n}" for n in ranks]).select("set_id", stacked)


def anomalies_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at or beyond each usable set's threshold, in their stored columns."""
    return _flagged(spark, data_dir, STORED_COLUMNS).select("set_id", *STORED_COLUMNS, "sq_distance")


def _flagged(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    """Records that reach their set's threshold.

    The thresholds come from the distances alone; whole records are then
    filtered where they are, so none of them is shuffled.
    """
    limits = S.thresholds(scored_records(spark, data_dir, keep=[]), THRESHOLD_RANK).collect()
    return S.reaching(scored_records(spark, data_dir, keep=keep), {r["set_id"]: r["threshold"] for r in limits})


def farthest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 records farthest from their nearest saved centre, ranked, per usable set."""
    from pyspark.sql import Window

    scored = scored_records(spark, data_dir).filter(F.col("sq_distance").isNotNull())
    w = Window.partitionBy("set_id").orderBy(
        F.col("sq_distance").desc(), F.col("conn_id").asc(), F.col("ingest_ts").asc()
    )
    parts = Window.partitionBy("set_id", "__part").orderBy(
        F.col("sq_distance").desc(), F.col("conn_id").asc(), F.col("ingest_ts").asc()
    )
    few = S.in_parts(scored).withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= THRESHOLD_RANK)
    return (
        few.drop("__part")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= THRESHOLD_RANK)
        .select("set_id", F.col("rank").cast("int").alias("rank"), "conn_id", "ingest_ts", "sq_distance")
    )


def anomaly_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix of the records each usable set flags."""
    flagged = _flagged(spark, data_dir, ["label"])
    return E.label_counts(flagged, by=["set_id"]).select("set_id", "label", "n_rows", "share")


def approx_anomaly_threshold(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Each usable set's 100th-largest distance from a quantile sketch, without a sort.

    A first pass counts the scored rows per set.  The second builds one
    ``percentile_approx`` sketch per set (partial aggregation, no shuffle of
    rows) and reads the ascending fraction that sits 100 ranks from the top.
    The sketch's accuracy is ten times the requested rank error, so the
    returned distance ranks within ``rank_error * n_scored`` of 100.
    """
    scored = scored_records(spark, data_dir, keep=[]).filter(F.col("sq_distance").isNotNull())
    every = spark.createDataFrame([(int(s),) for s in _sets(spark, data_dir)], "set_id bigint")
    counts = {r["set_id"]: r["n"] for r in scored.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return every.select("set_id", F.lit(0).cast("bigint").alias("n_scored"), F.lit(None).cast("double").alias("threshold"))
    order = sorted(counts)
    fracs = [max(0.0, (counts[s] - (THRESHOLD_RANK - 0.5)) / counts[s]) for s in order]
    accuracy = int(round(10.0 / rank_error))
    sketch = scored.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.percentile_approx("sq_distance", fracs, accuracy).alias("q"),
    )
    pos = F.lit(None).cast("int")
    for i, s in enumerate(order):
        pos = F.when(F.col("set_id") == F.lit(int(s)), F.lit(i + 1)).otherwise(pos)
    found = sketch.select("set_id", "n_scored", F.element_at("q", pos).alias("threshold"))
    return every.join(found, "set_id", "left").fillna(0, ["n_scored"])


def score_live_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new connections against saved centres with thresholds from the training records."""
    sets = _sets(spark, data_dir)
    train = S.score_sets(_records(spark, data_dir), sets, [])
    th = {r["set_id"]: r["threshold"] for r in S.thresholds(train, THRESHOLD_RANK).collect()}
    live = S.score_sets(_records(spark, data_dir, "live_conns"), sets, ["conn_id", "ingest_ts"])
    t = F.lit(None).cast("double")
    for s, v in th.items():
        t = F.when(F.col("set_id") == F.lit(int(s)), F.lit(v)).otherwise(t)
    return live.select(
        "set_id",
        "conn_id",
        "ingest_ts",
        "cluster",
        "sq_distance",
        F.coalesce(F.col("sq_distance").isNull() | (F.col("sq_distance") >= t), F.lit(True)).alias("is_anomaly"),
    )


def _shares(scored: DataFrame, prefix: str) -> DataFrame:
    sizes = scored.filter(F.col("cluster").isNotNull()).groupBy("set_id", "cluster").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows")
    )
    return sizes


def cluster_drift_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved-centre cluster's share of training versus new records."""
    from pyspark.sql import Window

    sets = _sets(spark, data_dir)
    train = _shares(S.score_sets(_records(spark, data_dir), sets, []), "train")
    live = _shares(S.score_sets(_records(spark, data_dir, "live_conns"), sets, []), "live")
    every = spark.createDataFrame(
        [(int(s), int(i)) for s, c in sets.items() for i in range(c.shape[0])],
        "set_id bigint, cluster int",
    )
    per_set = Window.partitionBy("set_id")
    joined = (
        every.join(train, ["set_id", "cluster"], "left")
        .join(live, ["set_id", "cluster"], "left")
        .fillna(0, ["train_rows", "live_rows"])
    )
    tot_t = F.sum("train_rows").over(per_set)
    tot_l = F.sum("live_rows").over(per_set)
    return joined.select(
        "set_id",
        "cluster",
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("live_rows").cast("bigint").alias("live_rows"),
        F.when(tot_t > 0, F.col("train_rows") / tot_t).alias("train_share"),
        F.when(tot_l > 0, F.col("live_rows") / tot_l).alias("live_share"),
    ).withColumn("shift", F.col("live_share") - F.col("train_share"))


def cost_drift_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared distance of training versus new records, per usable set."""
    sets = _sets(spark, data_dir)
    train = E.cost(S.score_sets(_records(spark, data_dir), sets, []), ["set_id"]).select(
        "set_id", F.col("n_scored").alias("train_scored"), F.col("mean_cost").alias("train_mean_cost")
    )
    live = E.cost(S.score_sets(_records(spark, data_dir, "live_conns"), sets, []), ["set_id"]).select(
        "set_id", F.col("n_scored").alias("live_scored"), F.col("mean_cost").alias("live_mean_cost")
    )
    every = spark.createDataFrame([(int(s),) for s in sets], "set_id bigint")
    j = every.join(train, "set_id", "left").join(live, "set_id", "left")
    return j.select(
        "set_id",
        F.coalesce("train_scored", F.lit(0)).cast("bigint").alias("train_scored"),
        F.coalesce("live_scored", F.lit(0)).cast("bigint").alias("live_scored"),
        "train_mean_cost",
        "live_mean_cost",
        F.when(F.col("train_mean_cost") != 0, F.col("live_mean_cost") / F.col("train_mean_cost")).alias("ratio"),
    )


def cluster_scatter_given_centres(spark: SparkSession, data_dir: str, set_id: int = 102, axis_set: int = 1) -> DataFrame:
    """Plot-ready 3-D scatter of a keyed 1% sample, coloured by saved-centre cluster."""
    sets = _sets(spark, data_dir, set_ids=[set_id])
    if set_id not in sets:
        raise ValueError(f"centre set {set_id} is not usable")
    centres = sets[set_id]
    k = centres.shape[0]
    axes = load_axis_sets(read_table(spark, data_dir, "projection_axes"))
    if axis_set not in axes:
        raise ValueError(f"axis set {axis_set} is not usable")
    rows = _records(spark, data_dir).filter(keyed_sample_condition(F.col("conn_id")))
    scored = S.assign_clusters(rows, centres).filter(F.col("cluster").isNotNull())
    projected = project_with_axes(scored, axes[axis_set])
    return projected.select(
        "conn_id",
        "cluster",
        "x",
        "y",
        "z",
        (F.col("cluster") / F.lit(float(k))).alias("hue"),
    )


def project_given_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's 38 numeric features projected to 3-D with each usable saved matrix."""
    axes = load_axis_sets(read_table(spark, data_dir, "projection_axes"))
    if not axes:
        raise ValueError("no usable projection matrix")
    parts = [
        F.struct(F.lit(int(a)).cast("bigint").alias("axis_set"), *projection_columns(NUMERIC, m))
        for a, m in sorted(axes.items())
    ]
    out = _records(spark, data_dir).select("conn_id", "ingest_ts", F.inline(F.array(*parts)))
    return out.select("axis_set", "conn_id", "ingest_ts", "x", "y", "z")


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------
# NaN is tested through its text form: DuckDB can fold isnan() on parquet columns to false.
_FINITE = "lambda v: v IS NOT NULL AND lower(CAST(v AS VARCHAR)) NOT LIKE '%nan%'"

_USABLE_SETS_SQL = f"""
usable AS (
  SELECT set_id FROM centroid_sets GROUP BY set_id
  HAVING coalesce(bool_and(len(center) = {len(NUMERIC)} AND list_bool_and(list_transform(center, {_FINITE}))), false)
     AND min(cluster) = 0 AND max(cluster) = count(*) - 1 AND count(DISTINCT cluster) = count(*)
)"""

def _scored_rows_cte(table: str, prefix: str = "") -> str:
    """CTEs ending in ``<prefix>scored``: every row of ``table`` per usable set with its
    nearest centre (ties to the lowest id) and squared distance, null when unscorable."""
    return (
        f"{prefix}r AS (SELECT row_number() OVER () AS rid, conn_id, ingest_ts, ts, src_host, label, ["
        + ", ".join(f"CAST({n} AS DOUBLE)" for n in NUMERIC)
        + f"""] AS x FROM {table}),
{prefix}good AS (SELECT rid, x FROM {prefix}r WHERE list_bool_and(list_transform(x, {_FINITE}))),
{prefix}d AS (
  SELECT g.rid, c.set_id, c.cluster,
         list_sum(list_transform(list_zip(g.x, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist
  FROM {prefix}good g CROSS JOIN c),
{prefix}best AS (
  SELECT rid, set_id, cluster, dist FROM (
    SELECT *, row_number() OVER (PARTITION BY rid, set_id ORDER BY dist, cluster) AS rn FROM {prefix}d) WHERE rn = 1),
{prefix}scored AS (
  SELECT r.rid, r.conn_id, r.ingest_ts, r.ts, r.src_host, r.label, u.set_id, b.cluster, b.dist AS sq_distance
  FROM {prefix}r r CROSS JOIN usable u LEFT JOIN {prefix}best b ON b.rid = r.rid AND b.set_id = u.set_id)
"""
    )


_CENTRES_SQL = """,
c AS (SELECT s.set_id, s.cluster, s.center FROM centroid_sets s JOIN usable u ON s.set_id = u.set_id),
"""

_SCORED_ROWS_SQL = "WITH" + _USABLE_SETS_SQL + _CENTRES_SQL + _scored_rows_cte("conn_records")

CENTROID_SET_CHECK_SQL = f"""
SELECT set_id,
       CAST(count(*) AS INTEGER) AS k,
       CAST(min(len(center)) AS INTEGER) AS min_len,
       CAST(max(len(center)) AS INTEGER) AS max_len,
       CAST(count(*) - count(DISTINCT center) AS INTEGER) AS n_same,
       coalesce(bool_and(len(center) = {len(NUMERIC)} AND list_bool_and(list_transform(center, {_FINITE}))), false)
         AND min(cluster) = 0 AND max(cluster) = count(*) - 1 AND count(DISTINCT cluster) = count(*) AS usable
FROM centroid_sets GROUP BY set_id
"""

CENTROID_TABLE_SQL = (
    "WITH"
    + _USABLE_SETS_SQL
    + ", names AS (SELECT ["
    + ", ".join(f"'{n}'" for n in NUMERIC)
    + f"""] AS f)
SELECT s.set_id, CAST(s.cluster AS INTEGER) AS cluster, CAST(t.i - 1 AS INTEGER) AS position,
       names.f[t.i] AS feature, CAST(s.center[t.i] AS DOUBLE) AS value
FROM centroid_sets s JOIN usable u ON s.set_id = u.set_id CROSS JOIN names CROSS JOIN range(1, {len(NUMERIC) + 1}) AS t(i)
"""
)

COST_GIVEN_CENTRES_SQL = _SCORED_ROWS_SQL + """
SELECT set_id,
       CAST(count(sq_distance) AS BIGINT) AS n_scored,
       CAST(count(*) - count(sq_distance) AS BIGINT) AS n_unscored,
       sum(sq_distance) AS total_cost,
       sum(sq_distance) / nullif(count(sq_distance), 0) AS mean_cost
FROM scored GROUP BY set_id
"""

CLUSTER_SIZES_GIVEN_CENTRES_SQL = _SCORED_ROWS_SQL + """,
grid AS (SELECT set_id, CAST(cluster AS INTEGER) AS cluster FROM c UNION ALL SELECT set_id, NULL FROM usable),
sizes AS (SELECT set_id, cluster, count(*) AS n FROM scored GROUP BY set_id, cluster)
SELECT g.set_id, g.cluster, CAST(coalesce(s.n, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN sizes s ON s.set_id = g.set_id AND s.cluster IS NOT DISTINCT FROM g.cluster
"""

CONTINGENCY_GIVEN_CENTRES_SQL = _SCORED_ROWS_SQL + """
SELECT set_id, CAST(cluster AS INTEGER) AS cluster, label, CAST(count(*) AS BIGINT) AS n_rows
FROM scored WHERE cluster IS NOT NULL AND label IS NOT NULL GROUP BY set_id, cluster, label
"""

THRESHOLD_GIVEN_CENTRES_SQL = _SCORED_ROWS_SQL + f""",
ranked AS (
  SELECT set_id, sq_distance, row_number() OVER (PARTITION BY set_id ORDER BY sq_distance DESC) AS rk
  FROM scored WHERE sq_distance IS NOT NULL),
th AS (SELECT set_id, min(sq_distance) AS threshold FROM ranked WHERE rk <= {THRESHOLD_RANK} GROUP BY set_id)
SELECT u.set_id, th.threshold,
       CAST((SELECT count(*) FROM scored s WHERE s.set_id = u.set_id AND s.sq_distance IS NOT NULL) AS BIGINT) AS n_scored,
       CAST((SELECT count(*) FROM scored s WHERE s.set_id = u.set_id AND s.sq_distance >= th.threshold) AS BIGINT) AS n_flagged
FROM usable u LEFT JOIN th ON th.set_id = u.set_id
"""

CLUSTER_LABEL_PURITY_SQL = _SCORED_ROWS_SQL + """,
cells AS (
  SELECT set_id, cluster, label, count(*) AS n FROM scored
  WHERE cluster IS NOT NULL AND label IS NOT NULL GROUP BY set_id, cluster, label),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY set_id, cluster ORDER BY n DESC, label COLLATE "binary") AS rn,
         sum(n) OVER (PARTITION BY set_id, cluster) AS total
  FROM cells)
SELECT set_id, CAST(cluster AS INTEGER) AS cluster, CAST(total AS BIGINT) AS n_labelled, label AS top_label,
       CAST(n AS BIGINT) AS top_rows, CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS purity
FROM ranked WHERE rn = 1
"""

ANOMALY_LABEL_MIX_SQL = _SCORED_ROWS_SQL + f""",
ranked AS (
  SELECT set_id, label, sq_distance, rank() OVER (PARTITION BY set_id ORDER BY sq_distance DESC) AS rk
  FROM scored WHERE sq_distance IS NOT NULL),
flagged AS (SELECT set_id, label FROM ranked WHERE rk <= {THRESHOLD_RANK}),
counts AS (SELECT set_id, label, count(*) AS n FROM flagged GROUP BY set_id, label)
SELECT set_id, label, CAST(n AS BIGINT) AS n_rows,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY set_id) AS DOUBLE) AS share
FROM counts
"""

CLUSTER_DRIFT_LIVE_SQL = (
    "WITH"
    + _USABLE_SETS_SQL
    + _CENTRES_SQL
    + _scored_rows_cte("conn_records", "train_")
    + ",\n"
    + _scored_rows_cte("live_conns", "live_")
    + """,
t AS (SELECT set_id, cluster, count(*) AS n FROM train_scored WHERE cluster IS NOT NULL GROUP BY set_id, cluster),
l AS (SELECT set_id, cluster, count(*) AS n FROM live_scored WHERE cluster IS NOT NULL GROUP BY set_id, cluster),
grid AS (
  SELECT c.set_id, CAST(c.cluster AS INTEGER) AS cluster, CAST(coalesce(t.n, 0) AS BIGINT) AS train_rows,
         CAST(coalesce(l.n, 0) AS BIGINT) AS live_rows
  FROM c LEFT JOIN t ON t.set_id = c.set_id AND t.cluster = c.cluster
         LEFT JOIN l ON l.set_id = c.set_id AND l.cluster = c.cluster),
shares AS (
  SELECT *, CAST(train_rows AS DOUBLE) / nullif(CAST(sum(train_rows) OVER (PARTITION BY set_id) AS DOUBLE), 0) AS train_share,
            CAST(live_rows AS DOUBLE) / nullif(CAST(sum(live_rows) OVER (PARTITION BY set_id) AS DOUBLE), 0) AS live_share
  FROM grid)
SELECT set_id, cluster, train_rows, live_rows, train_share, live_share, live_share - train_share AS shift FROM shares
"""
)
