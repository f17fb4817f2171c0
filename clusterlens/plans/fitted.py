"""Jobs that fit k-means (k-means|| seeding, seed 42) and use the fit.

* first look: k=2 on raw numerics, its centres and its cluster-by-label table;
* choice of k: cost sweeps on raw, scaled and mixed features and the label
  entropy sweep (resumable), then the chosen k=180 model's contingency table;
* the anomaly detector: k=180 on mixed features, a threshold at the 100th
  largest distance, saved to storage and reused to score new traffic;
* k=100 on raw numerics for cluster sizes and a 3-D view, k=10 on the shared
  embedding vectors, and k=8 on the shared events table.

Fits run over a feature table that is prepared once and cached for the fit.
Models and sweep progress are stored under the session's shared work folder,
keyed by the input table's files, so later jobs reuse them until the table changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.functions.stats import keyed_sample_condition
from clusterlens.operators import anomaly as A
from clusterlens.operators import evaluation as EV
from clusterlens.operators.blocks import label_cells
from clusterlens.operators.clustering import KMeansFit
from clusterlens.operators.features import FeatureModel, fit_features, fitting_rows
from clusterlens.operators.projection import project_with_axes, random_matrix
from clusterlens.operators.scoring import score_sets, stage_doubles
from clusterlens.operators.sweeps import FitParams, assigned, dealt, fit, fit_packed, in_blocks, prepared, sweep
from clusterlens.operators.tables import complete_condition
from clusterlens.schema import CATEGORICAL, NUMERIC, STORED_COLUMNS
from clusterlens.session import fresh_work_path, input_tag, read_table, saved_table, work_path

FIRST_LOOK = FitParams(max_iter=20, tol=1e-4)
LONG = FitParams(max_iter=40, tol=1e-5)
PLOT = FitParams(max_iter=40, tol=1e-4)
RAW_KS = list(range(20, 101, 20))
WIDE_KS = list(range(60, 271, 30))
DETECTOR_K = 180
THRESHOLD_RANK = 100
RANKS = (10, 100, 1000)

_SWEEP_SCHEMA = "k int, n_rows bigint, total_cost double, mean_cost double"


# Feature tables ---------------------------------------------------------------
def numeric_table(spark: SparkSession, data_dir: str, keep=()) -> tuple[list[str], DataFrame]:
    """Complete records: kept columns plus the 38 raw numerics as doubles."""
    rows = read_table(spark, data_dir, "conn_records").filter(complete_condition(NUMERIC))
    return stage_doubles(rows, list(keep), NUMERIC)


def scaled_numeric_table(spark: SparkSession, data_dir: str, keep=()) -> tuple[list[str], DataFrame]:
    """Complete records with each numeric divided by its sample deviation (no centring)."""
    rows = read_table(spark, data_dir, "conn_records").filter(complete_condition(NUMERIC))
    model = fit_features(rows, NUMERIC, [])
    return model.transform(rows, list(keep), scaled=True)


def mixed_table(spark: SparkSession, data_dir: str, keep=()) -> tuple[FeatureModel, DataFrame]:
    """The fitted feature model, and the fitting records with the columns it reads."""
    records = read_table(spark, data_dir, "conn_records")
    model = fit_features(records, NUMERIC, CATEGORICAL)
    return model, fitting_rows(records, NUMERIC, CATEGORICAL).select(*keep, *NUMERIC, *CATEGORICAL)


def _sweep_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["k"], r["n_rows"], r["total_cost"], r["mean_cost"]) for r in results]
    return spark.createDataFrame(rows, _SWEEP_SCHEMA)


# Saved models -----------------------------------------------------------------
def save_centres(spark: SparkSession, path: str, model: KMeansFit) -> None:
    spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.centres)], "cluster int, center array<double>"
    ).coalesce(1).write.mode("overwrite").parquet(path)


def load_centres(spark: SparkSession, path: str) -> KMeansFit | None:
    import numpy as np

    stored = saved_table(spark, path)
    if stored is None:
        return None
    rows = stored.orderBy("cluster").collect()
    return KMeansFit(np.asarray([r["center"] for r in rows], dtype=np.float64))


def _saved_raw_fit(spark: SparkSession, data_dir: str, name: str, k: int, params: FitParams) -> KMeansFit:
    """Load a raw-numeric fit saved under ``name`` for this input, fitting it once if absent."""
    path = work_path(spark, "models", f"{name}-{input_tag(spark, data_dir, setting=(k, params))}")
    model = load_centres(spark, path)
    if model is None:
        names, table = numeric_table(spark, data_dir)
        data = prepared(table)
        try:
            model = fit(data, names, k, params)
        finally:
            data.unpersist()
        save_centres(spark, path, model)
    return model


# First look -------------------------------------------------------------------
def first_numeric_model(spark: SparkSession, data_dir: str) -> KMeansFit:
    """The k=2 raw-numeric model of the first look, fitted once and kept."""
    return _saved_raw_fit(spark, data_dir, "first-look-k2", 2, FIRST_LOOK)


def first_numeric_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """k=2 on raw numerics, cross-tabulated against the label."""
    model = first_numeric_model(spark, data_dir)
    names, table = numeric_table(spark, data_dir, keep=["label"])
    rows = assigned(table, names, model, ["label"])
    return EV.contingency(rows).select("cluster", "label", "n_rows")


def first_clustering_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two centres of the first-look model, feature by feature."""
    model = first_numeric_model(spark, data_dir)
    rows = [
        (int(i), NUMERIC[j], int(j), float(model.centres[i, j]))
        for i in range(model.centres.shape[0])
        for j in range(model.centres.shape[1])
    ]
    return spark.createDataFrame(rows, "cluster int, feature string, position int, value double")


# Choice of k ------------------------------------------------------------------
def cost_sweep_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared distance for k = 20..100 by 20 on raw numerics (20 rounds, tol 1e-4)."""
    names, table = numeric_table(spark, data_dir)
    return _sweep_frame(spark, sweep(table, names, RAW_KS, FIRST_LOOK))


def cost_sweep_raw_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-numeric sweep with 40 rounds and tolerance 1e-5."""
    names, table = numeric_table(spark, data_dir)
    return _sweep_frame(spark, sweep(table, names, RAW_KS, LONG))


def cost_sweep_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared distance for k = 60..270 by 30 on standardised numerics."""
    names, table = scaled_numeric_table(spark, data_dir)
    return _sweep_frame(spark, sweep(table, names, WIDE_KS, LONG))


def cost_sweep_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost for k = 60..270 by 30 on scaled numerics plus one-hot categoricals."""
    space, table = mixed_table(spark, data_dir)
    return _sweep_frame(spark, sweep(table, space, WIDE_KS, LONG))


def entropy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label entropy given the cluster for k = 60..270 by 30 on mixed features."""
    space, table = mixed_table(spark, data_dir, keep=["label"])
    res = sweep(table, space, WIDE_KS, LONG, label="label")
    return spark.createDataFrame(
        [(r["k"], r["n_labelled"], r["weighted_entropy"]) for r in res], "k int, n_rows bigint, weighted_entropy double"
    )


def resumable_entropy_sweep(spark: SparkSession, data_dir: str, state_path: str) -> DataFrame:
    """The entropy sweep, persisting each k's row as soon as it is scored.

    On a restart the k values already stored under ``state_path`` are skipped,
    so each finished k is fitted once in total.  Four k values are fitted at a
    time, which is what a stop can lose.  The stored rows are the result.
    """
    kept = saved_table(spark, state_path)
    done = set() if kept is None else {int(r["k"]) for r in kept.select("k").distinct().collect()}
    todo = [k for k in WIDE_KS if k not in done]
    if todo:
        space, table = mixed_table(spark, data_dir, keep=["label"])

        def persist(k: int, r: dict) -> None:
            spark.createDataFrame(
                [(k, r["n_labelled"], r["weighted_entropy"])], "k int, n_rows bigint, weighted_entropy double"
            ).coalesce(1).write.mode("append").parquet(state_path)

        sweep(table, space, todo, LONG, label="label", on_result=persist, together=4)
    stored = spark.read.parquet(state_path)
    return stored.groupBy("k").agg(
        F.first("n_rows").alias("n_rows"), F.first("weighted_entropy").alias("weighted_entropy")
    ).filter(F.col("k").isin(WIDE_KS))


def resumable_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entropy sweep with its progress kept in the shared work folder."""
    path = work_path(spark, "sweeps", f"entropy-{input_tag(spark, data_dir, setting=LONG)}")
    return resumable_entropy_sweep(spark, data_dir, path).select("k", "n_rows", "weighted_entropy")


def clustering_report(spark: SparkSession, data_dir: str, k: int = DETECTOR_K, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(entropy sweep, contingency table of the model at ``k``) on mixed features.

    Both are stored under ``out`` (a new work folder by default), as
    ``entropy_by_k`` and ``labels_by_cluster``.
    """
    curve = resumable_k_sweep(spark, data_dir)
    space, table = mixed_table(spark, data_dir, keep=["label"])
    base = out or fresh_work_path(spark, f"report-k{k}")
    data = in_blocks(dealt(table), space, "label").persist()
    try:
        model = fit_packed(data, space, {0: k}, LONG)[0]
        cells = label_cells(data, {0: model.centres}).select("cluster", "label", "n_rows")
        curve.write.parquet(f"{base}/entropy_by_k")
        cells.write.parquet(f"{base}/labels_by_cluster")
    finally:
        data.unpersist()
    curve, cells = (spark.read.parquet(f"{base}/{name}") for name in ("entropy_by_k", "labels_by_cluster"))
    return curve, cells.orderBy("cluster", F.col("n_rows").desc(), F.col("label").asc_nulls_last())


def clustering_report_k180(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-by-label contingency of the chosen k=180 model; the entropy curve is computed first."""
    _, cells = clustering_report(spark, data_dir, DETECTOR_K)
    return cells


# Anomaly detector -------------------------------------------------------------
def detector_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "detectors", f"conn-k{DETECTOR_K}-{input_tag(spark, data_dir, setting=LONG)}")


def fit_detector(spark: SparkSession, records: DataFrame, k: int = DETECTOR_K, rank: int = THRESHOLD_RANK) -> A.Detector:
    """Fit features and k-means on ``records`` and set the threshold at the ``rank``-th largest distance."""
    model = fit_features(records, NUMERIC, CATEGORICAL)
    data = prepared(fitting_rows(records, NUMERIC, CATEGORICAL).select(*NUMERIC, *CATEGORICAL))
    try:
        km = fit(data, model, k, LONG)
        scored = assigned(data, model, km, [])
        threshold = A.fit_threshold(scored, rank)
    finally:
        data.unpersist()
    return A.Detector(model, km.centres, threshold, rank)


def build_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the k=180 detector, save it, and return every training record at or beyond its threshold."""
    records = read_table(spark, data_dir, "conn_records")
    det = fit_detector(spark, records)
    det.save(spark, detector_path(spark, data_dir))
    scored = A.score(det, records.select(*STORED_COLUMNS))
    return scored.filter(F.col("sq_distance") >= F.lit(det.threshold)).select(*STORED_COLUMNS)


def saved_detector(spark: SparkSession, data_dir: str) -> A.Detector:
    """The detector saved for this input, building it first if none is stored."""
    path = detector_path(spark, data_dir)
    if saved_table(spark, path) is None:
        fit_detector(spark, read_table(spark, data_dir, "conn_records")).save(spark, path)
    return A.Detector.load(spark, path)


def score_live_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new connections with the saved k=180 detector; nothing is refitted."""
    det = saved_detector(spark, data_dir)
    live = read_table(spark, data_dir, "live_conns").select(*STORED_COLUMNS)
    return A.score(det, live)


def detector_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags of the saved detector on training and new traffic, with its threshold at
    the 10th, 100th or 1000th largest training distance (the smallest if there are fewer)."""
    det = saved_detector(spark, data_dir)
    old, new = (A.score(det, read_table(spark, data_dir, t), []) for t in ("conn_records", "live_conns"))
    far = old.filter(F.col("sq_distance").isNotNull()).select("sq_distance").orderBy(F.col("sq_distance").desc())
    top = [r["sq_distance"] for r in far.limit(max(RANKS)).collect()]
    limits = {n: top[min(n, len(top)) - 1] if top else None for n in RANKS}
    reaching = [F.count(F.when(F.col("sq_distance") >= F.lit(t).cast("double"), 1)).alias(f"n{n}") for n, t in limits.items()]
    train = old.agg(*reaching).first()
    live = new.agg(*reaching, F.count(F.when(F.col("sq_distance").isNull(), 1)).alias("unscorable")).first()
    return spark.createDataFrame(
        [(n, t, train[f"n{n}"], live[f"n{n}"], live["unscorable"]) for n, t in limits.items()],
        "n int, threshold double, train_flagged bigint, live_flagged bigint, live_unscorable bigint",
    )


# k=100 views --------------------------------------------------------------------
def plot_model(spark: SparkSession, data_dir: str) -> KMeansFit:
    """k=100 on raw numerics with 40 rounds, as used for sizes and the 3-D view."""
    return _saved_raw_fit(spark, data_dir, "plot-k100", 100, PLOT)


def cluster_sizes_k100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per cluster of the k=100 raw-numeric model over all complete records."""
    model = plot_model(spark, data_dir)
    names, table = numeric_table(spark, data_dir)
    return EV.cluster_sizes(assigned(table, names, model, [])).select("cluster", "n_rows")


def cluster_projection_3d(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A keyed 1% sample of clustered records projected on three random unit directions.

    The d x 3 standard-normal matrix (seeded) has unit-length rows; hue is
    cluster / k so that colours are evenly spaced.
    """
    model = plot_model(spark, data_dir)
    k = model.centres.shape[0]
    records = read_table(spark, data_dir, "conn_records").filter(
        complete_condition(NUMERIC) & keyed_sample_condition(F.col("conn_id"), 0.01, seed)
    )
    names, table = stage_doubles(records, ["conn_id", *NUMERIC], NUMERIC)
    rows = assigned(table, names, model, ["conn_id", *NUMERIC])
    projected = project_with_axes(rows, random_matrix(len(NUMERIC), 3, seed, "rows"))
    return projected.select("conn_id", "cluster", "x", "y", "z", (F.col("cluster") / F.lit(float(k))).alias("hue"))


# Shared tables ------------------------------------------------------------------
def embedding_clusters_entropy(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k=10 on the shared unit-length embeddings and the label entropy given the cluster."""
    emb = read_table(spark, data_dir, "embeddings")
    dim = 64
    ok = F.expr(f"embedding IS NOT NULL AND size(embedding) = {dim} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x))")
    rows = emb.filter(ok).select(F.col("label").cast("string").alias("label"), F.expr("transform(embedding, x -> CAST(x AS DOUBLE))").alias("v"))
    names = [f"__e{i}" for i in range(dim)]
    table = rows.select("label", *[F.col("v")[i].alias(n) for i, n in enumerate(names)])
    res = sweep(table, names, [k], LONG, label="label")[0]
    return spark.createDataFrame(
        [(res["k"], res["n_rows"], res["total_cost"], res["weighted_entropy"])],
        "k int, n_rows bigint, total_cost double, weighted_entropy double",
    )


_EVENT_FEATURES = {
    "amount": "CAST(value AS DOUBLE)",
    "k_prop": "CAST(nullif(regexp_extract(props, '([0-9]+)', 1), '') AS DOUBLE)",
    "hour_of_day": "CAST(hour(ts) AS DOUBLE)",
    "always_zero": "CAST(0 AS DOUBLE)",
    "protocol_type": "CASE WHEN user_id % 10 < 6 THEN 'tcp' WHEN user_id % 10 < 9 THEN 'udp' ELSE 'icmp' END",
    "service": "concat('svc', CAST(user_id % 7 AS STRING))",
    "flag": "CASE WHEN value >= 100 THEN 'REJ' ELSE 'SF' END",
}
EVENT_NUMERIC = ["amount", "k_prop", "hour_of_day", "always_zero"]
EVENT_CATEGORICAL = ["protocol_type", "service", "flag"]


def events_as_connections(events: DataFrame) -> DataFrame:
    """Map shared event rows to connection-like features; rows with a null are left out.

    ``k_prop`` is the first run of digits in ``props`` (null when there is none).
    """
    cols = [F.col("event_id")] + [F.expr(e).alias(n) for n, e in _EVENT_FEATURES.items()]
    return events.select(*cols).dropna()


def events_top100_outliers(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The events at or beyond the 100th largest distance to their k=8 centre, in a
    mixed, scaled feature space built from the shared events table."""
    mapped = events_as_connections(read_table(spark, data_dir, "events"))
    model = fit_features(mapped, EVENT_NUMERIC, EVENT_CATEGORICAL)
    data = prepared(mapped)
    try:
        km = fit(data, model, k, LONG)
        scored = assigned(data, model, km, ["event_id"])
        threshold = A.fit_threshold(scored, THRESHOLD_RANK)
        flagged = scored.filter(F.col("sq_distance") >= F.lit(threshold)).select("event_id", "cluster", "sq_distance")
        return materialised(spark, flagged)
    finally:
        data.unpersist()


def materialised(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a result to the shared work folder and return the stored table."""
    path = fresh_work_path(spark, "result")
    df.write.parquet(path)
    return spark.read.parquet(path)


def sampled_cost_sweep(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The raw-numeric cost curve fitted on a keyed sample, checked against all records.

    Each k is fitted on the sample only (cheap); ``sample_mean_cost`` scores the
    sample and ``full_mean_cost`` every complete record, for all k in one
    map-only pass, showing how well the sample stands in.  A sample of fewer
    distinct rows than k gives fewer clusters.
    """
    names, table = numeric_table(spark, data_dir, keep=["conn_id"])
    sample = table.filter(keyed_sample_condition(F.col("conn_id"), fraction, seed)).drop("conn_id")
    full = table.drop("conn_id")
    data = prepared(sample)
    try:
        models = {k: fit(data, names, k, FIRST_LOOK).centres for k in RAW_KS}
        costs = [
            {r["k"]: r for r in score_sets(rows, models, [], names, "k").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.avg("sq_distance").alias("m")).collect()}
            for rows in (data, full)
        ]
    finally:
        data.unpersist()
    out = [(k, *(x for cost in costs for x in (cost[k]["n"], cost[k]["m"]))) for k in RAW_KS]
    return spark.createDataFrame(
        out, "k int, sample_rows bigint, sample_mean_cost double, full_rows bigint, full_mean_cost double"
    )


def rolling_detector_backtest(spark: SparkSession, data_dir: str, window_days: int = 7, k: int = DETECTOR_K) -> DataFrame:
    """Refit the detector each day on the trailing week of records and score the next day.

    Training and new records are taken together by event day (``ts``).  For each
    day with at least ``window_days`` of history, a detector is fitted on the
    previous ``window_days`` days and scores that day's records.  One row per
    scored day: the rows fitted on and scored, the threshold, and how many records
    were flagged (far, or unplaceable such as unseen categories).  A day whose
    trailing week has no usable record gets no threshold and no flags.
    """
    cols = STORED_COLUMNS
    both = read_table(spark, data_dir, "conn_records").select(*cols).unionByName(
        read_table(spark, data_dir, "live_conns").select(*cols)
    )
    bounds = both.agg(F.to_date(F.min("ts")).alias("lo"), F.to_date(F.max("ts")).alias("hi")).first()

    def between(start: dt.date, end: dt.date) -> DataFrame:
        """Records from ``start`` to before ``end``; comparing ``ts`` itself lets Spark skip files."""
        at = [F.to_timestamp_ntz(F.lit(f"{d} 00:00:00")) for d in (start, end)]
        return both.filter((F.col("ts") >= at[0]) & (F.col("ts") < at[1]))

    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, n_train bigint, n_scored bigint, threshold double, n_flagged bigint, flagged_share double")
    out = []
    day = bounds["lo"] + dt.timedelta(days=window_days)
    while day <= bounds["hi"]:
        train = between(day - dt.timedelta(days=window_days), day)
        test = between(day, day + dt.timedelta(days=1))
        if fitting_rows(train, NUMERIC, CATEGORICAL).isEmpty():
            out.append((day, 0, test.count(), None, None, None))
            day += dt.timedelta(days=1)
            continue
        det = fit_detector(spark, train, k)
        r = A.score(det, test.select(*cols)).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_anomaly"), 1)).alias("f")
        ).first()
        n, f = int(r["n"]), int(r["f"])
        out.append((day, det.features.n_rows, n, det.threshold, f, f / n if n else None))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(
        out, "day date, n_train bigint, n_scored bigint, threshold double, n_flagged bigint, flagged_share double"
    )


def formula_cluster_sizes_k100(spark: SparkSession, data_dir: str) -> DataFrame:
    """k=100 fitted through the R formula ``~ .`` over the 38 numerics, cluster sizes over all complete records.

    The formula route names features the way the plotting notebook does
    (every column of the numeric table); the sizes use the exact nearest
    centre of the fitted model, ties to the lower id.
    """
    from clusterlens.operators.clustering import fit_kmeans_formula

    records = read_table(spark, data_dir, "conn_records").filter(complete_condition(NUMERIC))
    numeric = records.select(*[F.col(f"`{n}`").cast("double").alias(n) for n in NUMERIC])
    data = prepared(numeric)
    try:
        model = fit_kmeans_formula(data, "~ .", k=100, max_iter=40, seed=42, tol=1e-4)
    finally:
        data.unpersist()
    names, table = numeric_table(spark, data_dir)
    return EV.cluster_sizes(assigned(table, names, model, [])).select("cluster", "n_rows")
