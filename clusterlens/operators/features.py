"""Mixed feature vectors: numerics, one-hot categoricals and scaling.

A :class:`FeatureModel` is fitted with two aggregation passes over the fitting
rows: one counts each categorical value (the vocabularies), one computes each
numeric's sample standard deviation.  One-hot slot deviations follow exactly
from the value counts.  The model is small (a few hundred numbers and strings),
lives on the driver.  Fits take sparse vectors; scoring looks up what each
category value adds to a distance, so neither has a column for each value.

Layout: the numerics in order, then for each categorical its values ranked by
row count descending (ties by value, in code-point order) with one slot per
value except the last-ranked one, which encodes as all zeros.  Each slot is
divided by its sample standard deviation without centring; a slot that never
varies scales to 0.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clusterlens.functions.distance import double_literal, quote
from clusterlens.functions.nearest import distance_parts, nearest_mixed_centre
from clusterlens.operators.tables import fit_condition
from clusterlens.schema import CATEGORICAL, NUMERIC


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class FeatureModel:
    """Fitted vocabularies and scales for numeric plus one-hot features."""

    numeric: list[str]
    categorical: list[str]
    vocab: dict[str, list[tuple[str, int]]]
    n_rows: int
    numeric_std: list[float]
    scaled: bool = True
    extra: dict = field(default_factory=dict)

    # Slots -------------------------------------------------------------------
    def slots(self) -> list[tuple[str, str, str | None]]:
        """(feature, source_column, category) per slot, in layout order."""
        out: list[tuple[str, str, str | None]] = [(n, n, None) for n in self.numeric]
        for c in self.categorical:
            for value, _ in self.vocab[c][:-1]:
                out.append((f"{c}={value}", c, value))
        return out

    def std_devs(self) -> list[float | None]:
        """Sample standard deviation of every slot over the fitting rows."""
        out: list[float | None] = list(self.numeric_std)
        n = self.n_rows
        for c in self.categorical:
            for _, cnt in self.vocab[c][:-1]:
                out.append(math.sqrt(cnt * (n - cnt) / (n * (n - 1.0))) if n > 1 else None)
        return out

    def scales(self) -> list[float]:
        """1 / std_dev per slot, 0 where the deviation is 0 or undefined."""
        if not self.scaled:
            return [1.0] * len(self.slots())
        return [1.0 / s if s is not None and s > 0 and math.isfinite(s) else 0.0 for s in self.std_devs()]

    @property
    def width(self) -> int:
        return len(self.slots())

    def known_values(self) -> dict[str, list[str]]:
        return {c: [v for v, _ in self.vocab[c]] for c in self.categorical}

    # Expressions -------------------------------------------------------------
    def slot_sql(self, scaled: bool = True) -> list[str]:
        """One SQL expression per slot (raw or scaled value, as double)."""
        scales = self.scales() if scaled else [1.0] * self.width
        out = []
        for (feature, source, category), s in zip(self.slots(), scales):
            if category is None:
                expr = f"CAST({quote(source)} AS DOUBLE)"
                out.append(f"({expr} * {double_literal(s)})" if scaled else expr)
            else:
                out.append(f"CASE WHEN {quote(source)} = {_sql_str(category)} THEN {double_literal(s)} ELSE 0D END")
        return out

    def vectors(self, df: DataFrame) -> DataFrame:
        """The fitting rows of ``df`` as sparse vectors ``features`` of all slots."""
        split = [c for c in self.categorical if len(self.vocab[c]) > 1]  # a single value has no slot
        numbers, texts, codes, slots = ([f"{p}{i}" for i in range(n)] for p, n in zip("ntcs", (len(self.numeric), *[len(split)] * 3)))
        rows = df.select(
            *(F.col(quote(c)).cast("double").alias(n) for c, n in zip(self.numeric, numbers)),
            *(F.concat(F.lit("="), F.col(quote(c))).alias(t) for c, t in zip(split, texts)),
        )
        for c, text, code in zip(split, texts, codes):
            # Slots are named by these labels, and a name can't be empty as a value can.
            rows = StringIndexerModel.from_labels(["=" + v for v, _ in self.vocab[c]], text, code, "error").transform(rows)
        if split:
            rows = OneHotEncoder(inputCols=codes, outputCols=slots).fit(rows).transform(rows)
        rows = VectorAssembler(inputCols=[*numbers, *slots], outputCol="raw").transform(rows)
        return ElementwiseProduct(scalingVec=Vectors.dense(self.scales()), inputCol="raw", outputCol="features").transform(rows).select("features")

    def nearest(self, centres: np.ndarray) -> Column:
        """Struct (cluster, sq_distance) of a row's nearest centre; null fields if the row cannot be placed."""
        return nearest_mixed_centre(self.numeric, self.known_values(), self.scales(), centres)

    def parts(self, centres: np.ndarray, cluster: str) -> Column:
        """What each column, numerics first, adds to the distance to the centre in column ``cluster``."""
        return distance_parts(self.numeric, self.known_values(), self.scales(), centres, cluster)

    def transform(self, df: DataFrame, keep: Sequence[str], scaled: bool = True, prefix: str = "__f") -> tuple[list[str], DataFrame]:
        """Select the kept columns plus one double column per slot (``__f0``, ...)."""
        names = [f"{prefix}{i}" for i in range(self.width)]
        packed = "struct(" + ", ".join(f"{e} AS `{n}`" for e, n in zip(self.slot_sql(scaled), names)) + ")"
        return names, df.select(*keep, F.expr(packed).alias("__fs")).select(*keep, "__fs.*")

    def array_column(self, scaled: bool = True) -> Column:
        """All slots as one ``array<double>`` column."""
        return F.expr("array(" + ", ".join(self.slot_sql(scaled)) + ")")

    # Tables ------------------------------------------------------------------
    def layout_rows(self) -> list[tuple[int, str, str, str | None]]:
        return [(i, f, s, c) for i, (f, s, c) in enumerate(self.slots())]

    def scale_rows(self) -> list[tuple[int, str, float | None, float]]:
        return [
            (i, f, sd, sc)
            for i, ((f, _, _), sd, sc) in enumerate(zip(self.slots(), self.std_devs(), self.scales()))
        ]

    def index_rows(self) -> list[tuple[str, str, int, int, bool]]:
        out = []
        for c in self.categorical:
            vals = self.vocab[c]
            for i, (v, cnt) in enumerate(vals):
                out.append((c, v, i, cnt, i < len(vals) - 1))
        return out

    # Storage -----------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric": self.numeric,
                "categorical": self.categorical,
                "vocab": {c: [[v, n] for v, n in vals] for c, vals in self.vocab.items()},
                "n_rows": self.n_rows,
                "numeric_std": self.numeric_std,
                "scaled": self.scaled,
                "extra": self.extra,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureModel:
        d = json.loads(text)
        return cls(
            numeric=d["numeric"],
            categorical=d["categorical"],
            vocab={c: [(v, int(n)) for v, n in vals] for c, vals in d["vocab"].items()},
            n_rows=int(d["n_rows"]),
            numeric_std=[None if x is None else float(x) for x in d["numeric_std"]],
            scaled=bool(d.get("scaled", True)),
            extra=d.get("extra", {}),
        )


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """All numeric columns of a table but the excluded ones, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def fitting_rows(df: DataFrame, numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Rows usable for fitting: finite numerics and non-null categoricals."""
    return df.filter(fit_condition(numeric, categorical))


def fit_features(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    scaled: bool = True,
) -> FeatureModel:
    """Fit vocabularies and deviations over the fitting rows of ``df``."""
    rows = fitting_rows(df, numeric, categorical)
    stats = ", ".join(f"stddev_samp(CAST({quote(n)} AS DOUBLE)) AS s{i}" for i, n in enumerate(numeric))
    first = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"struct({stats})").alias("s") if numeric else F.lit(None).alias("s"),
    ).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no rows to fit features on")
    stds = [first["s"][f"s{i}"] for i in range(len(numeric))] if numeric else []
    stds = [None if s is None or (isinstance(s, float) and math.isnan(s)) else float(s) for s in stds]
    vocab: dict[str, list[tuple[str, int]]] = {c: [] for c in categorical}
    if categorical:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(quote(c)).alias("v")) for c in categorical])
        counts = rows.select(F.inline(pairs)).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        for r in counts.toLocalIterator():
            vocab[r["c"]].append((r["v"], int(r["n"])))
        for c in categorical:
            vocab[c].sort(key=lambda t: (-t[1], t[0]))
    return FeatureModel(list(numeric), list(categorical), vocab, n, stds, scaled)
