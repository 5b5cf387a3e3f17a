"""Feature scaling for segmentation: robust scaling, the Yeo-Johnson power
transform and the model's four-feature vector.

Fitting reduces the data to a handful of scalars (quartiles, a power, a mean
and a spread per feature) in aggregation passes; only those scalars reach
the driver.  Applying a fitted scaler is a projection, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order of the model's features in the assembled vector.
MODEL_FEATURES = ["frequency", "monetary", "recency", "review_score"]
# Features that are power-transformed before robust scaling.
SKEWED_FEATURES = ["frequency", "monetary"]


# ---------------------------------------------------------------- robust scaling


@dataclass(frozen=True)
class RobustScaling:
    """Per feature: ``(x - median) / (q3 - q1)``, a zero spread becoming 1."""

    q1: dict[str, float]
    median: dict[str, float]
    q3: dict[str, float]

    @property
    def spread(self) -> dict[str, float]:
        return {c: (self.q3[c] - self.q1[c]) or 1.0 for c in self.median}

    def column(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        return (x - F.lit(self.median[c])) / F.lit(self.spread[c])

    def transform(self, df: DataFrame, key: str = "customer_unique_id", features: list[str] | None = None) -> DataFrame:
        features = features or list(self.median)
        return df.select(key, *[self.column(c).alias(c) for c in features])

    def to_json(self) -> str:
        return json.dumps({"q1": self.q1, "median": self.median, "q3": self.q3})

    @staticmethod
    def from_json(text: str) -> "RobustScaling":
        d = json.loads(text)
        return RobustScaling(d["q1"], d["median"], d["q3"])

    def parameters(self, spark) -> DataFrame:
        """The fitted quartiles as a small table, one row per feature."""
        rows = [(c, self.q1[c], self.median[c], self.q3[c], self.spread[c]) for c in self.median]
        return spark.createDataFrame(rows, "feature string, q1 double, median double, q3 double, spread double")


def fit_robust_scaling(
    df: DataFrame, features: list[str], approximate: bool = False, accuracy: int = 10000
) -> RobustScaling:
    """Quartiles of each feature in one aggregation.

    Exact quartiles interpolate linearly at ``p * (n - 1)`` (Spark's
    ``percentile``).  ``approximate`` uses ``percentile_approx``, whose rank
    error is at most ``n / accuracy``: 10000 keeps it within 0.001 * n.
    """
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        if approximate:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        else:
            q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs.append(q.alias(c))
    row = df.agg(*aggs).first()
    q1, med, q3 = {}, {}, {}
    for c in features:
        vals = row[c]
        if vals is None or any(v is None for v in vals):
            q1[c] = med[c] = q3[c] = 0.0
        else:
            q1[c], med[c], q3[c] = (float(v) for v in vals)
    return RobustScaling(q1, med, q3)


def robust_scaling(df: DataFrame, features: list[str] = MODEL_FEATURES, approximate: bool = False) -> DataFrame:
    """Scale each feature by its own median and interquartile range."""
    return fit_robust_scaling(df, features, approximate).transform(df, features=features)


# ---------------------------------------------------------------- Yeo-Johnson


def _log1p_abs(x: Column) -> Column:
    """sign(x) * ln(1 + |x|): the Jacobian term of the transform."""
    return F.signum(x) * F.log1p(F.abs(x))


def yeo_johnson_column(x: Column, lam: float) -> Column:
    """The textbook power map for one ``lam``."""
    x = x.cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(1 + x, lam) - 1) / lam
    if abs(lam - 2) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1 - x, 2 - lam) - 1) / (2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


@dataclass(frozen=True)
class YeoJohnson:
    """Fitted powers and the standardisation of the transformed values.

    For non-negative data the transform is evaluated as
    ``exp(lam * (ln(1 + x) - shift))``, an increasing affine image of the
    textbook map (times the sign of ``lam``).  Standardising gives the same
    values, but without the overflow or the loss of all precision that the
    textbook form suffers at powers far from 1 (mostly-one frequencies
    drive the power towards -80).
    """

    lambdas: dict[str, float]
    shift: dict[str, float]
    stable: dict[str, bool]
    mean: dict[str, float] = field(default_factory=dict)
    std: dict[str, float] = field(default_factory=dict)
    loglik: dict[str, float] = field(default_factory=dict)

    def raw(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        lam = self.lambdas[c]
        if not self.stable[c]:
            return yeo_johnson_column(x, lam)
        lx = F.log1p(x)
        if abs(lam) < 1e-12:
            return lx
        return F.lit(math.copysign(1.0, lam)) * F.exp(F.lit(lam) * (lx - F.lit(self.shift[c])))

    def column(self, c: str, source: Column | None = None) -> Column:
        std = self.std.get(c) or 0.0
        if std == 0.0:
            return F.lit(0.0)
        return (self.raw(c, source) - F.lit(self.mean[c])) / F.lit(std)

    def transform(self, df: DataFrame, key: str = "customer_unique_id") -> DataFrame:
        return df.select(key, *[self.column(c).alias(c) for c in self.lambdas])

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "YeoJohnson":
        return YeoJohnson(**json.loads(text))


def _log_variances(
    df: DataFrame, grids: dict[str, list[float]], bounds: dict[str, tuple[float, float] | None]
) -> dict[str, list[float | None]]:
    """Logarithm of the variance of each transformed feature, for every power of its grid.

    ``bounds`` holds the range of ln(1 + x) of non-negative features.  Each task
    reduces its rows to three sums per power, whose size doesn't depend on the data.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (c, grid) in enumerate(grids.items()):
                x = batch.column(at).drop_null().to_numpy(zero_copy_only=False)
                if not len(x):
                    continue
                stats = [_transformed(x, lam, bounds[c]) for lam in grid]
                mean = np.array([v.mean() for v in stats])
                within = np.array([v.var() * len(x) for v in stats])
                n = np.full(len(grid), float(len(x)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c] * len(grid)), pa.array(range(len(grid)), pa.int32()), pa.array(n), pa.array(n * mean), pa.array(within + n * mean**2), pa.array(within)],
                    names=["feature", "at", "n", "total", "squares", "within"],
                )

    parts = df.select(*grids).mapInArrow(moments, "feature string, at int, n double, total double, squares double, within double")
    sums = parts.groupBy("feature", "at").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares", "within")]).collect()
    out: dict[str, list[float | None]] = {c: [None] * len(grid) for c, grid in grids.items()}
    for row in sums:
        c, lam = row["feature"], grids[row["feature"]][row["at"]]
        variance = max(row["squares"] - row["total"] ** 2 / row["n"], row["within"]) / row["n"]
        if variance > 0 and math.isfinite(variance):
            scale = 0.0
            if bounds[c] and abs(lam) >= 1e-12:
                scale = 2 * lam * bounds[c][0 if lam < 0 else 1] - 2 * math.log(abs(lam))
            out[c][row["at"]] = math.log(variance) + scale
    return out


def _transformed(x: np.ndarray, lam: float, bounds: tuple[float, float] | None) -> np.ndarray:
    """The power map of ``x``; with ``bounds`` divided by its largest value and shifted to end at 0,
    so that neither large powers nor powers near 0 cost precision."""
    if bounds:
        return np.log1p(x) if abs(lam) < 1e-12 else np.expm1(lam * (np.log1p(x) - bounds[0 if lam < 0 else 1]))
    up, down = np.maximum(x, 0), np.maximum(-x, 0)
    with np.errstate(over="ignore"):
        high = np.log1p(up) if abs(lam) < 1e-12 else ((1 + up) ** lam - 1) / lam
        low = np.log1p(down) if abs(lam - 2) < 1e-12 else ((1 + down) ** (2 - lam) - 1) / (2 - lam)
    return np.where(x >= 0, high, -low)


def _grid(lo: float, hi: float, n: int) -> list[float]:
    return [lo + (hi - lo) * i / (n - 1) for i in range(n)]


def fit_yeo_johnson(
    df: DataFrame,
    features: list[str] = SKEWED_FEATURES,
    grid_points: int = 33,
    tolerance: float = 1e-8,
) -> YeoJohnson:
    """Maximum-likelihood power of each feature.

    The log-likelihood ``-(n/2) ln var(psi) + (lam - 1) sum(sign(x) ln(1+|x|))``
    is evaluated for a grid of powers per feature in one aggregation pass;
    the grid narrows around the best power (widening first while the best
    sits on an edge) until it is narrower than ``tolerance``.  A constant
    feature gets power 1.
    """
    cached = df.select(*[F.col(c).cast("double").alias(c) for c in features]).persist()
    try:
        first = cached.agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.min(c).alias(f"{c}__min") for c in features],
            *[F.sum(_log1p_abs(F.col(c))).alias(f"{c}__jac") for c in features],
            *[F.min(F.log1p(F.col(c))).alias(f"{c}__lmin") for c in features],
            *[F.max(F.log1p(F.col(c))).alias(f"{c}__lmax") for c in features],
            *[F.var_pop(c).alias(f"{c}__var") for c in features],
        ).first()
        n = float(first["_n"])
        stable = {c: first[f"{c}__min"] is not None and first[f"{c}__min"] >= 0 for c in features}
        jac = {c: float(first[f"{c}__jac"] or 0.0) for c in features}
        lmin = {c: float(first[f"{c}__lmin"] or 0.0) for c in features}
        lmax = {c: float(first[f"{c}__lmax"] or 0.0) for c in features}
        constant = {c: n == 0 or not first[f"{c}__var"] for c in features}

        def loglik(c: str, lam: float, lnvar) -> float:
            if lnvar is None or (isinstance(lnvar, float) and math.isnan(lnvar)):
                return -math.inf
            return -n / 2.0 * lnvar + (lam - 1.0) * jac[c]

        ranges = {c: (-4.0, 4.0) for c in features if not constant[c]}
        best = {c: (1.0, -math.inf) for c in features}
        while ranges:
            grids = {c: _grid(lo, hi, grid_points) for c, (lo, hi) in ranges.items()}
            spread = _log_variances(cached, grids, {c: (lmin[c], lmax[c]) if stable[c] else None for c in grids})
            nxt = {}
            for c, g in grids.items():
                vals = [loglik(c, lam, spread[c][i]) for i, lam in enumerate(g)]
                b = max(range(len(g)), key=lambda i: vals[i])
                if vals[b] > best[c][1]:
                    best[c] = (g[b], vals[b])
                lo, hi = ranges[c]
                width = hi - lo
                if vals[b] == -math.inf:
                    continue  # no power in reach has a likelihood
                if b == 0:
                    nxt[c] = (lo - 3 * width, lo + width / (grid_points - 1))
                elif b == len(g) - 1:
                    nxt[c] = (hi - width / (grid_points - 1), hi + 3 * width)
                elif width > tolerance * max(1.0, abs(g[b])):
                    step = width / (grid_points - 1)
                    nxt[c] = (g[b] - step, g[b] + step)
            ranges = nxt
        lambdas = {c: (1.0 if constant[c] else best[c][0]) for c in features}
        shift = {c: (lmin[c] if lambdas[c] < 0 else lmax[c]) for c in features}
        model = YeoJohnson(lambdas, shift, stable, loglik={c: best[c][1] for c in features})
        stats = cached.agg(
            *[F.avg(model.raw(c)).alias(f"{c}__mean") for c in features],
            *[F.stddev_pop(model.raw(c)).alias(f"{c}__std") for c in features],
        ).first()
        mean = {c: float(stats[f"{c}__mean"] or 0.0) for c in features}
        std = {c: float(stats[f"{c}__std"] or 0.0) for c in features}
        return YeoJohnson(lambdas, shift, stable, mean, std, {c: best[c][1] for c in features})
    finally:
        cached.unpersist()


def yeo_johnson_fit_table(df: DataFrame, features: list[str] = SKEWED_FEATURES) -> DataFrame:
    """The fitted power and the number of rows per feature, as a table."""
    m = fit_yeo_johnson(df, features)
    n = df.count()
    return df.sparkSession.createDataFrame(
        [(c, float(m.lambdas[c]), n) for c in features], "feature string, lambda double, n bigint"
    )


def yeo_johnson_transform(
    df: DataFrame, lambdas: dict[str, float] | None = None, features: list[str] = SKEWED_FEATURES
) -> DataFrame:
    """Power-transform and standardise; with ``lambdas`` those powers are used
    as given, otherwise they are fitted on ``df``."""
    if lambdas is None:
        model = fit_yeo_johnson(df, features)
    else:
        model = _with_powers(df, lambdas)
    return df.select("customer_unique_id", *[model.column(c).alias(c) for c in model.lambdas])


def _with_powers(df: DataFrame, lambdas: dict[str, float]) -> YeoJohnson:
    feats = list(lambdas)
    first = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in feats],
        *[F.min(F.log1p(F.col(c).cast("double"))).alias(f"{c}__lmin") for c in feats],
        *[F.max(F.log1p(F.col(c).cast("double"))).alias(f"{c}__lmax") for c in feats],
    ).first()
    stable = {c: first[f"{c}__min"] is not None and first[f"{c}__min"] >= 0 for c in feats}
    shift = {
        c: float((first[f"{c}__lmin"] if lambdas[c] < 0 else first[f"{c}__lmax"]) or 0.0) for c in feats
    }
    model = YeoJohnson(dict(lambdas), shift, stable)
    stats = df.agg(
        *[F.avg(model.raw(c)).alias(f"{c}__mean") for c in feats],
        *[F.stddev_pop(model.raw(c)).alias(f"{c}__std") for c in feats],
    ).first()
    return YeoJohnson(
        dict(lambdas),
        shift,
        stable,
        {c: float(stats[f"{c}__mean"] or 0.0) for c in feats},
        {c: float(stats[f"{c}__std"] or 0.0) for c in feats},
    )


# ---------------------------------------------------------------- assembly


@dataclass(frozen=True)
class FeatureScaler:
    """Yeo-Johnson on the skewed features, then robust scaling of all four."""

    power: YeoJohnson
    robust: RobustScaling

    def columns(self) -> list[Column]:
        out = []
        for c in MODEL_FEATURES:
            src = self.power.column(c) if c in self.power.lambdas else F.col(c)
            out.append(self.robust.column(c, src))
        return out

    def transform(self, df: DataFrame, key: str = "customer_unique_id") -> DataFrame:
        return df.select(key, F.array(*self.columns()).alias("features"))

    def to_json(self) -> str:
        return json.dumps({"power": self.power.to_json(), "robust": self.robust.to_json()})

    @staticmethod
    def from_json(text: str) -> "FeatureScaler":
        d = json.loads(text)
        return FeatureScaler(YeoJohnson.from_json(d["power"]), RobustScaling.from_json(d["robust"]))


def fit_feature_scaler(baseline: DataFrame) -> FeatureScaler:
    power = fit_yeo_johnson(baseline, SKEWED_FEATURES)
    powered = baseline.select(
        *[(power.column(c) if c in SKEWED_FEATURES else F.col(c).cast("double")).alias(c) for c in MODEL_FEATURES]
    )
    return FeatureScaler(power, fit_robust_scaling(powered, MODEL_FEATURES))


def feature_assembly(baseline: DataFrame) -> DataFrame:
    """The model's four-feature vector per baseline customer."""
    return fit_feature_scaler(baseline).transform(baseline)


# DuckDB statement of robust scaling over a baseline query (quantile_cont
# interpolates like Spark's percentile).
def robust_scaling_sql(baseline_sql: str) -> str:
    q = ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.5) AS {c}_m, quantile_cont({c}, 0.75) AS {c}_q3"
        for c in MODEL_FEATURES
    )
    cols = ", ".join(
        f"(CAST({c} AS DOUBLE) - {c}_m) / CASE WHEN {c}_q3 = {c}_q1 THEN 1 ELSE {c}_q3 - {c}_q1 END AS {c}"
        for c in MODEL_FEATURES
    )
    return f"WITH b AS ({baseline_sql}), q AS (SELECT {q} FROM b) SELECT customer_unique_id, {cols} FROM b, q"


def _clustering_input_sql() -> str:
    from .rfms import CLUSTERING_INPUT_SQL

    return CLUSTERING_INPUT_SQL


ROBUST_SCALING_SQL = robust_scaling_sql(_clustering_input_sql())
