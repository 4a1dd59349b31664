"""Scoring expressions: z-scores, nearest k-means centre, dense-network passes.

Everything here builds ordinary column expressions from model parameters,
so scoring runs inside whole-stage code generation with no Python UDF and
no join against the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.sources.models import Autoencoder, KMeansModel, Scaler


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zscore(value: str | Column, mean: float, std: float) -> Column:
    """``(value - mean) / std`` as a double."""
    return (col_of(value).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def zscores_null_as_zero(cols: Sequence[str], scaler: Scaler) -> list[Column]:
    """Standardise each feature; a NULL feature has z 0 (it takes the mean)."""
    return [
        F.coalesce(zscore(c, m, s), F.lit(0.0))
        for c, m, s in zip(cols, scaler.means, scaler.stds)
    ]


def zscores_of_filled(cols: Sequence[str], scaler: Scaler, eps: float = 0.0) -> list[Column]:
    """Replace NULL features by 0, then standardise (optionally ``std + eps``)."""
    return [
        zscore(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), m, s + eps)
        for c, m, s in zip(cols, scaler.means, scaler.stds)
    ]


def squared_distance(z: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum of squared differences, added in feature order."""
    total = None
    for zc, c in zip(z, center):
        diff = zc - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_center(z: Sequence[Column], model: KMeansModel) -> Column:
    """``struct(d2, centroid_id)`` of the nearest centre; ties go to the lowest id.

    ``least`` over ``(squared distance, id)`` structs orders by distance first
    and id second, which is exactly the tie rule.
    """
    candidates = [
        F.struct(squared_distance(z, center).alias("d2"), F.lit(cid).cast("bigint").alias("id"))
        for cid, center in sorted(model.centers.items())
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def forward(df: DataFrame, inputs: Sequence[str], net: Autoencoder, prefix: str = "_l") -> tuple[DataFrame, list[str]]:
    """Append the network's layer outputs to ``df``; return it and the output names.

    Each layer is its own projection, so every unit is computed once and
    deeper layers refer to the previous layer's columns rather than
    re-expanding its expressions. Filter scored rows by key before scoring,
    or after caching them: a filter on an output column would be rewritten
    into the output's full expression, which grows with every layer.
    """
    current = list(inputs)
    for number, layer in enumerate(net.layers, start=1):
        outputs = []
        exprs = []
        for j, (weights, bias) in enumerate(zip(layer.weights, layer.biases)):
            value = F.lit(float(bias))
            for name, w in zip(current, weights):
                value = value + F.lit(float(w)) * F.col(name)
            if layer.activation == "relu":
                value = F.greatest(value, F.lit(0.0))
            name = f"{prefix}{number}_{j}"
            outputs.append(name)
            exprs.append(value.alias(name))
        df = df.select("*", *exprs)
        current = outputs
    return df, current


def mean_squared_difference(a: Sequence[str], b: Sequence[str]) -> Column:
    """Mean over positions of ``(a_i - b_i)^2``, added in order."""
    total = None
    for x, y in zip(a, b):
        diff = F.col(x) - F.col(y)
        term = diff * diff
        total = term if total is None else total + term
    return total / F.lit(float(len(a)))
