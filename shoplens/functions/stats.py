"""Statistical column expressions that Spark lacks as built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of Wichura's algorithm AS 241 (PPND16), Applied Statistics 37(3), 1988,
# for the standard normal quantile: numerator and denominator polynomials, highest
# power first, for the central region |p - 0.5| <= 0.425 ...
_CENTRAL_NUM = [
    2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
    45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
    133.14166789178437745, 3.387132872796366608,
]
_CENTRAL_DEN = [
    5226.495278852854561, 28729.085735721942674, 39307.89580009271061,
    21213.794301586595867, 5394.1960214247511077, 687.1870074920579083,
    42.313330701600911252, 1.0,
]
# ... for the intermediate tail, r = sqrt(-log(min(p, 1 - p))) - 1.6 with r <= 5 ...
_NEAR_NUM = [
    7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
    1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
    4.6303378461565452959, 1.42343711074968357734,
]
_NEAR_DEN = [
    1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
    0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
    2.05319162663775882187, 1.0,
]
# ... and for the far tail, r - 5 when r > 5.
_FAR_NUM = [
    2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
    0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
    5.4637849111641143699, 6.6579046435011037772,
]
_FAR_DEN = [
    2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
    7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
    0.59983220655588793769, 1.0,
]


def _horner(coefficients: list[float], x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """Add `out`: the standard normal quantile (inverse CDF) of probabilities p in (0, 1).

    Intermediate terms are separate projections, each referenced several times,
    so the optimizer keeps them as shared columns instead of inlining one very
    large expression (which would defeat code generation).
    """
    t = {name: f"_nq_{name}" for name in ["p", "q", "rc", "rt", "central", "tail"]}
    q, rc, rt = F.col(t["q"]), F.col(t["rc"]), F.col(t["rt"])
    near = _horner(_NEAR_NUM, rt - F.lit(1.6)) / _horner(_NEAR_DEN, rt - F.lit(1.6))
    far = _horner(_FAR_NUM, rt - F.lit(5.0)) / _horner(_FAR_DEN, rt - F.lit(5.0))
    staged = (
        df.withColumn(t["p"], p)
        .withColumn(t["q"], F.col(t["p"]) - F.lit(0.5))
        .withColumn(t["rt"], F.sqrt(-F.log(F.least(F.col(t["p"]), F.lit(1.0) - F.col(t["p"])))))
        .withColumn(t["rc"], F.lit(0.180625) - q * q)
        .withColumn(t["central"], q * _horner(_CENTRAL_NUM, rc) / _horner(_CENTRAL_DEN, rc))
        .withColumn(t["tail"], F.when(rt <= F.lit(5.0), near).otherwise(far))
    )
    tail = F.col(t["tail"])
    value = F.when(F.abs(q) <= F.lit(0.425), F.col(t["central"])).otherwise(
        F.when(q < F.lit(0.0), -tail).otherwise(tail)
    )
    return staged.withColumn(out, value).drop(*t.values())
