"""Least squares with an effect per label and one slope, fitted on all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.relational import join_null_safe


def with_fitted_value(df: DataFrame, value: str, labels: Sequence[str], number: str, fitted: str = "fitted") -> DataFrame:
    """``df`` with the least-squares fit of ``value``: a constant, an effect for
    every value of each of the ``labels`` (null being one) and a slope times
    ``number``. None of these columns but the labels may hold nulls.

    One aggregate reduces the rows to means and spreads per combination of
    labels, which hold all that the fit needs. The labels must come from lists
    of bounded length: their combinations are solved on Spark's driver and
    broadcast back. Where effects cannot be told apart, the smallest ones are
    taken; the fitted values are the same for every choice.
    """
    cells = df.groupBy(*labels).agg(
        F.count(F.lit(1)).alias("n"), F.avg(number).alias("x"), F.avg(value).alias("y"),
        F.var_pop(number).alias("xx"), F.covar_pop(number, value).alias("xy")).collect()
    schema = T.StructType([df.schema[c] for c in labels] + [T.StructField("_tw_base", T.DoubleType()), T.StructField("_tw_slope", T.DoubleType())])
    if not cells:
        return df.withColumn(fitted, F.lit(None).cast("double"))
    effects = sorted({(i, c[i]) for c in cells for i in range(len(labels))}, key=repr)
    design = np.array([[1.0] + [float(c[i] == v) for i, v in effects] + [c["x"]] for c in cells])
    weight = np.sqrt([c["n"] for c in cells])
    # Within the combinations only the slope matters: all their spread is one more row.
    spread = np.sqrt(sum(c["n"] * c["xx"] for c in cells))
    shared = sum(c["n"] * c["xy"] for c in cells)
    rows = np.vstack([design * weight[:, None], [0.0] * (design.shape[1] - 1) + [spread]])
    wanted = np.append(weight * [c["y"] for c in cells], shared / spread if spread > 0 else 0.0)
    solution = np.linalg.lstsq(rows, wanted, rcond=None)[0]
    bases = design[:, :-1] @ solution[:-1]
    table = df.sparkSession.createDataFrame(
        [(*[c[i] for i in range(len(labels))], float(b), float(solution[-1])) for c, b in zip(cells, bases)], schema)
    joined = join_null_safe(df, F.broadcast(table), list(labels))
    return joined.withColumn(fitted, F.col("_tw_base") + F.col("_tw_slope") * F.col(number)).drop("_tw_base", "_tw_slope")
