"""Joins that stay balanced when one key holds a large share of the rows.

A shared carrier address, a corporate account or a big ring can put a third of
all rows behind one key.  ``salted_join`` spreads such a key over ``salts``
tasks: each row of the large side takes a salt from a hash of its own values,
and the small side (one or a few rows per key) is copied once per salt.
Adaptive execution's skew-join splitting would also catch it at run time; the
salt makes the plan balanced without relying on runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                salts: int = 16, salt_cols: list[str] | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``on``, spreading each key of ``big`` over ``salts`` tasks.

    ``small`` must be small per key: it is replicated ``salts`` times.  ``how``
    is 'inner' or 'left' (rows of ``big`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if salts <= 1:
        return big.join(small, on, how)
    cols = salt_cols or [c for c in big.columns if c not in on] or big.columns
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + [SALT], how).drop(SALT)
