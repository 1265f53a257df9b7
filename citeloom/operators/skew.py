"""Skew-safe equi-join for heavy-tailed citation keys.

Citations are heavy-tailed: a hub paper may be cited by a tenth (or more) of
all papers, so joining on the cited id sends all of a hub's rows to one task.
``salted_join`` finds the hot keys of the large side, spreads each hot key's
rows over several salt values and copies the matching small-side rows once
per salt.  Cold keys join as usual (salt 0).

Size bounds:

* a key is hot when its rows hold more than ``bytes_per_split`` bytes, so there
  are at most (bytes joined / ``bytes_per_split``) hot keys: three million, or
  some 60 MB to broadcast, for 100 TB at the default;
* a hot key with ``n`` bytes gets ``ceil(n / bytes_per_split)`` salts, so every
  task sees at most about ``bytes_per_split`` of its large side, and the small
  side grows only by the copies of the hot keys' rows.

The salt comes from a hash of the large-side row (not ``rand()``), so a
recomputed task after an executor loss makes the same choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BYTES_PER_SPLIT = 32 << 20
ROW_BYTES = 16  # a row of two numbers


def hot_keys(
    big: DataFrame, key: str, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT, row_bytes: Column | None = None
) -> DataFrame:
    """``key, _splits`` for every key of ``big`` whose rows hold more than
    ``bytes_per_split`` bytes.  ``row_bytes`` estimates a row's size where rows
    carry more than two numbers."""
    size = F.lit(ROW_BYTES) if row_bytes is None else row_bytes
    return (
        big.groupBy(key)
        .agg(F.sum(size).alias("_bytes"))
        .where(F.col("_bytes") > F.lit(bytes_per_split))
        .select(key, F.ceil(F.col("_bytes") / F.lit(bytes_per_split)).cast("int").alias("_splits"))
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with hot keys split across tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).  ``salt_by``
    names the ``big`` columns hashed to pick a salt (default: the key's
    partner columns, all columns but ``key``).  ``hot`` may pass a hot-key
    table computed once for several joins on the same key (``hot_keys``).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(big, key, bytes_per_split)
    hot = F.broadcast(hot)
    salt_cols = list(salt_by) if salt_by else [c for c in big.columns if c != key] or [key]
    big_salted = (
        big.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.col("_splits")).cast("int"), F.lit(0)),
        )
        .drop("_splits")
    )
    small_salted = (
        small.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_splits") - 1)
                )
            ),
        )
        .drop("_splits")
    )
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
