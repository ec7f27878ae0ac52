"""Top-n per group that stays balanced when one group is huge.

A window partitioned by the group key sends each group to one task. When
one key holds a large share of the rows (a very active user, a bestseller)
that task would sort all of them. With a literal ``n`` Spark plans a
partial group limit (``WindowGroupLimit``) in every map task, so at most
``n`` rows per group and task reach the shuffle. A per-row limit column
defeats that optimisation; then rows are first ranked within (group, salt),
which spreads a hot group over ``salt_buckets`` tasks, and only ``n`` rows
per salt survive to the exact ranking per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    n: int | str,
    rank_col: str = "rank",
    salt: Column | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (a total order).

    ``n`` is a literal or the name of a per-row column holding the group's
    limit. ``salt`` (defaults to a hash of the row's other columns) decides
    how a group is spread before the exact final ranking; it must be
    deterministic so a retried task places rows the same way.
    """
    final = Window.partitionBy(*group_cols).orderBy(*order_by)
    if isinstance(n, int) and salt is None:
        ranked = df.withColumn(rank_col, F.row_number().over(final))
        return ranked.where(F.col(rank_col) <= n)
    limit = F.lit(n) if isinstance(n, int) else F.col(n)
    if salt is None:
        others = [F.col(c) for c in df.columns if c not in group_cols]
        salt = F.pmod(F.hash(*others), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_by)
    partial = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= limit)
    ranked = partial.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= limit)
    return ranked.drop("_salt", "_r")
