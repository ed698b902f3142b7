"""Exact quantiles per group without gathering a group's values in one task.

Rows are numbered in (group, value) order by the distributed ordered index, so
a large group spreads over many range partitions.  A per-group table of start
position and count (one row per group) locates each quantile's position
(n - 1) * p; only the two neighbouring rows per quantile pass the filter, and
the value is interpolated linearly between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.indexing import with_ordered_index


def exact_quantiles(df: DataFrame, keys, value: str, probs) -> DataFrame:
    """One row per group: q0, q1, ... at ``probs`` with linear interpolation (nulls skipped)."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    idx = with_ordered_index(vals, [*keys, "_v"], name="_pos")
    stats = idx.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    j = idx.join(stats, keys).withColumn("_r", F.col("_pos") - F.col("_start"))
    wanted = None
    picks = []
    for i, p in enumerate(probs):
        at = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(at), F.ceil(at)
        cond = (F.col("_r") == lo) | (F.col("_r") == hi)
        wanted = cond if wanted is None else (wanted | cond)
        picks.append((i, lo, hi, at))
    kept = j.filter(wanted)
    aggs = []
    for i, lo, hi, at in picks:
        v_lo = F.max(F.when(F.col("_r") == lo, F.col("_v")))
        v_hi = F.max(F.when(F.col("_r") == hi, F.col("_v")))
        frac = F.max(at - lo)
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(f"q{i}"))
    return kept.groupBy(*keys).agg(*aggs)
