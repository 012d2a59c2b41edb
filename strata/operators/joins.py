"""Join strategies: size-checked broadcast, salted skew join and range join."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A dimension is broadcast only below this many rows (about 60 MB of the narrow
# projections the lake joins); larger ones take a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, bound: DataFrame | None = None,
                       max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when a row count proves it small.

    ``bound`` is a frame at least as large as ``dim`` that is cheap to count,
    such as the raw extract a deduplicated dimension is built from. Counting the
    bound runs one scan; when it exceeds ``max_rows`` the dimension is returned
    unhinted and the planner chooses a shuffle join (adaptive execution may still
    convert it once the real size is measured).
    """
    rows = (bound if bound is not None else dim).count()
    if rows <= max_rows:
        return F.broadcast(dim)
    log.info("dimension has %d rows, above %d: joining with a shuffle", rows, max_rows)
    return dim


def salted_join(left: DataFrame, right: DataFrame, key: str, salts: int = 16,
                how: str = "inner", salt_source: Sequence[str] | None = None) -> DataFrame:
    """Equi-join on ``key`` that spreads every key over ``salts`` tasks.

    Each left row gets a salt from a hash of its own columns (``salt_source``,
    default: all columns), so the salt is repeatable on a retried task; each right
    row is copied once per salt. The result equals the plain join: every left row
    meets every right row of its key exactly once. Use it when a key holds a
    large share of the left side and the right side per key is small.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    source = [F.col(c) for c in (salt_source or left.columns)]
    salted_left = left.withColumn("__salt", F.pmod(F.xxhash64(*source), F.lit(salts)).cast("int"))
    salted_right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted_left.join(salted_right, on=[key, "__salt"], how=how)
    return joined.drop("__salt")


def range_join(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str,
               bucket_seconds: int = 86_400, extra: Column | None = None,
               broadcast_ranges_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Pair each point row with every range row where ``start <= point < end``.

    Ranges are cut into fixed time buckets and equi-joined to the point's bucket,
    so the join shuffles on the bucket number instead of comparing all pairs; a
    residual filter keeps exact matches. A range is copied once per bucket it
    spans, so the bucket width should be near the typical range length.
    ``extra`` is an additional join condition between the two sides. The bucketed
    ranges are broadcast when a count of them, copies included, proves them small.
    """
    width = F.lit(bucket_seconds)
    pts = points.withColumn("__bucket", F.floor(F.unix_seconds(F.col(point)) / width))
    first = F.floor(F.unix_seconds(F.col(start)) / width)
    # The end is exclusive: a range ending exactly on a bucket edge does not reach that bucket.
    last = F.floor((F.unix_micros(F.col(end)) - F.lit(1)) / F.lit(1_000_000) / width)
    rng = ranges.withColumn("__bucket", F.explode(F.sequence(first, last)))
    if rng.count() <= broadcast_ranges_rows:
        rng = F.broadcast(rng)
    cond = (pts["__bucket"] == rng["__bucket"]) & (pts[point] >= rng[start]) & (pts[point] < rng[end])
    if extra is not None:
        cond = cond & extra
    return pts.join(rng, cond, "inner").drop(pts["__bucket"]).drop(rng["__bucket"])


def skew_join(left: DataFrame, right: DataFrame, key: str, salts: int = 32,
              hot_share: float = 0.01, how: str = "inner", broadcast_rows: int = MAX_BROADCAST_ROWS,
              right_bound: DataFrame | None = None, left_keys: DataFrame | None = None) -> DataFrame:
    """Equi-join that splits only the hot keys of ``left`` over ``salts`` tasks.

    When a count of ``right`` (or of ``right_bound``, a frame at least as large)
    proves it small, it is broadcast instead: a broadcast join has no skew at all.

    Hot keys are those holding at least ``hot_share`` of the left rows (or of
    ``left_keys``, a frame with the same keys that is cheaper to count); there are
    at most ``1 / hot_share`` of them, so the list is broadcast with a proven size
    bound. Left rows of a hot key get a salt from a hash of their own values
    (repeatable when a task is retried); right rows of a hot key are copied once
    per salt, all other rows keep salt 0. Every left row meets every right row of
    its key exactly once, so the result equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if broadcast_rows > 0 and (right_bound if right_bound is not None else right).count() <= broadcast_rows:
        return left.join(F.broadcast(right), key, how)
    counted = left if left_keys is None else left_keys
    counts = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    threshold = counted.select((F.count(F.lit(1)) * F.lit(hot_share)).alias("__t"))
    hot = counts.where(F.col("__n") >= threshold.scalar()).select(key, F.lit(True).alias("__hot"))
    hot = F.broadcast(hot)
    salt_l = F.when(F.col("__hot"), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)))
    l2 = left.join(hot, key, "left").withColumn("__salt", F.coalesce(salt_l, F.lit(0)).cast("int")).drop("__hot")
    fan = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    r2 = right.join(hot, key, "left").withColumn("__salt", F.explode(fan)).drop("__hot")
    return l2.join(r2, [key, "__salt"], how).drop("__salt")
