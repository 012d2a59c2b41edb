"""Ordered operators that stay balanced when one group holds a large share of the rows.

* ``top_n_per_key`` filters a row number right on its window, which Spark runs as
  a group limit before and after the shuffle (at most n rows per key and task move).
* ``first_and_last`` uses ``min``/``max`` over a struct: a map-side-combined
  aggregation, never a whole group in one task.
* ``global_position`` numbers rows in a total order by a range-partitioned sort.
* ``neighbours`` (lag/lead) and ``rank_in_groups`` use a window per group when a
  count proves every group small, and otherwise build on those positions with
  equi-joins and aggregations instead of one window partition per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



# A window partition (one group, sorted in one task) is used only below this many rows.
MAX_GROUP_ROWS = 5_000_000


def top_n_per_key(df: DataFrame, key: str, order: Sequence[Column], n: int,
                  rank_name: str = "rn") -> DataFrame:
    """Keep the first ``n`` rows per key under ``order`` with their 1-based position.

    The row-number filter sits directly on the window, which Spark turns into a
    group limit applied before and after the shuffle, so at most ``n`` rows per key
    and input partition cross the network.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def first_and_last(df: DataFrame, key: str, order: Sequence[Column | str], cols: Sequence[str]) -> DataFrame:
    """First and last row per key under ``order`` (ascending, NULLs first as in min), as structs.

    Uses ``min``/``max`` over a struct of the ordering terms and the wanted
    columns: a map-side-combined aggregation, safe for a key that holds a large
    share of the rows.
    """
    terms = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*terms, *[F.col(c) for c in cols])
    return df.groupBy(key).agg(F.min(packed).alias("first"), F.max(packed).alias("last"),
                               F.count(F.lit(1)).alias("rows"))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort all rows and number them 1..n in that order, without a single-task window.

    The frame is range-partitioned and sorted by ``order`` and checkpointed (so
    the layout cannot change between the two passes below); row counts per
    partition give each partition's offset, and a row's position is its
    partition's offset plus its index within the partition. ``order`` must be a
    total order for the numbering to be repeatable.
    """
    spark = df.sparkSession
    from strata.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    laid = (df.orderBy(*order)
            .withColumn("__part", F.spark_partition_id())
            .withColumn("__idx", F.monotonically_increasing_id())
            .checkpoint(eager=True))
    sizes = laid.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    within = F.col("__idx") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (laid.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn(name, (F.col("__offset") + within + 1).cast("bigint"))
            .drop("__part", "__idx", "__offset"))


def largest_group(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Rows in the largest group (a map-side-combined count per group, then a max)."""
    top = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n")).agg(F.max("__n")).first()[0]
    return int(top or 0)


def position_in_order(df: DataFrame, order: Sequence[Column], name: str = "position",
                      max_rows: int = MAX_GROUP_ROWS, size_bound: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order``.

    A frame proven small (at most ``max_rows`` rows) is numbered by
    ``row_number()`` over one ordered window; a larger one by ``global_position``,
    which never puts all rows in one task. ``size_bound`` is a known upper bound
    on the row count (such as the count of the table the frame derives from);
    without it the frame is counted.
    """
    rows = size_bound if size_bound is not None else df.count()
    if rows <= max_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_position(df, order, name)


def neighbours(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], cols: Sequence[str],
               name: str = "__pos", max_group_rows: int = MAX_GROUP_ROWS,
               size_bound: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the values of the previous and next row of the same group.

    When a count shows every group below ``max_group_rows``, this is ``lag``/``lead``
    over ``Window.partitionBy(group).orderBy(order)``. Otherwise a group holding a
    large share of the rows would sit in one task, so all rows are numbered in
    (group, order) by a range-partitioned sort and each row meets its neighbour
    through an equi-join on the position, a key that is unique.
    ``order`` must make the order total within each group. ``size_bound`` is a
    known upper bound on the largest group; without it the groups are counted.
    """
    largest = size_bound if size_bound is not None else largest_group(df, group_cols)
    if largest <= max_group_rows:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        out = df
        for c in cols:
            out = out.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))
        return out
    full = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    pos = global_position(df, full, name)

    def attach(frame: DataFrame, shift: int, prefix: str) -> DataFrame:
        side = pos.select(F.col(name).alias("__npos"), *[F.col(g).alias(f"__g_{g}") for g in group_cols],
                          *[F.col(c).alias(f"__v_{c}") for c in cols]).alias(f"__{prefix}")
        base = frame.alias("__base")
        cond = (F.col(f"__base.{name}") + F.lit(shift)) == F.col(f"__{prefix}.__npos")
        for g in group_cols:
            cond = cond & F.col(f"__base.{g}").eqNullSafe(F.col(f"__{prefix}.__g_{g}"))
        joined = base.join(side, cond, "left")
        return joined.select(*[F.col(f"__base.{c}").alias(c) for c in frame.columns],
                             *[F.col(f"__{prefix}.__v_{c}").alias(f"{prefix}_{c}") for c in cols])

    return attach(attach(pos, -1, "prev"), 1, "next")


def rank_in_groups(df: DataFrame, group_cols: Sequence[str], value: str, name: str = "rank",
                   dense: bool = False, max_broadcast_rows: int = 1_000_000,
                   max_group_rows: int = MAX_GROUP_ROWS, size_bound: int | None = None) -> DataFrame:
    """Rank rows by ``value`` descending within groups (ties share a rank).

    ``rank`` skips after ties, ``dense=True`` does not. When a count shows every
    group below ``max_group_rows`` this is a ranking window per group. Otherwise
    (a few huge tasks when groups are few and large) rows are numbered by a
    range-partitioned sort on (group, value); a row's rank is the position of
    the first row with its value minus the group's first position, plus one.
    Those first positions come from aggregations over the numbered
    (checkpointed) rows, so the input is computed once.
    """
    from strata.operators.joins import broadcast_if_small
    largest = size_bound if size_bound is not None else largest_group(df, group_cols)
    if largest <= max_group_rows:
        w = Window.partitionBy(*group_cols).orderBy(F.col(value).desc_nulls_last())
        fn = F.dense_rank() if dense else F.rank()
        return df.withColumn(name, fn.over(w).cast("int"))
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(value).desc_nulls_last()]
    keyed = list(group_cols) + [value]
    pos = global_position(df, order, "__p")
    if dense:
        values = global_position(pos.select(*keyed).distinct(), order, "__v")
        firsts = values.select(*keyed, F.col("__v").alias("__vfirst"))
        starts = values.groupBy(*group_cols).agg(F.min("__v").alias("__gfirst"))
    else:
        firsts = pos.groupBy(*keyed).agg(F.min("__p").alias("__vfirst"))
        starts = pos.groupBy(*group_cols).agg(F.min("__p").alias("__gfirst"))
    firsts = firsts.select(*[F.col(c).alias(f"__k_{c}") for c in keyed], "__vfirst")
    starts = starts.select(*[F.col(c).alias(f"__s_{c}") for c in group_cols], "__gfirst")
    starts = broadcast_if_small(starts, max_rows=max_broadcast_rows)
    on_group = None
    for g in group_cols:
        term = firsts[f"__k_{g}"].eqNullSafe(starts[f"__s_{g}"])
        on_group = term if on_group is None else on_group & term
    per_value = firsts.join(starts, on_group, "inner").select(
        *[f"__k_{c}" for c in keyed], (F.col("__vfirst") - F.col("__gfirst") + 1).cast("int").alias(name))
    on_value = None
    for c in keyed:
        term = pos[c].eqNullSafe(per_value[f"__k_{c}"])
        on_value = term if on_value is None else on_value & term
    out = pos.join(per_value, on_value, "inner")
    return out.select(*[pos[c] for c in df.columns], per_value[name])
