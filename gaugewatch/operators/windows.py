"""Count windows over long series, without putting a series in one task.

A model window is the last W clean readings of a series, oldest first.  The
obvious plan, ``Window.partitionBy(series).orderBy(data_id)``, sorts a whole
series in one task; one sensor holding a third of the data would then stall the
job.  Instead:

1. ``number_series`` gives each row its 1-based ordinal ``n`` in its series.
   Rows are cut into blocks of ``data_id`` range; each block is ranked in its
   own task.  A block's offset is a running sum of block counts, taken in two
   levels so that no task sums a whole series' blocks: within groups of
   blocks, and over the (tiny) table of group totals.
2. ``window_frame`` cuts the ordinals into chunks of C rows (C + W - 1 fits the
   window operator's in-memory buffer) and copies the last
   W-1 rows of every chunk into the next one, so a sliding frame of W rows
   evaluated per (series, chunk) is exact for the chunk's own rows.  The copies
   are dropped again by ``own_rows``.  The overlap is counted in ordinals, since
   outliers and lost samples leave gaps in both ids and times.

Both steps shuffle on keys that split a hot series into many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugewatch.operators.ensemble import replicate

# data_id range ranked by one task when numbering a series.
BLOCK_IDS = 1 << 16
# Blocks per group when summing block counts into offsets.
GROUP_BLOCKS = 1 << 12
# Rows Spark's window operator keeps in memory per group before spilling
# (spark.sql.windowExec.buffer.in.memory.threshold); a chunk and its W - 1
# history rows are sized to fit.
WINDOW_BUFFER_ROWS = 4096


def default_chunk_rows(size: int) -> int:
    """Ordinals per chunk for a W-row window: fits the buffer, and at least W - 1."""
    return max(WINDOW_BUFFER_ROWS - (size - 1), size - 1, 1)


def number_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = ("data_id",),
    block_of: Column | None = None,
    block_ids: int = BLOCK_IDS,
    group_blocks: int = GROUP_BLOCKS,
) -> DataFrame:
    """Add ``n``, the 1-based ordinal of each row in its series by ``order``.

    ``block_of`` must be non-decreasing in ``order`` within a series; by default
    it is ``floor(data_id / block_ids)``.
    """
    keys = list(keys)
    if block_of is None:
        block_of = F.floor(F.col("data_id") / F.lit(block_ids))
    blocked = df.withColumn("_blk", block_of.cast("long"))
    ranked = blocked.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*order))
    )
    # One row per (series, block), and per (series, group of blocks): small next
    # to the rows, and summed in many tasks even for a single series.
    counts = (
        blocked.groupBy(*keys, "_blk")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_grp", F.floor(F.col("_blk") / F.lit(group_blocks)))
    )
    in_group = Window.partitionBy(*keys, "_grp").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier_groups = Window.partitionBy(*keys).orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = (
        counts.groupBy(*keys, "_grp")
        .agg(F.sum("_cnt").alias("_gcnt"))
        .select(*keys, "_grp", F.coalesce(F.sum("_gcnt").over(earlier_groups), F.lit(0)).alias("_goff"))
    )
    offsets = (
        counts.select(*keys, "_blk", "_grp", F.coalesce(F.sum("_cnt").over(in_group), F.lit(0)).alias("_boff"))
        .join(group_offsets, [*keys, "_grp"])
        .select(*keys, "_blk", (F.col("_goff") + F.col("_boff")).alias("_off"))
    )
    return (
        ranked.join(offsets, [*keys, "_blk"])
        .withColumn("n", (F.col("_off") + F.col("_rank")).cast("long"))
        .drop("_blk", "_rank", "_off")
    )


def window_frame(
    numbered: DataFrame, keys: Sequence[str], size: int, chunk_rows: int | None = None, replicas: int = 1
) -> tuple[DataFrame, WindowSpec]:
    """Chunk a numbered series and return it with the W-row sliding frame over it.

    Aggregates over the returned frame are exact for rows where ``own_rows``
    holds; the other rows are copies that only serve as history.

    With more than one of ``replicas`` each gets every row, tagged ``replica``, and a frame of its
    own.  They are made after the shuffle, where a chunk's rows have met, so one copy is moved.
    """
    if size < 1:
        raise ValueError("window size must be at least 1")
    chunk_rows = chunk_rows or default_chunk_rows(size)
    if chunk_rows < size - 1:
        raise ValueError("chunk_rows must be at least window size - 1")
    keys = list(keys)
    pos = F.col("n") - 1
    chunk = F.floor(pos / F.lit(chunk_rows))
    tail = F.pmod(pos, F.lit(chunk_rows)) >= F.lit(chunk_rows - (size - 1))
    targets = F.when(tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    chunked = numbered.withColumn("_own_chunk", chunk).withColumn("_chunk", F.explode(targets))
    if replicas > 1:
        chunked = replicate(chunked.repartition(*keys, "_chunk"), replicas)
        keys.append("replica")
    frame = Window.partitionBy(*keys, "_chunk").orderBy("n").rowsBetween(-(size - 1), 0)
    return chunked, frame


def own_rows(framed: DataFrame) -> DataFrame:
    """Drop the history copies made by ``window_frame``."""
    return framed.filter(F.col("_chunk") == F.col("_own_chunk")).drop("_chunk", "_own_chunk")


def is_evaluated(size: int, stride: int = 1) -> Column:
    """The window is full and the row falls on the stride, counted from n = 1."""
    cond = F.col("n") >= F.lit(size)
    if stride != 1:
        cond = cond & (F.pmod(F.col("n"), F.lit(stride)) == 0)
    return cond


def count_windows(
    clean: DataFrame, keys: Sequence[str], size: int = 100, numbered: bool = False, chunk_rows: int | None = None
) -> DataFrame:
    """For every clean reading: n, the window size so far and the window's data_ids."""
    df = clean if numbered else number_series(clean, keys)
    framed, frame = window_frame(df.select(*keys, "data_id", "n"), keys, size, chunk_rows)
    out = framed.select(
        *keys,
        "data_id",
        "n",
        F.least(F.col("n"), F.lit(size)).cast("int").alias("size"),
        F.collect_list("data_id").over(frame).alias("data_ids"),
        "_chunk",
        "_own_chunk",
    )
    return own_rows(out)


def full_windows(windows: DataFrame, size: int = 100) -> DataFrame:
    return windows.filter(is_evaluated(size))


def strided_windows(windows: DataFrame, size: int = 100, stride: int = 3) -> DataFrame:
    return windows.filter(is_evaluated(size, stride))
