"""What the detector's scores say over time: incidents of alerts, and stretches it could not judge.

Both are stretches of neighbouring rows in a sensor's series.  A row belongs to the stretch
that the newest mark up to it opened.  Series are cut into blocks, each looked through by its
own task, and a block takes over the newest mark from those before it, so a stretch may run
over many blocks and one sensor may fill many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.schema import DEFAULTS, FEATURES

# Time of one block of alerts, and data_ids of one block of readings.
BLOCK_MS = 1 << 22
BLOCK_IDS = 1 << 16


def newest_mark(df: DataFrame, keys: Sequence[str], order: str, marked: Column, block: int, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the ``order`` value of the newest marked row up to each row, or strictly ``before`` it.

    Null where no row is marked so far.  Of rows with equal ``order``, the first counts as
    before the others.
    """
    keys = list(keys)
    blocked = df.withColumns({"_block": F.floor(F.col(order) / block), "_mark": F.when(marked, F.col(order))})
    here = Window.partitionBy(*keys, "_block").orderBy(order)
    here = here.rowsBetween(Window.unboundedPreceding, -1) if before else here
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of a series.
    carried = blocked.groupBy(*keys, "_block").agg(F.max("_mark").alias("_newest"))
    carried = carried.select(*keys, "_block", F.max("_newest").over(earlier).alias("_carried"))
    found = blocked.withColumn("_here", F.max("_mark").over(here)).join(carried, [*keys, "_block"])
    return found.withColumn(name, F.coalesce("_here", "_carried")).drop("_block", "_mark", "_here", "_carried")


def alert_incidents(alerts: DataFrame, keys: Sequence[str] = ("sensor_id",), gap_ms: int = DEFAULTS.horizon_ms) -> DataFrame:
    """One row per incident: alerts of a series of which none comes more than ``gap_ms`` after the one before.

    ``peak_ms`` is the earliest time of the largest distance, ``top_feature`` the feature whose
    squared errors add up to the most.
    """
    keys = list(keys)
    timed = newest_mark(alerts, keys, "ts_ms", F.lit(True), BLOCK_MS, "previous_ms", before=True)
    opens = F.coalesce(F.col("ts_ms") - F.col("previous_ms") > gap_ms, F.lit(True))
    grouped = newest_mark(timed, keys, "ts_ms", opens, BLOCK_MS, "start_ms")
    error = lambda f: (F.col(f) - F.col(f"pred_{f}")) * (F.col(f) - F.col(f"pred_{f}"))
    errors = F.array(*[F.sum(error(f)) for f in FEATURES])
    found = grouped.groupBy(*keys, "start_ms").agg(
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("n_alerts"),
        F.max(F.struct("distance", (-F.col("ts_ms")).alias("back_ms"))).alias("_peak"),
        errors.alias("_errors"),
    )
    top = F.element_at(F.array(*map(F.lit, FEATURES)), F.array_position("_errors", F.array_max("_errors")).cast("int"))
    peak = [F.col("_peak.distance").alias("max_distance"), (-F.col("_peak.back_ms")).alias("peak_ms")]
    return found.select(*keys, "start_ms", "end_ms", "n_alerts", *peak, top.alias("top_feature"))


def blind_spots(clean: DataFrame, scores: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """One row per stretch of clean readings without a usable score, ended only by a reading that has one.

    ``n_no_forecast`` of its readings were never scored, ``n_missing_value`` have only NaN distances.
    """
    keys = list(keys)
    judged = scores.groupBy(*keys, "data_id").agg(F.max(~F.isnan("distance")).alias("_judged"))
    readings = clean.select(*keys, "data_id", "ts_ms").join(judged, [*keys, "data_id"], "left")
    marked = newest_mark(readings, keys, "data_id", F.col("_judged"), BLOCK_IDS, "_since")
    stretch = marked.where(~F.coalesce("_judged", F.lit(False))).groupBy(*keys, "_since")
    return stretch.agg(
        F.min("data_id").alias("first_data_id"),
        F.max("data_id").alias("last_data_id"),
        F.min_by("ts_ms", "data_id").alias("start_ms"),
        F.max_by("ts_ms", "data_id").alias("end_ms"),
        F.count("*").alias("n_readings"),
        F.count_if(F.col("_judged").isNull()).alias("n_no_forecast"),
        F.count_if(~F.col("_judged")).alias("n_missing_value"),
    ).drop("_since")
