"""Replicas and their ensemble: copy, bucket, quorum and mean.

Replicas are whole copies of a series, not shards: each keeps its own windows.
Their forecasts are gathered per (series, 100 ms event-time bucket); a bucket
yields one averaged forecast once it holds P usable forecasts, from the first P
in (ts_ms, data_id, replica, ...) order.  Fewer than P yield nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.schema import DEFAULTS, FEATURES


# Event time of one series whose forecasts are kept and written together.
SPAN_MS = 6 * 60 * 60 * 1000


def replicate(df: DataFrame, replicas: int = 3) -> DataFrame:
    """P copies of each row, tagged ``replica`` 0..P-1."""
    return df.withColumn("replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))).withColumn(
        "replica", F.col("replica").cast("int")
    )


def bucket_start(interval_ms: int = DEFAULTS.interval_ms) -> Column:
    """Epoch-aligned start of the half-open bucket [start, start + interval) holding ts_ms."""
    return F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(interval_ms))


def tumbling_buckets(df: DataFrame, interval_ms: int = DEFAULTS.interval_ms) -> DataFrame:
    return df.withColumn("bucket_start_ms", bucket_start(interval_ms))


def usable(df: DataFrame) -> Column:
    """A forecast with all five features present (a failed model call has none)."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def quorum_order() -> list[Column]:
    return [F.col(c) for c in ("ts_ms", "data_id", "replica", "emitted_ts", *FEATURES)]


def ensemble_quorum(
    forecasts: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    replicas: int = 3,
    interval_ms: int = DEFAULTS.interval_ms,
) -> DataFrame:
    """The first P usable forecasts of each (series, bucket) that has at least P.

    Ranked with a window partitioned by (series, bucket): buckets hold a handful
    of rows, so no task ever holds a whole series.
    """
    keys = list(keys)
    b = tumbling_buckets(forecasts.filter(usable(forecasts)), interval_ms)
    part = Window.partitionBy(*keys, "bucket_start_ms")
    ranked = b.withColumn("rank", F.row_number().over(part.orderBy(*quorum_order())).cast("int")).withColumn(
        "_size", F.count(F.lit(1)).over(part)
    )
    return ranked.filter((F.col("_size") >= replicas) & (F.col("rank") <= replicas)).select(
        *keys, "bucket_start_ms", "rank", "replica", "data_id", "ts_ms", *FEATURES
    )


def ensemble_mean(quorum: DataFrame, keys: Sequence[str] = ("sensor_id",), replicas: int = 3) -> DataFrame:
    """Per (series, bucket): the mean of each feature; id and time of the last member."""
    keys = list(keys)
    last = F.max_by(F.struct("data_id", "ts_ms"), F.col("rank")).alias("_last")
    return (
        quorum.groupBy(*keys, "bucket_start_ms")
        .agg(last, *[F.avg(f).alias(f) for f in FEATURES])
        .select(*keys, "bucket_start_ms", "_last.data_id", "_last.ts_ms", *FEATURES)
    )


def missed_quorum_buckets(
    forecasts: DataFrame,
    keys: Sequence[str] = ("sensor_id",),
    replicas: int = 3,
    interval_ms: int = DEFAULTS.interval_ms,
) -> DataFrame:
    """Buckets that got forecasts, but fewer than P usable ones."""
    keys = list(keys)
    ok = usable(forecasts)
    return (
        tumbling_buckets(forecasts, interval_ms)
        .groupBy(*keys, "bucket_start_ms")
        .agg(
            F.count(F.when(ok, F.lit(1))).alias("n_usable"),
            F.count(F.when(~ok, F.lit(1))).alias("n_failed"),
        )
        .filter(F.col("n_usable") < replicas)
    )


def first_per_bucket(
    forecasts: DataFrame, keys: Sequence[str], interval_ms: int = DEFAULTS.interval_ms
) -> DataFrame:
    """With one replica the ensemble passes forecasts through, one per bucket.

    If a series has several forecasts in one bucket, the lowest (ts_ms, data_id)
    wins.  Rows are shuffled by series and span of time, so neighbours, which compress
    well, are stored together and a series' lines of text need no further shuffle.
    """
    keys = list(keys)
    cols = [c for c in forecasts.columns if c not in keys and c not in ("ts_ms", "data_id")]
    best = F.min(F.struct("ts_ms", "data_id", *cols)).alias("_best")
    bucketed = forecasts.withColumn("_bucket", bucket_start(interval_ms))
    spans = bucketed.withColumn("_span", F.floor(F.col("_bucket") / SPAN_MS)).repartition(*keys, "_span")
    return (
        spans.groupBy(*keys, "_span", "_bucket")
        .agg(best)
        .select(*keys, "_best.data_id", "_best.ts_ms", *[F.col(f"_best.{c}").alias(c) for c in cols])
    )
