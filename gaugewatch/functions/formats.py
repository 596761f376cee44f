"""The detector's text line formats, as native column expressions.

``format_string`` uses Java's formatter: ``%.2f`` rounds the shortest decimal
that reproduces the double half away from zero, prints NaN as ``NaN`` and keeps
the sign of a negative value that rounds to zero (``-0.00``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugewatch.schema import ALERT_HEADER, FEATURES, PRED_FEATURES

# Reading, outlier and prediction line: id, time, features.
READING_FORMAT = "%d, %d, [%.2f, %.2f, %.2f, %.2f, %.2f]"
# Score line: measured and predicted id, their times, measured and predicted features, distance.
SCORE_FORMAT = "[%d : %d] [%d : %d] [%.2f, %.2f, %.2f, %.2f, %.2f : %.2f, %.2f, %.2f, %.2f, %.2f] => %f"
# Alert line: no timestamps, no space after commas.
ALERT_FORMAT = "[%d : %d] [%.2f,%.2f,%.2f,%.2f,%.2f : %.2f,%.2f,%.2f,%.2f,%.2f] => %f"


def reading_line() -> Column:
    return F.format_string(READING_FORMAT, "data_id", "ts_ms", *FEATURES)


def score_line() -> Column:
    return F.format_string(
        SCORE_FORMAT, "data_id", "pred_data_id", "ts_ms", "ts_ms", *FEATURES, *PRED_FEATURES, "distance"
    )


def alert_line() -> Column:
    return F.format_string(ALERT_FORMAT, "data_id", "pred_data_id", *FEATURES, *PRED_FEATURES, "distance")


def alert_header() -> Column:
    return F.lit(ALERT_HEADER)
