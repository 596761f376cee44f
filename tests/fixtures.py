"""Small hand-made inputs with known answers."""

from gaugewatch.schema import FEATURES

# Ten readings of one sensor: warm-up, an outlier, pressure exactly 42, a
# distance of exactly 41 and one alert (window 3, horizon 200 ms).
TINY = [
    (1, 100, 1, 2, 3, 4, 5),
    (2, 200, 2, 3, 4, 5, 6),
    (3, 300, 3, 4, 5, 6, 7),
    (4, 400, 9, 9, 9, 9, 43),
    (5, 500, 5, 7, 4, 5, 6),
    (6, 600, 7, 7, 6, 7, 8),
    (7, 700, 9, 9, 9, 9, 42),
    (8, 800, 45, 15, 5, 6, 7),
    (9, 900, 45, 45, 45, 45, 1),
    (10, 1000, 1, 1, 1, 1, 42.25),
]

READING_DDL = "sensor_id bigint, data_id bigint, ts_ms bigint, " + ", ".join(f"{f} double" for f in FEATURES)


def tiny(spark, sensor_id=1):
    rows = [(sensor_id, r[0], r[1], *[float(x) for x in r[2:]]) for r in TINY]
    return spark.createDataFrame(rows, READING_DDL)
