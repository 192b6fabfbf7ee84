"""Time-tolerance joins.

``tolerance_join`` pairs rows of two frames with the same key whose timestamps lie
within a window of each other.  Instead of an equi-join on the key alone (which
compares every pair of a busy key), both sides carry a coarse time bucket: the
left side its own bucket, the right side every bucket its tolerance window can
touch.  The join key then becomes (key, bucket), which spreads a hot key over
many tasks and bounds the pairs compared to those close in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_seconds


def tolerance_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                   before_s: float, after_s: float, how: str = "inner", bucket_s: float | None = None) -> DataFrame:
    """Join rows where ``left_time - before_s <= right_time <= left_time + after_s``.

    ``right`` columns must not clash with ``left`` columns except ``key``; the
    result keeps ``key`` once.  ``how`` is ``inner`` or ``left``.
    """
    width = float(bucket_s or max(before_s + after_s, 1.0))
    lt = epoch_seconds(left_time)
    rt = epoch_seconds(right_time)
    lb = left.withColumn("_tb", F.floor(lt / width))
    # Right row at r is wanted by left rows with r - after <= l <= r + before.
    rb = (
        right.withColumnRenamed(key, "_rk")
        .withColumn("_tb", F.explode(F.sequence(F.floor((rt - after_s) / width), F.floor((rt + before_s) / width))))
    )
    ltc = epoch_seconds(left_time)
    rtc = epoch_seconds(right_time)
    cond = (
        (F.col(key) == F.col("_rk")) & (lb["_tb"] == rb["_tb"])
        & (rtc >= ltc - before_s) & (rtc <= ltc + after_s)
    )
    out = lb.join(rb, cond, how)
    return out.drop("_tb", "_rk")


def with_event_before(points: DataFrame, events: DataFrame, key: str, point_time: str, event_time: str,
                      lookback_s: float, flag: str) -> DataFrame:
    """``points`` with boolean ``flag``: an event of the same ``key`` at a time in ``[t - lookback_s, t]``.

    An existence test built so that no task holds more than one day of one key's
    events, however busy the key.  Events are reduced to one row per (key, day)
    with the day's first and last time - partially aggregated before the shuffle -
    and each point is expanded to the days its window touches (points are the
    small side).  A day strictly inside the window needs any event; the first day
    needs its last event at or after ``t - lookback_s``, the last day its first
    event at or before ``t``.  Only a window inside a single day (look-back under
    a day) also compares raw event times, joined on (key, day).
    """
    t = F.col(point_time)
    lower = t - F.make_interval(secs=F.lit(float(lookback_s)))
    pts = points.select(F.col(key).alias("_k"), t.alias("_t"), lower.alias("_lo"), F.to_date(lower).alias("_lo_day"),
                        F.to_date(t).alias("_hi_day")).where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).distinct()
    ev = events.select(F.col(key).alias("_k"), F.col(event_time).alias("_e")).where(
        F.col("_k").isNotNull() & F.col("_e").isNotNull()).withColumn("_d", F.to_date("_e"))
    days = ev.groupBy("_k", "_d").agg(F.min("_e").alias("_first"), F.max("_e").alias("_last"))
    span = pts.where(F.col("_lo_day") < F.col("_hi_day")).select(
        "_k", "_t", "_lo", "_lo_day", "_hi_day", F.explode(F.sequence("_lo_day", "_hi_day")).alias("_d"))
    d = F.col("_d")
    ok = (((d > F.col("_lo_day")) & (d < F.col("_hi_day")))
          | ((d == F.col("_lo_day")) & (F.col("_last") >= F.col("_lo")))
          | ((d == F.col("_hi_day")) & (F.col("_first") <= F.col("_t"))))
    hits = span.join(days, ["_k", "_d"]).where(ok).select("_k", "_t")
    if lookback_s < 86400:
        same_day = pts.where(F.col("_lo_day") == F.col("_hi_day")).select("_k", "_t", "_lo", F.col("_hi_day").alias("_d"))
        hits = hits.unionByName(same_day.join(ev, ["_k", "_d"]).where(
            (F.col("_e") >= F.col("_lo")) & (F.col("_e") <= F.col("_t"))).select("_k", "_t"))
    hits = hits.distinct().withColumn(flag, F.lit(True))
    cond = (points[key] == hits["_k"]) & (points[point_time] == hits["_t"])
    out = points.join(hits, cond, "left")
    return out.select(*[points[c] for c in points.columns], F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def first_event_from(points: DataFrame, events: DataFrame, keys: list[str], point_time: str, event_time: str,
                     name: str) -> DataFrame:
    """``keys`` and ``name``: the first event of the same keys at or after the point's time.

    ``points`` has one row per ``keys``; those without such an event are left out.
    A busy key meets its point with one row per day, the day's first event.  Only
    events of the point's own day are compared one by one, joined on keys and day.
    """
    pts = points.select(*keys, F.col(point_time).alias("_t"), F.to_date(point_time).alias("_d"))
    ev = events.select(*keys, F.col(event_time).alias("_e"), F.to_date(event_time).alias("_d"))
    daily = ev.groupBy(*keys, F.col("_d").alias("_day")).agg(F.min("_e").alias("_e"))
    later = daily.join(pts, keys).where(F.col("_day") > F.col("_d")).select(*keys, "_e")
    same_day = ev.join(pts, [*keys, "_d"]).where(F.col("_e") >= F.col("_t")).select(*keys, "_e")
    return later.unionByName(same_day).groupBy(*keys).agg(F.min("_e").alias(name))


def last_event_until(points: DataFrame, events: DataFrame, point_id: str, key: str, point_time: str, event_time: str, value: str) -> DataFrame:
    """``point_id`` and ``value`` of the last event of the point's ``key`` at or before its time; the greatest value of a tie.

    Points without such an event are left out.  A busy key meets its points with one row per day, the day's last event;
    only events of a point's own day are compared one by one, joined on key and day.
    """
    pts = points.select(F.col(point_id).alias("_id"), F.col(key).alias("_k"), F.col(point_time).alias("_t"), F.to_date(point_time).alias("_d"))
    ev = events.select(F.col(key).alias("_k"), F.to_date(event_time).alias("_d"), F.struct(F.col(event_time).alias("at"), F.col(value).alias("value")).alias("_e"))
    daily = ev.groupBy("_k", F.col("_d").alias("_day")).agg(F.max("_e").alias("_e"))
    earlier = pts.join(daily, "_k").where(F.col("_day") < F.col("_d")).select("_id", "_e")
    same_day = pts.join(ev, ["_k", "_d"]).where(F.col("_e.at") <= F.col("_t")).select("_id", "_e")
    return earlier.unionByName(same_day).groupBy(F.col("_id").alias(point_id)).agg(F.max("_e").alias("_e")).select(point_id, F.col("_e.value").alias(value))
