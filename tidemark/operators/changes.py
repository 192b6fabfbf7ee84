"""Account change logs: distinct changes, neighbours, and state as of a time.

A change is a distinct ``(user_id, changed_at, subscription, payment)`` row of the
account history.  Changes of a user are ordered by ``(changed_at, subscription,
payment)`` with nulls lowest, which settles two changes at one instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.states import is_free, is_paid

CHANGE_ORDER = ("changed_at", "subscription", "payment")


def distinct_changes(history: DataFrame) -> DataFrame:
    """Distinct changes with the latest expiration written for them.

    Output: user_id, changed_at, subscription, payment, expiration_date.
    """
    return (
        history.groupBy(
            "user_id", "changed_at",
            F.col("subscription_set_to").alias("subscription"),
            F.col("payment_set_to").alias("payment"),
        )
        .agg(F.max("expiration_date_set_to").alias("expiration_date"))
    )


def user_order() -> Window:
    """Window over one user's changes in change order."""
    return Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in CHANGE_ORDER])


def with_neighbours(changes: DataFrame) -> DataFrame:
    """Add prev_/next_ subscription, payment and changed_at, and ``seq`` from 1."""
    w = user_order()
    return (
        changes.withColumn("seq", F.row_number().over(w))
        .withColumn("prev_subscription", F.lag("subscription").over(w))
        .withColumn("prev_payment", F.lag("payment").over(w))
        .withColumn("prev_changed_at", F.lag("changed_at").over(w))
        .withColumn("next_subscription", F.lead("subscription").over(w))
        .withColumn("next_payment", F.lead("payment").over(w))
        .withColumn("next_changed_at", F.lead("changed_at").over(w))
    )


def state_key() -> Column:
    """Struct ordering changes: greatest is latest (changed_at, then subscription, payment)."""
    return F.struct("changed_at", "subscription", "payment")


def latest_before(changes: DataFrame, cutoff: Column, inclusive: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest change per user with changed_at before ``cutoff`` (or at it when inclusive).

    An aggregate, not a window: partial aggregation runs before the shuffle, so a
    user with very many changes costs one row per map task.
    Output: user_id, changed_at, subscription, payment, expiration_date, *extra.
    """
    cond = F.col("changed_at") <= cutoff if inclusive else F.col("changed_at") < cutoff
    fields = ["changed_at", "subscription", "payment", "expiration_date", *extra]
    return (
        changes.where(cond)
        .groupBy("user_id")
        .agg(F.max(F.struct(*fields)).alias("s"))
        .select("user_id", *[F.col(f"s.{f}").alias(f) for f in fields])
    )


def period_end_states(changes: DataFrame, period: str) -> DataFrame:
    """The state that each user's changes leave at the end of a period, beside the state at the end of the one before.

    ``changes`` carries an ordered column ``period`` (a month, say).  A user has a row only for periods with a change,
    since the state stays as it is in all others; so counts per period are running sums of these rows, and no row
    per user and period is needed.  Output: user_id, period, subscription, payment, prev_subscription, prev_payment.
    """
    last = changes.groupBy("user_id", period).agg(F.max(state_key()).alias("s")).select(
        "user_id", period, F.col("s.subscription").alias("subscription"), F.col("s.payment").alias("payment"))
    w = Window.partitionBy("user_id").orderBy(period)
    return last.withColumns({f"prev_{c}": F.lag(c).over(w) for c in ("subscription", "payment")})


def intervals(changes: DataFrame) -> DataFrame:
    """Validity interval of each change: ``[changed_at, next_changed_at)``, open at the end.

    Two changes at one instant give the earlier-ordered one an empty interval, so
    a point lookup always finds the later one.
    """
    w = user_order()
    return changes.withColumn("valid_to", F.lead("changed_at").over(w))


def state_at(points: DataFrame, at_col: str, change_intervals: DataFrame, inclusive: bool = False,
             keep: tuple[str, ...] = ("subscription", "payment")) -> DataFrame:
    """For each row of ``points`` (with user_id and ``at_col``), the state holding at that time.

    ``inclusive=False`` looks up the latest change strictly before ``at_col`` (use an
    exclusive day end for "end of day"); ``inclusive=True`` also accepts a change at
    exactly ``at_col``.  Points without an earlier change get nulls.  The join is an
    equi-join on user_id with a range residual; intervals of a user are disjoint, so
    each point matches at most one interval and rows never multiply.
    """
    iv = change_intervals.select(
        F.col("user_id").alias("_u"), F.col("changed_at").alias("_from"), F.col("valid_to").alias("_to"),
        *[F.col(k).alias(f"_s_{k}") for k in keep],
    )
    t = F.col(at_col)
    if inclusive:
        cond = (F.col("_from") <= t) & (F.col("_to").isNull() | (F.col("_to") > t))
    else:
        cond = (F.col("_from") < t) & (F.col("_to").isNull() | (F.col("_to") >= t))
    joined = points.join(iv, (points["user_id"] == F.col("_u")) & cond, "left")
    return joined.select(
        *points.columns, F.col("_from").alias("state_changed_at"), *[F.col(f"_s_{k}").alias(f"state_{k}") for k in keep]
    )


def paid_flag(prefix: str = "") -> Column:
    return is_paid(f"{prefix}subscription", f"{prefix}payment")


def free_flag(prefix: str = "") -> Column:
    return is_free(f"{prefix}subscription", f"{prefix}payment")
