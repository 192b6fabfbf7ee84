"""Subscription-state predicates and classifiers.

State values follow the account vocabulary: subscriptions ``premium``,
``coach-plus``, ``premium-non-equipment``, ``free``; payments ``monthly``,
``yearly``, ``two-year``, ``none``.  Every predicate is null-safe: a null part
makes a state neither paid nor free unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBSCRIPTIONS = ("premium", "coach-plus", "premium-non-equipment", "free")
PAYMENTS = ("monthly", "yearly", "two-year", "none")
PAYING_INTERVALS = ("monthly", "yearly", "two-year")

# Tier order used by mobility labels: lowest to highest.
TIER_RANK = {"premium-non-equipment": 1, "premium": 2, "coach-plus": 3}
# Billing interval order used by mobility labels: shortest to longest.
INTERVAL_RANK = {"monthly": 1, "yearly": 2, "two-year": 3}

# Trial-starting account events.
TRIAL_EVENTS = ("registration", "trialActivated")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_paid(sub, pay) -> Column:
    """Paying state: subscription present and not free, payment a paying interval."""
    sub, pay = _c(sub), _c(pay)
    return F.coalesce(sub.isNotNull() & (sub != "free") & pay.isin(*PAYING_INTERVALS), F.lit(False))


def is_free(sub, pay) -> Column:
    """Free state: subscription free or payment none (nulls count as neither)."""
    sub, pay = _c(sub), _c(pay)
    return F.coalesce(sub == "free", F.lit(False)) | F.coalesce(pay == "none", F.lit(False))


def membership_type(sub, pay, secondary=None) -> Column:
    """Membership label such as ``INDIVIDUAL MONTHLY`` or ``FREE NONE``.

    Secondaries, free subscriptions and payment ``none`` are ``FREE NONE``; the
    family (coach-plus), individual (premium) and non-equipment tiers get the
    interval suffix MONTHLY, YEARLY (yearly and two-year) or UNKNOWN; any other
    subscription is ``OTHER``.
    """
    sub, pay = _c(sub), _c(pay)
    sec = F.lit(False) if secondary is None else F.coalesce(_c(secondary), F.lit(False))
    suffix = (
        F.when(pay == "monthly", F.lit(" MONTHLY"))
        .when(pay.isin("yearly", "two-year"), F.lit(" YEARLY"))
        .otherwise(F.lit(" UNKNOWN"))
    )
    tier = (
        F.when(sub == "coach-plus", F.lit("FAMILY"))
        .when(sub == "premium", F.lit("INDIVIDUAL"))
        .when(sub == "premium-non-equipment", F.lit("PREMIUM NON-EQ"))
    )
    return (
        F.when(sec | is_free(sub, pay), F.lit("FREE NONE"))
        .when(tier.isNotNull(), F.concat(tier, suffix))
        .otherwise(F.lit("OTHER"))
    )


def user_type(membership, secondary, trial_event) -> Column:
    """User type Free / Trial / Paid, first matching rule wins.

    Secondaries are Free; a trial event with a non-free membership is Trial; any
    other non-free membership is Paid; the rest is Free.
    """
    membership = _c(membership)
    sec = F.coalesce(_c(secondary), F.lit(False))
    trial = F.coalesce(_c(trial_event), F.lit(False))
    return (
        F.when(sec, F.lit("Free"))
        .when(trial & (membership != "FREE NONE"), F.lit("Trial"))
        .when(membership != "FREE NONE", F.lit("Paid"))
        .otherwise(F.lit("Free"))
    )


def rank_of(col, ranks: dict[str, int]) -> Column:
    """Map a text value to its rank (null when unlisted)."""
    col = _c(col)
    expr = None
    for value, rank in ranks.items():
        expr = (F.when(col == value, F.lit(rank)) if expr is None else expr.when(col == value, F.lit(rank)))
    return expr


def billing_channel(source) -> Column:
    """Billing channel from the account source: app stores, Amazon, direct or unknown."""
    source = _c(source)
    return (
        F.when(source.isNull(), F.lit("UNKNOWN"))
        .when(source == "app-ios", F.lit("APPLE"))
        .when(source == "app-android", F.lit("GOOGLE"))
        .when(source == "amazon", F.lit("AMAZON"))
        .otherwise(F.lit("DIRECT"))
    )


def clean_country(col) -> Column:
    """Upper-cased trimmed country code, spelled-out United States mapped to US."""
    c = F.upper(F.trim(_c(col)))
    return F.when(c == "UNITED STATES", F.lit("US")).otherwise(c)
