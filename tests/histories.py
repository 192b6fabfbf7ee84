"""Random account histories, made up for the tests, and plain functions that read a state from them."""

import datetime as dt
from zoneinfo import ZoneInfo

T = dt.datetime
DAY = dt.timedelta(days=1)
STATES = [("premium", "monthly"), ("premium", "yearly"), ("coach-plus", "yearly"), ("coach-plus", "two-year"), ("free", "none"), ("free", "none"), (None, None), ("premium", None)]
HISTORY = "user_id string, changed_at timestamp_ntz, subscription_set_to string, payment_set_to string, expiration_date_set_to timestamp_ntz, synced_at timestamp_ntz"
ACTIVITIES = "activity_id long, user_id string, created timestamp_ntz, type string, readable string"
MEMBERS = ("user_id string, is_secondary int, personal_country string, shipping_country string, billing_country string, email string, first_name string, "
           "last_name string, tz string")
PRODUCTS = "sku_id string, category string, account_type string, account_payment_type string, trial_membership int, auto_renewal boolean, price_usd double"
ORDERS = ("order_id long, user_id string, order_date timestamp_ntz, order_complete boolean, promo_code string, currency_code string, usd_total double, item_total double, "
          "skus array<string>")
CATALOGUE = [("m1", "membership", "premium", "monthly", 0, True, 20.0), ("m12", "membership", "premium", "yearly", 0, True, 180.0),
             ("c12", "membership", "coach-plus", "yearly", 0, True, 396.0), ("c12b", "membership", "coach-plus", "yearly", 0, True, 360.0),
             ("try", "membership", "premium", "monthly", 1, True, 0.0), ("bike", "equipment", None, None, 0, None, 900.0)]


def denver(t):
    return t.replace(tzinfo=dt.UTC).astimezone(ZoneInfo("America/Denver")).date()


def is_paid(s):
    return s is not None and s[0] not in (None, "free") and s[1] in ("monthly", "yearly", "two-year")


def is_free(s):
    return s is not None and (s[0] == "free" or s[1] == "none")


def low(value):
    return (value is not None, value or (dt.datetime.min if isinstance(value, dt.datetime) else ""))


def state(rows, until):
    """Latest state among ``rows`` for which ``until`` holds; ties go to the greatest, nulls lowest."""
    past = [r for r in rows if until(r[1])]
    return max(past, key=lambda r: (r[1], low(r[2]), low(r[3]), (r[4] is not None, r[4] or r[1])))[2:4] if past else None


def by_user(rows, column=0):
    grouped = {}
    for r in rows:
        grouped.setdefault(r[column], []).append(r)
    return grouped
