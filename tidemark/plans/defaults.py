"""Default parameters of the runners: the extracts cover activity through 2021-06-30."""

import datetime as dt

AS_OF = dt.date(2021, 6, 30)
RANGE_START = dt.date(2021, 1, 1)
RANGE_END = dt.date(2021, 6, 30)
SNAPSHOT_FIRST = dt.date(2021, 6, 1)
SNAPSHOT_LAST = dt.date(2021, 6, 30)
STAFF_DOMAIN = "staff.treadco.test"
# A mass-promotion window whose paid changes do not start a membership.
PROMO_START = dt.datetime(2020, 11, 27)
PROMO_END = dt.datetime(2020, 12, 1)
