"""Key columns for each grain of customer analysis.

A customer is identified by a harmonised name and can have several customer keys. It buys at *locations*.
An *account* is a location served by one business unit, and a *series* is one category within an account.
"""

LOCATION_KEYS = ["customer", "zipcode"]
ACCOUNT_KEYS = ["customer", "business_unit", "zipcode"]
SERIES_KEYS = ["customer", "business_unit", "category", "zipcode"]

ACCOUNT_WEEK_KEYS = [*ACCOUNT_KEYS, "snapshot_dt"]
SERIES_WEEK_KEYS = [*SERIES_KEYS, "snapshot_dt"]

# Series keys in sort order, which keeps each location's accounts and each account's series contiguous.
SERIES_SORT_KEYS = [*LOCATION_KEYS, "business_unit", "category"]
