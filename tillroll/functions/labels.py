"""Business labels used when a lookup finds no row or a NULL value.

Different jobs use different labels for the same gap; they are passed to
the shared helpers instead of being fixed inside them.
"""

UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_BRAND = "Unknown Brand"
UNKNOWN_CLASS = "Unknown Class"
GENERAL_CATEGORY = "General"
UNCATEGORIZED = "Uncategorized"
NO_BRAND = "No Brand"
ONLINE_STORE = "Online / Non-Store"
ONLINE_UNKNOWN_STORE = "Online / Unknown"
UNKNOWN_STATE = "Unknown State"
UNKNOWN_CITY = "Unknown City"
UNKNOWN_COUNTRY = "Unknown Country"
UNKNOWN = "Unknown"
UNITED_STATES = "United States"
UNKNOWN_WAREHOUSE = "Unknown Warehouse"
UNKNOWN_GENDER = "U"
STANDARD_CREDIT = "Standard"
NO_EMAIL = "no-email@customer.org"
NOT_SPECIFIED = "Not Specified"
STANDARD_PROMOTION = "Standard Promotion"
OPEN_END = "9999-12-31"
