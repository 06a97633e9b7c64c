"""Key columns and domain constants shared by the rate tables."""

PAIR_COLUMNS = ("base_currency", "target_currency")
RATE_KEY = ("rate_date", *PAIR_COLUMNS)

# The same keys, ordered for grouping, joining and sorting. Spark short-circuits a comparison on the first column where
# it can, so the higher-cardinality target currency comes first: most rows share one of three bases.
PAIR_SHUFFLE_KEY = ("target_currency", "base_currency")
RATE_SHUFFLE_KEY = (*PAIR_SHUFFLE_KEY, "rate_date")

# Base currencies expected in a complete daily load, in priority order.
ACCEPTED_BASES = ("EUR", "USD", "INR")
RETIRED_BASE = "GBP"

# Reference currency against which all others are priced and compared.
HOME_BASE = "EUR"

# Allowed values of the fact table's label columns.
TREND_LABELS = ("strengthening", "weakening", "unchanged", "no_data")
AVERAGE_LABELS = ("above_average", "below_average", "at_average")

UNKNOWN_REGION = "Unknown"

# Rolling window sizes, in observations rather than calendar days.
SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
