"""Business definitions shared by all jobs."""

# Behaviour types: product view, add to cart, add to favourites and purchase.
BEHAVIORS = ("pv", "cart", "fav", "buy")

# Expected percentage of each behaviour, and the allowed deviation for a sample in percentage points.
EXPECTED_BEHAVIOR_PCT = {"pv": 89.6, "cart": 5.5, "fav": 2.5, "buy": 2.4}
BEHAVIOR_TOLERANCE_POINTS = 1.5

# Categories of sessions that end without a purchase.
LOSS_PATTERNS = ("pure_pv", "cart_abandoned", "fav_only")

# Separator between path steps, and the sentinel nodes that start and end each path in the journey graph.
PATH_SEPARATOR = "→"
START_NODE = "start"
END_NODE = "end"

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30

# Minimum number of purchases for a high-value user.
HIGH_VALUE_BUYS = 3

# The UTC hour at which the evening begins.
EVENING_HOUR = 18

# End of the feature period and of the label period, in days from the start of the observation window.
FEATURE_DAYS = 7
WINDOW_DAYS = 10

# Defaults for user sampling and the train/test split.
SEED = 42
SAMPLE_USERS = 5000
TEST_SHARE = 0.2
