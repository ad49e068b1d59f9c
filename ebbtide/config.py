"""Default business parameters. Each can be overridden through an operator argument."""

SEED = 42

# A customer has churned after this many days without an order.
CHURN_PERIOD_DAYS = 90

# Cleaning: order values are capped at a multiple of a high percentile; quantity and price have
# lower bounds.
CAP_PERCENTILE = 0.99
CAP_MULTIPLE = 2.0
MIN_QUANTITY = 1
MIN_PRICE = 0.01

# Features.
TRAILING_WINDOWS = (30, 60, 90)
TREND_MONTHS = 6

# Known categories. A value's index is its ordinal code in the feature matrix.
SEGMENTS = ("bronze", "silver", "gold", "platinum")
CHANNELS = ("organic", "social", "email", "paid_search")
COUNTRIES = ("AU", "CA", "DE", "ES", "FR", "NL", "UK", "US")

# Training and tuning.
TEST_FRACTION = 0.20
SNAPSHOT_COUNT = 5
SNAPSHOT_STEP_DAYS = 30
FOLD_COUNT = 3
TRIAL_COUNT = 30

# Maximum number of labelled rows for single-task training (about 180 MB with 22 features).
MAX_FIT_ROWS = 1_000_000

# Evaluation.
DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10

# Minimum churn probability for each risk bucket.
HIGH_RISK = 0.70
MEDIUM_RISK = 0.40

# Model name that the scoring job records in the score log.
MODEL_NAME = "boosted_trees"
