"""Business defaults, shared by the batch and the streaming jobs."""

from decimal import Decimal

# Near-constant cost categories, which are excluded from anomaly scoring and get a flat forecast.
FIXED_COSTS = ("Rent", "Utilities", "Subscriptions")

# Overall monthly spending limit for accounts that have not set their own.
DEFAULT_MONTHLY_CAP = Decimal("2200")

# Fraction by which a category may exceed its budget before an alert is raised.
ALERT_TOLERANCE = Decimal("0.1")

# Days after the purchase within which a transaction is expected to be posted.
LATE_AFTER_DAYS = 7

# Z-score thresholds: standard deviations above baseline at which a transaction or day is anomalous.
TRANSACTION_THRESHOLD = 2.5
DAY_THRESHOLD = 2.0

# Number of prior spending days in the rolling baseline, and the minimum required to score a day.
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 5

# Horizon of the category forecasts, in months.
FORECAST_MONTHS = 3

# Grid search resolution: smoothing weights are estimated in multiples of 1 / GRID_STEPS.
GRID_STEPS = 10

# Coverage level of the prediction intervals, and the number of draws and seed for their resampling.
BAND_LEVEL = 0.8
BAND_DRAWS = 2000
BAND_SEED = 31
