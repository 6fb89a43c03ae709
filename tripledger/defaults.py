"""Default values for report parameters."""

from datetime import date, timedelta

# For reproducibility, report functions never read the system clock; pass a date to override these defaults.
# The CLI shifts all three dates relative to the current date.
REPORT_DAY = date(2024, 5, 1)
TRAINING_END = REPORT_DAY - timedelta(weeks=2)
FORECAST_START = REPORT_DAY - timedelta(weeks=1)

WEEK_DAYS = 7
MONTH_DAYS = 30

NUM_PEAK_HOURS = 5
LEADERBOARD_SIZE = 10

# Speeding threshold for the classic reports (coordinate units per hour) and the road speed limit (km/h).
CLASSIC_SPEED_THRESHOLD = 0.00001
SPEED_LIMIT_KMH = 80.0
