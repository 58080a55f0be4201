"""Default dates and codes for plans. None depends on the system clock, so results are reproducible."""

from datetime import date

# Series code of the base lending rate, looked up after a refresh and used as the benchmark for spreads.
BASE_RATE = "RTM0BASE"
# The last day that the stored facts cover.
STORED_THROUGH = date(2024, 12, 31)
# As-of dates for evaluating the facts as stored, and after all incoming data is loaded.
STORED_AS_OF = date(2025, 1, 28)
LOADED_AS_OF = date(2025, 4, 30)
# Cutoff dates for point-in-time queries of the latest values.
CUTOFFS = (date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))
# Start of the 24-month series comparison window and of the 36-month forecast training window.
COMPARISON_START = date(2022, 7, 1)
FORECAST_HISTORY_START = date(2021, 1, 1)
# Lookback for incremental downloads, in whole years before a series' latest stored date.
RECENT_YEARS = 2
# The catalog database in which a trial run creates its views.
TRIAL_DATABASE = "obsmart_trial"
