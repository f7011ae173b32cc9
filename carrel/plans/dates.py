"""Default dates for jobs. No job reads the system clock, so every run is reproducible."""

from datetime import date

# The business date, used as "today" for due dates, new fines and omitted dates.
TODAY = date(2024, 2, 1)

# Models are trained on data before this date and applied to data from this date onward.
TRAINING_CUTOFF = date(2023, 8, 1)
