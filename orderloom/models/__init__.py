"""Models trained on past orders. All are fitted and applied in Spark without collecting data."""

from datetime import date

# Default training cutoff: archive models train on orders published before this UTC date.
TRAINING_END = date(2023, 12, 1)
