"""Models trained on the audited orders. Their output is advisory and never modifies an order."""

from datetime import date

# Orders on or after this date are held out of training, so models can be evaluated on unseen data.
HOLDOUT_FROM = date(2025, 7, 1)
