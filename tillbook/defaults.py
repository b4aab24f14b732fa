"""Default business parameters for jobs."""

from datetime import datetime
from decimal import Decimal

STATE = "TX"
RECALLED_PRODUCT = "Moss grey Quorvane Standing Desk"
FRAUD_THRESHOLD = Decimal("9000.00")
# Fallback for updates with no timestamp when replaying a stored feed. Fixed so replays are deterministic.
RUN_TIME = datetime(2025, 2, 1)
