"""Fixed business parameters: history windows, risk bands, policy economics and gates.

These are the defaults of the product's published policy; every operator takes them as arguments
so that a team can run sensitivity studies without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# History windows in days for seller, customer and category features.
SELLER_WINDOWS = (7, 30, 90)
SPEND_WINDOWS = (30, 90)
CUSTOMER_COUNT_WINDOWS = (30, 90)
CUSTOMER_RATE_WINDOWS = (90,)
CATEGORY_RATE_WINDOWS = (30, 90)
CATEGORY_COUNT_WINDOWS = (90,)

# An order is a slow delivery when it takes more than this many days from the prediction clock.
LONG_DELIVERY_DAYS = 14

# Risk bands of a calibrated probability: low < 0.30 <= medium < 0.60 <= high.
RISK_BAND_MEDIUM = 0.30
RISK_BAND_HIGH = 0.60

# Serving state older than this is stale (hours).
FEATURE_TTL_HOURS = 36

# Review capacities for the two policy cutoffs and the capacity table.
P1_CAPACITY = 0.025
P2_CAPACITY = 0.10
CAPACITIES = (0.025, 0.05, 0.075, 0.10)
RECALL_TARGETS = (0.6, 0.7, 0.8)

# Horizon bucket cuts (days), right-closed.
HORIZON_CUTS = (7, 10, 14, 18, 21, 30, 45)

ACTIONS = ("NO_ACTION", "LATE_NOTICE", "AT_RISK_NOTICE", "REMAINING_LEG_UPGRADE")


@dataclass(frozen=True)
class Policy:
    """Banded handling policy and its simulated economics (assumed figures, not measured effects)."""

    version: str = "noc-policy-v1"
    p1_threshold: float = 0.5
    p2_threshold: float = 0.2471
    upgrade_max_remaining_days: float = 7.0
    upgrade_min_distance_km: float = 100.0
    # Loss of a missed promise: base plus a share of the basket value.
    loss_base: float = 10.0
    loss_basket_share: float = 0.1
    # Per-action cost, miss prevention probability and impact reduction.
    notice_cost: float = 1.0
    late_notice_reduction: float = 0.15
    at_risk_notice_reduction: float = 0.20
    upgrade_prevention: float = 0.35
    # Upgrade cost: freight x lognormal factor (median, sigma), clipped to [floor, cap].
    upgrade_median: float = 0.5
    upgrade_sigma: float = 0.35
    upgrade_floor: float = 5.0
    upgrade_cap: float = 80.0
    upgrade_cap_basket_share: float = 0.08
    upgrade_sensitivity_medians: tuple = field(default=(0.35, 0.5, 0.75))
    approval_cost_threshold: float = 20.0
    # Simple threshold policy of the backtest.
    threshold_policy_cutoff: float = 0.70
    # Late days assumed for a miss without dates.
    default_late_days: float = 6.0


DEFAULT_POLICY = Policy()

# Model promotion gate tolerances.
GATE_AP_DROP = 0.01
GATE_BRIER_RISE = 0.02
GATE_ECE_MAX = 0.08
GATE_ECE_RISE = 0.02
# Delayed-label monitoring tolerances.
DELAYED_AP_ALARM_DROP = 0.03
CANARY_AP_TOLERANCE = 0.02
CANARY_P95_LATENCY_MS = 200.0
CANARY_MIN_OK_SHARE = 0.99
DRIFT_ALARM = 0.2
