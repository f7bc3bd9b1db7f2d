"""Thresholds and weights of every rule, as frozen dataclasses.

The defaults are the production values; tests and callers may pass other
instances, and nothing else in the package hard-codes these numbers.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FraudRule:
    """A transaction is suspicious when its type is one of ``types``, its amount
    is strictly above ``min_amount`` and it leaves the receiver balance at 0."""

    types: tuple[str, ...] = ("TRANSFER", "CASH_OUT")
    min_amount: float = 200000.0


@dataclass(frozen=True)
class RiskRule:
    """Risk scoring over the trailing window of ``window_steps`` hours."""

    window_steps: int = 168
    w_frequency: float = 0.25
    w_transfer: float = 0.25
    w_cash_out: float = 0.25
    w_destinations: float = 0.25
    low_below: float = 0.25
    medium_up_to: float = 0.60


@dataclass(frozen=True)
class ClvRule:
    """Customer lifetime value over all history."""

    w_volume: float = 0.30
    w_frequency: float = 0.25
    w_diversity: float = 0.25
    w_recency: float = 0.20
    type_universe: float = 5.0
    recency_cutoff: int = 48
    high_above: float = 0.70
    growth_from: float = 0.40


@dataclass(frozen=True)
class DormancyRule:
    """Customer accounts (``prefix``) with at least ``min_txns`` sendings and
    more than ``idle_steps`` hours of silence; ``severe_after`` splits grades."""

    prefix: str = "C"
    min_txns: int = 5
    idle_steps: int = 72
    severe_after: int = 120


@dataclass(frozen=True)
class ChurnRule:
    """Sliding event-time windows per sender and the four churn signals."""

    window: str = "24 hours"
    slide: str = "12 hours"
    watermark: str = "1 hour"
    low_frequency_below: int = 2
    low_avg_amount_below: float = 20.0
    low_balance_at_most: float = 500.0
    low_balance_min_rows: int = 2
    min_signals: int = 2


@dataclass(frozen=True)
class ComplianceRule:
    window_steps: int = 168


FRAUD = FraudRule()
RISK = RiskRule()
CLV = ClvRule()
DORMANCY = DormancyRule()
CHURN = ChurnRule()
COMPLIANCE = ComplianceRule()

# Churn signal labels, in the order they are listed in an alert.
CHURN_SIGNALS = ("LOW_FREQUENCY", "LOW_AVG_AMOUNT", "CASH_OUT_ONLY", "LOW_OR_ZERO_BALANCE")
