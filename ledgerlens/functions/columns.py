"""Column expressions shared by reports, scores, streams and tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.rules import CLV, DORMANCY, FRAUD, RISK, ClvRule, DormancyRule, FraudRule, RiskRule

SECONDS_PER_STEP = 3600
STEPS_PER_DAY = 24


def event_time(step: Column | str = "step") -> Column:
    """The instant ``1970-01-01 00:00 UTC + step hours``.

    Long arithmetic, so no int step overflows, and no local-time string, so
    the session time zone and daylight saving play no part.
    """
    col = F.col(step) if isinstance(step, str) else step
    return F.timestamp_seconds(col.cast("long") * F.lit(SECONDS_PER_STEP))


def day_of_step(step: Column | str = "step") -> Column:
    """Whole days since the epoch of the step's event time: floor(step / 24)."""
    col = F.col(step) if isinstance(step, str) else step
    return F.floor(col / F.lit(STEPS_PER_DAY)).cast("int")


def hour_of_day(step: Column | str = "step") -> Column:
    """The UTC clock hour of the step's event time (non-negative remainder)."""
    col = F.col(step) if isinstance(step, str) else step
    return F.pmod(col, F.lit(STEPS_PER_DAY)).cast("int")


def fraud_flag(rule: FraudRule = FRAUD) -> Column:
    """True when the row is a high-value transfer or cash-out that leaves the
    receiver at a zero balance. Any null input gives False, never null."""
    hit = (
        F.col("type").isin(*rule.types)
        & (F.col("amount") > F.lit(rule.min_amount))
        & (F.col("newbalanceDest") == F.lit(0.0))
    )
    return F.coalesce(hit, F.lit(False))


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100``, 0.0 when ``whole`` is not positive; unrounded."""
    return F.when(whole > 0, part / whole * F.lit(100.0)).otherwise(F.lit(0.0))


def max_normalize(x: Column, max_x: float | int | None, null_as_zero: bool) -> Column:
    """``x / max_x`` when ``max_x > 0``, else 0.0. Not min-max scaling.

    ``max_x`` is a dataset-wide maximum computed beforehand; a null maximum
    counts as 0. With ``null_as_zero`` a null ``x`` counts as 0, otherwise it
    stays null.
    """
    m = max_x or 0
    value = F.coalesce(x, F.lit(0)) if null_as_zero else x
    if m > 0:
        return value.cast("double") / F.lit(float(m))
    return F.lit(0.0) if null_as_zero else F.when(x.isNotNull(), F.lit(0.0))


def risk_tier(score: Column, rule: RiskRule = RISK) -> Column:
    return (
        F.when(score < F.lit(rule.low_below), F.lit("Low"))
        .when(score <= F.lit(rule.medium_up_to), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def clv_tier(score: Column, rule: ClvRule = CLV) -> Column:
    """Null scores fall through to ``At Risk``."""
    return (
        F.when(score > F.lit(rule.high_above), F.lit("High Value"))
        .when(score >= F.lit(rule.growth_from), F.lit("Growth Potential"))
        .otherwise(F.lit("At Risk"))
    )


def recency_score(gap: Column, rule: ClvRule = CLV) -> Column:
    """0 when the sender has been silent more than the cutoff, else 1/(gap+1);
    null when the gap is null."""
    return (
        F.when(gap.isNull(), F.lit(None).cast("double"))
        .when(gap > F.lit(rule.recency_cutoff), F.lit(0.0))
        .otherwise(F.lit(1.0) / (gap + F.lit(1)))
    )


def dormancy_severity(gap: Column, rule: DormancyRule = DORMANCY) -> Column:
    return F.when(gap <= F.lit(rule.severe_after), F.lit("Dormant")).otherwise(F.lit("Severely Dormant"))
