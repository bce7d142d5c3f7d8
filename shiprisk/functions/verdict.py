"""Turning class probabilities into what a user reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_verdict(p_late, prediction) -> Column:
    """Struct (verdict, confidence, risk_percent) from the class-1 probability
    and the predicted class: confidence is the probability of the predicted
    class and the percent is truncated, not rounded."""
    p = F.col(p_late) if isinstance(p_late, str) else p_late
    y = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.struct(
        F.when(y == 1, F.lit("late")).when(y.isNotNull(), F.lit("on time")).alias("verdict"),
        F.when(y == 1, p).when(y.isNotNull(), F.lit(1.0) - p).alias("confidence"),
        F.floor(p * 100).cast("int").alias("risk_percent"),
    )


def percent_text(share) -> Column:
    """0.4125 -> "41.25%" (two decimals); NULL stays NULL."""
    s = F.col(share) if isinstance(share, str) else share
    return F.when(s.isNotNull(), F.format_string("%.2f%%", s * 100))


def clock_text(ts) -> Column:
    """Timestamp as HH:mm:ss in the session zone (UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "HH:mm:ss")
