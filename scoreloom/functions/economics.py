"""Contact economics as Column expressions.

``p`` is the predicted response probability and ``premium`` the predicted
annual premium.  NULL operands give NULL; divisions never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expected_premium(p: Column, premium: Column) -> Column:
    """Total annual renewal premium: probability times premium."""
    return p * premium


def marketing_cost(p: Column, fixed: Column, sa: Column, variable: Column, sa_scale: float = 1.0) -> Column:
    """Fixed cost plus the service-allowance term plus probability times the variable cost.

    ``sa_scale`` multiplies the service-allowance term; it is 1 by default, so
    stored values are used as they are.
    """
    sa_term = sa if sa_scale == 1.0 else sa * F.lit(float(sa_scale))
    return fixed + sa_term + p * variable


def potential_profit(expected: Column, factor: Column) -> Column:
    """Expected premium times the profit factor."""
    return expected * factor


def net_profit(potential: Column, cost: Column) -> Column:
    """Present value of future profit: potential profit less marketing cost."""
    return potential - cost


def marketing_efficiency(pvfp: Column, cost: Column) -> Column:
    """Net over gross profit, ``pvfp / (pvfp + cost)``; NULL when the denominator is 0."""
    return F.try_divide(pvfp, pvfp + cost)
