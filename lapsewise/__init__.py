"""Customer retention and churn analytics on Spark DataFrames.

Turns a table of order lines into lifetime and recency metrics, period trends,
rule-based churn risk, outreach priorities, monthly cohorts and headline KPIs.
"""

from lapsewise.config import ChurnRules, DEFAULT_RULES

__all__ = ["ChurnRules", "DEFAULT_RULES"]
