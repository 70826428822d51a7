"""ticksmith: options-market tick analytics on Spark.

Raw feed lines become a partitioned tick table; reports (quote-condition
counts, turning points, minute bars, best bid and offer, trade reports) are
DataFrame plans grouped by trading day and contract.
"""

__all__ = ["session", "jobs"]
