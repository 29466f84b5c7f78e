"""riskloom: payment-risk analytics on Spark.

Scores every card payment against what was known when it arrived (spending
velocity, deviation from the user's habits, membership of a ring of accounts
that share devices or network addresses), finds those rings with distributed
connected components, and builds hourly risk rollups, heatmaps and a JSON feed
of scored payments.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that the same code runs on a laptop and on a cluster.
"""

from riskloom.config import ScoringConfig

__all__ = ["ScoringConfig"]
