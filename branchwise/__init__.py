"""branchwise: a Spark warehouse and analytics engine for multi-branch retail sales.

Branch databases export their carts, cart lines, stock purchases, catalogue and
supplier lists every night.  branchwise merges those exports into current tables,
costs every sale at the average purchase price known on its day, spreads cart
discounts over their lines, loads a star schema (branch, commodity, dealer and
date dimensions around a sales fact), checks integrity, and answers the
business questions the warehouse exists for: trends, discounts, branch and
product performance, stock, suppliers and forecasts.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["config"]
