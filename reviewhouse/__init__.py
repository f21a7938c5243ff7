"""reviewhouse: a Spark-native daily warehouse for movie reviews, review activity logs and purchases.

The package turns three landing inputs (reviews, XML activity logs, purchase lines) plus a
state-to-region reference table into a raw layer and a dimensional warehouse: five dimensions
(date, location, device, OS, browser) and two facts (review sentiment, monthly customer spend).
Every transformation is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune, push down and fuse the whole plan.
"""

__all__ = ["schemas"]
