"""shoplytics: storefront behaviour analytics on Apache Spark.

Funnels, cohort retention, RFM scoring, revenue concentration, engagement
segmentation and weekly-buyer metrics over a raw client event log, written as
DataFrame operators so that the work stays distributed.
"""

__version__ = "0.1.0"
