"""wealthscope: Spark-native customer analytics for retail banking.

The library cleans raw customer and monthly behaviour exports, reports on their
quality, scores every customer (recency, frequency, monetary value, engagement,
value tier, cross-sell and churn risk), profiles the data, and keeps results
current through incremental loads and streams.  Every operator is a lazy
DataFrame transformation built from Spark's own functions, so Catalyst plans
and Tungsten runs the work on a cluster of any size.
"""

__version__ = "0.1.0"
