"""Marketplace order analytics on Spark.

Cleans raw vendor, product, customer, order and payment exports, loads them
under key and column rules, checks data quality, answers revenue, trend and
payment reports, and ingests and counts live order events with Structured
Streaming.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans and Tungsten runs all of it.
"""

__version__ = "0.1.0"
