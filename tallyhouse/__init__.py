"""tallyhouse: order-event analytics on Apache Spark.

Lands JSON order events from a stream, keeps a typed order table and a product
catalog, and builds hourly revenue reports per product category, plus the audits
a data team needs around them (bad records, redeliveries, consumer lag, offset
gaps, report schedule health).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can prune, push down and pipeline the whole plan.
"""

__version__ = "0.1.0"
