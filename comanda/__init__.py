"""Order processing and analytics for a food-ordering shop, on Spark.

The package turns order-form submissions and the ``order_confirmed`` /
``order_completed`` message topics into a stored orders table, keeps each
order's status current, writes customer notices, and computes the shop's
dashboard: daily KPIs, new customers, product mix, quarter-hour demand and
the latest-orders board.  Everything is expressed with DataFrames, Spark SQL
and Structured Streaming so that Catalyst plans it and the cluster runs it.

Layout:

* ``comanda.schema`` -- the fixed schemas and constants of the data model.
* ``comanda.sources`` -- reading tables and topics, the orders store, outputs.
* ``comanda.functions`` -- column expressions (payload decoding, buckets, text).
* ``comanda.operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``comanda.plans`` -- composed batch jobs (dashboard refresh, order intake).
* ``comanda.streaming`` -- micro-batch jobs over the message topics.
* ``comanda.jobs`` -- one ``(spark, tables_dir)`` entry point per query.
"""

__version__ = "0.1.0"
