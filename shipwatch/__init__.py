"""shipwatch: order-fulfilment analytics on Spark.

Event-time views over marketplace order, shipment, carrier-scan and seller
activity events, a lateness gate that mirrors a streaming watermark, a
versioned result-table layout with latest-row reads, stream-versus-batch
reconciliation with an audit trail, repeatable fault transforms and
data-quality checks.  Everything is expressed with DataFrames, Spark SQL
functions and Structured Streaming so the same code runs on a laptop and on
a large cluster.
"""

__version__ = "0.1.0"
