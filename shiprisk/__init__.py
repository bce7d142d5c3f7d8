"""shiprisk: late-delivery risk analytics on Spark.

The package profiles order tables, resolves destinations to coordinates,
trains and serves a late-delivery classifier with Spark MLlib, scores order
feeds in batch and as Structured Streaming jobs, and computes the monitoring
views a dashboard reads. Every operator is a plain DataFrame or Column
function; jobs in ``shiprisk.plans`` and ``shiprisk.streaming`` compose them
over tables given by path.
"""

__version__ = "0.1.0"
