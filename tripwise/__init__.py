"""tripwise: food-delivery operations analytics on Spark.

The package turns dispatch messages, trip records and a raw delivery export
into a weekly trip table, typed and feature-rich delivery tables, dashboard
reports, data-quality audits and delivery-time regression models.  Every
step is a DataFrame transformation, so Catalyst plans it and the cluster
runs it; nothing is pulled whole to the driver.

Layout:
    sources/    readers, writers and the table loader
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs, each taking (spark, source_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
