"""rentwise: order, revenue and marketing analytics for a pet-rental shop, on Spark.

The package loads orders, rental terms, order lines and ad costs incrementally,
keeps order statuses in sync, builds a revenue fact with promo discounts and
priority-tier attribution, and serves marts and data-quality checks.  Every
job is a DataFrame plan; nothing is collected to the driver except small,
size-bounded summaries.

Layout:

- ``sources``   table schemas, readers, the JDBC extract and the snapshot warehouse
- ``functions`` Column-level helpers: attribution, money, dates
- ``operators`` reusable DataFrame operators: gap-free numbering, key checks
- ``plans``     the revenue fact, marts, loads, checks and analytics
- ``streaming`` Structured Streaming versions of the staging and status jobs
- ``jobs``      one function per job taking ``(spark, source_dir)``
"""

DEFAULT_AS_OF = "2025-06-30"

__all__ = ["DEFAULT_AS_OF"]
