"""Session helpers: building a session and locating the shared warehouse folder.

On a cluster the warehouse folder comes from ``rentwise.warehouse.dir`` (or
Spark's own ``spark.sql.warehouse.dir``), read from the running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "rentwise.warehouse.dir"

# Settings the jobs are planned for: ANSI arithmetic, UTC wall clock, and
# adaptive execution with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "rentwise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The warehouse root where jobs publish their tables.

    ``rentwise.warehouse.dir`` when set, else a ``rentwise`` folder under
    Spark's own ``spark.sql.warehouse.dir``.
    """
    directory = spark.conf.get(WAREHOUSE_CONF, None)
    if not directory:
        directory = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rentwise"
    return directory.rstrip("/")
