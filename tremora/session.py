"""Spark session setup for the CLI. Library functions use the caller's session and never stop it."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Applied only to keys that the cluster configuration does not set.
_SQL_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    sc = spark.sparkContext
    defaults = dict(_SQL_DEFAULTS)
    if sc.master.startswith("local"):
        # Streams keep a state store per shuffle partition, and 200 are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    spark_conf = sc.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
