"""Recommended session settings for the jobs.

The jobs work with any session; these settings are the ones they are
designed around on a cluster: adaptive execution (runtime broadcast of
small join sides, skewed-partition splitting, partition coalescing),
UTC session time, Arrow transfer, and a shared checkpoint folder for the
checkpoints and job tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.pushdown.inFilterThreshold": "10000",
}


def builder(app_name: str = "tremorcast", checkpoint_dir: str | None = None, **conf: str) -> SparkSession.Builder:
    """A session builder with the recommended settings.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS,
    object storage). ``conf`` adds or overrides settings by full key, for
    example ``**{"spark.sql.shuffle.partitions": "4000"}``.
    """
    b = SparkSession.builder.appName(app_name)
    for k, v in {**RECOMMENDED, **conf}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b
