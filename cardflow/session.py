"""Session settings the pipeline relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the pipeline assumes: wall-clock timestamps in UTC, ANSI casts (bad
# numbers fail loudly), adaptive execution for runtime re-planning and skew joins.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session and make sure that
    ``checkpoint()`` has a folder: the one named in ``spark.checkpoint.dir``, or a new
    temporary folder where everything runs on one machine.  On a cluster without that
    setting this raises, since executors cannot read each other's local disks."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("spark.checkpoint.dir is not set: name a folder that all executors share")
            shared = tempfile.mkdtemp(prefix="cardflow-checkpoints-")
        context.setCheckpointDir(shared)
    return spark


def build_session(app_name: str = "cardflow", master: str | None = None, **extra: str) -> SparkSession:
    """A session with the pipeline settings; ``extra`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**PIPELINE_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
