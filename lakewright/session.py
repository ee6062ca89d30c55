"""Spark session creation and configuration."""

import tempfile

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All date and time calculations in this library use UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only to sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("lakewright")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakewright-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
