"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    # Let Spark delete this run's checkpoints once they are unreferenced, e.g. after each streaming micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "balcao", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=_SESSION_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.getOrCreate()
