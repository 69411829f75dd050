"""SparkSession setup for the CLI and tests. The library works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # INT96, the default, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Query plans are rebuilt for every batch, and capturing call sites triples that cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch with many topics needs more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let AQE coalesce small cached results, which otherwise keep even empty shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.ui.enabled": "false",
}


def local_mode_config(cores: int) -> dict[str, str]:
    """Return Spark config overrides for local mode.

    Without its native library, Hadoop spawns a process for every local file that it creates or
    renames. The classes configured here skip checksum files, so they spawn fewer processes.
    """
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str = "weirhouse", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``overrides`` applied on top of the recommended config."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SPARK_CONFIG, **(overrides or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
