"""A Spark session configured for the workload jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (partition coalescing, skew-join
# splitting, runtime broadcast of small join sides) and UTC wall-clock handling.
# Window partitions are bounded chunks of a series (``Settings.chunk_rows`` plus
# a halo of the longest window), so each one is buffered in memory rather than
# in the spillable buffer Spark switches to above 4,096 rows by default.
JOB_CONF = {
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "athlete_load",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for development, tests and single-node runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
