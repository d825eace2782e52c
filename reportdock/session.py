"""SparkSession setup for the CLI. Jobs can also run on any other session."""

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicates of a report compress well, so detecting skew requires a low byte threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # With over 2000 partitions Spark reports only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, avoiding both sorts, when each build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load's stages exceed the default codegen cache of 100 classes, and streams rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rows may contain whole documents, so the default batch of 4096 would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A megabyte of compressed pages takes seconds to parse, so allow splits smaller than 4 MB.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reportdock").config(
        map=_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
