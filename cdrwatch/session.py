"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "cdrwatch") -> SparkSession:
    """Get or create the SparkSession. Master, memory and partition settings come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
    # Pin the minimum partition count so file splits don't change as executors are added or removed.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum",
            spark.conf.get("spark.sql.shuffle.partitions"),
        )
    return spark
