"""Output locations for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.sources.scratch import create_scratch_folder
from cdrwatch.streaming.runs import Run
from cdrwatch.streaming.topics import Topic


class Outputs:
    """Per-query paths in the shared scratch folder, and a stream runner that stops once a stream has caught up."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_folder(spark, "query")
        self.table = f"{self.folder}/table"
        self.model = f"{self.folder}/model"
        self.rejects = f"{self.folder}/rejects"
        self.results = Topic("parquet", f"{self.folder}/results")
        self.run = Run(f"{self.folder}/checkpoint", until_caught_up=True)

    def published(self, *columns: str) -> DataFrame:
        """Read the given columns of all rows published to the `results` topic."""
        return self.results.published(self.spark, *columns)
