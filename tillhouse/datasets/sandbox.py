"""An isolated workspace for jobs that write data, so that the source dataset is never modified."""

from pyspark.sql import SparkSession

from tillhouse.datasets.tables import read_table
from tillhouse.runtime.folders import qualify_path
from tillhouse.runtime.workspace import new_folder, unique_name
from tillhouse.sources.fact_table import FactTable
from tillhouse.sources.landing import write_objects


class Sandbox:
    """A new folder under the shared root, with a dedicated catalog database."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = new_folder(spark, "sandbox")
        self.landing = f"{self.root}/landing"
        self._database = unique_name("sandbox")

    def table_name(self, name: str = "sales_fact") -> str:
        location = qualify_path(self.spark, f"{self.root}/database")
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self._database, location],
        )
        return f"{self._database}.{name}"

    def empty_fact_table(self, buckets: int = 0) -> FactTable:
        return FactTable.create(self.spark, self.table_name(), self.root, buckets)

    def copy_fact_table(self, data_dir: str, buckets: int = 0) -> FactTable:
        """Create a fact table containing the dataset's `sales_fact` as a single load."""
        table = self.empty_fact_table(buckets)
        table.append(read_table(self.spark, data_dir, "sales_fact"), "history")
        return table

    def unpack_landing_files(self, data_dir: str) -> str:
        """Write the dataset's uploads as files under their object keys, and return the landing folder."""
        write_objects(read_table(self.spark, data_dir, "landing_files"), self.landing)
        return self.landing
