"""The pipeline's inputs, read by column name with explicit schemas.

A source folder holds one Parquet table per input: the raw revenue
deliveries, the legacy silver snapshot, the metadata landed by earlier fetch
runs, the raw API answers and the saved dashboard selections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.sources.files import parquet_scan


class SourceTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def size(self, *names: str) -> int:
        """Bytes of the named tables' files."""
        paths = [self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name)) for name in names]
        conf = self.spark._jsc.hadoopConfiguration()
        return sum(path.getFileSystem(conf).getContentSummary(path).getLength() for path in paths)

    def revenue_feed(self) -> DataFrame:
        return parquet_scan(self.spark, self.path("revenue_feed"), schemas.REVENUE_FEED)

    def revenue_history(self) -> DataFrame:
        return parquet_scan(self.spark, self.path("revenue_history"), schemas.REVENUE)

    def metadata_landed(self) -> DataFrame:
        return parquet_scan(self.spark, self.path("metadata_landed"), schemas.METADATA)

    def api_responses(self) -> DataFrame:
        return parquet_scan(self.spark, self.path("api_responses"), schemas.API_RESPONSES)

    def dashboard_selections(self) -> DataFrame:
        return parquet_scan(self.spark, self.path("dashboard_selections"),
                            schemas.DASHBOARD_SELECTIONS)
