"""Gold builds and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.plans import loads
from marquee.plans.model import Medallion
from marquee.session import new_work_dir
from marquee.sources.snapshots import SnapshotTable


def _rebuild(spark: SparkSession, df: DataFrame, name: str, schema) -> DataFrame:
    table = SnapshotTable(spark, new_work_dir(spark, "gold") + f"/{name}", schema)
    table.commit(df)
    return table.read()


def fact_revenues_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the gold fact table from silver revenue and read it back."""
    return _rebuild(spark, Medallion(spark, source_dir).fact, "fact_revenues",
                    schemas.FACT_REVENUES)


def dim_movies_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rebuild(spark, Medallion(spark, source_dir).movies, "dim_movies", schemas.DIM_MOVIES)


def dim_distributor_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rebuild(spark, Medallion(spark, source_dir).distributors, "dim_distributor",
                    schemas.DIM_DISTRIBUTOR)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole daily job into a new warehouse folder and read the fact back."""
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, "warehouse"))
    paths = loads.daily_refresh(spark, m.sources.revenue_feed(),
                                m.sources.path("revenue_history"), m.metadata_landed,
                                m.sources.api_responses(), wh)
    return loads.read_gold(spark, paths)["fact_revenues"]
