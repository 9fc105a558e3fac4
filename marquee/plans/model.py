"""The whole pipeline over one source folder as lazy DataFrames.

``Medallion`` derives every layer from the inputs without writing anything:
bronze is the typed, validated and stamped deliveries; silver is the legacy
snapshot upserted with every bronze row above its mark; gold is the star
schema.  Catalyst sees one plan per report, so it prunes columns through the
joins and reuses identical shuffles between branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.operators.setops import union_by_name
from marquee.plans import gold, metadata, revenue
from marquee.sources.tables import SourceTables


class Medallion:
    """``dates`` keeps only silver rows between two ISO dates, both included.  They
    are compared as text, which Spark pushes down to the scan of the history."""

    def __init__(self, spark: SparkSession, source_dir: str, dates: tuple[str, str] | None = None):
        self.spark, self.dates = spark, dates
        self.sources = SourceTables(spark, source_dir)

    # revenue ------------------------------------------------------------------
    @cached_property
    def typed_revenue(self) -> DataFrame:
        return revenue.type_revenue_rows(self.sources.revenue_feed())

    @cached_property
    def quarantine(self) -> DataFrame:
        return revenue.quarantined_rows(self.typed_revenue)

    @cached_property
    def bronze_revenue(self) -> DataFrame:
        return revenue.bronze_revenue_rows(self.sources.revenue_feed())

    @cached_property
    def revenue_history(self) -> DataFrame:
        return self.sources.revenue_history()

    @cached_property
    def revenue_delta(self) -> DataFrame:
        return revenue.revenue_delta(self.bronze_revenue, revenue.revenue_mark(self.revenue_history))

    @cached_property
    def silver_revenue(self) -> DataFrame:
        # Here the delta is every delivery, not a small batch, so one shuffle
        # ranking the legacy rows and the delta together is the cheaper plan.
        silver = revenue.rank_revenue(self.revenue_history, self.revenue_delta,
                                      self.sources.size("revenue_history", "revenue_feed"))
        return silver if self.dates is None else silver.where(F.col("date").between(*self.dates))

    # metadata -----------------------------------------------------------------
    @cached_property
    def metadata_landed(self) -> DataFrame:
        return self.sources.metadata_landed()

    @cached_property
    def pending_titles(self) -> DataFrame:
        return metadata.pending_titles(self.bronze_revenue, self.metadata_landed)

    @cached_property
    def appended_metadata(self) -> DataFrame:
        return metadata.bronze_metadata_rows(self.sources.api_responses(), self.pending_titles)

    @cached_property
    def bronze_metadata(self) -> DataFrame:
        return union_by_name(self.metadata_landed, self.appended_metadata)

    @cached_property
    def silver_metadata(self) -> DataFrame:
        return metadata.silver_metadata(self.bronze_metadata)

    # gold ---------------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_revenues(self.silver_revenue)

    @cached_property
    def movies(self) -> DataFrame:
        return gold.dim_movies(self.silver_revenue, self.silver_metadata)

    @cached_property
    def distributors(self) -> DataFrame:
        return gold.dim_distributor(self.silver_revenue)

    @cached_property
    def wide(self) -> DataFrame:
        return gold.wide_rows(self.silver_revenue, self.silver_metadata)

    @cached_property
    def wide_without_movies(self) -> DataFrame:
        """The same rows for reports that read no movie column.  Catalyst can't drop
        the metadata join by itself, because it doesn't know that titles are unique."""
        return gold.wide_rows(self.silver_revenue)
