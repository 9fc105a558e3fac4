"""marquee: a Spark-native medallion pipeline for daily box-office revenue.

Raw revenue deliveries and movie-metadata API answers land in append-only
bronze tables, are deduplicated and upserted into silver snapshots, and are
modelled as a star schema (one fact, two dimensions) that the dashboard and
data-quality reports read.  Every step is a DataFrame function built from
Spark built-ins, so Catalyst plans, prunes and parallelises all of it.
"""

__version__ = "0.1.0"
