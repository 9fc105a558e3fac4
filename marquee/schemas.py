"""Explicit schemas for every table the pipeline reads or writes.

Nothing is inferred: sources are read by column name and cast to these types,
so a reordered or drifting file cannot silently shift values between columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw delivery lines: every CSV field is text, plus the second the file landed.
REVENUE_FEED = struct(("id", S), ("date", S), ("title", S), ("revenue", S),
                      ("theaters", S), ("distributor", S), ("delivery_epoch", L))

# Typed delivery lines.
REVENUE_TYPED = struct(("id", S), ("date", S), ("title", S), ("revenue", L),
                       ("theaters", L), ("distributor", S), ("delivery_epoch", L))

QUARANTINE = T.StructType(REVENUE_TYPED.fields + [T.StructField("reason", S, True)])

TECHNICAL = [("_tf_ingestion_time", L), ("_tf_ingestion_date", S)]

# Bronze and silver revenue share one layout.
REVENUE = struct(("id", S), ("date", S), ("title", S), ("revenue", L),
                 ("theaters", L), ("distributor", S), *TECHNICAL)
REVENUE_KEYS = ["date", "title"]
# Survivor order after the ingestion time: every other non-key column.
REVENUE_ORDER = ["_tf_ingestion_time", "id", "revenue", "theaters", "distributor"]

# Flattened metadata: the API fields in snake case, all text.
METADATA_FIELDS = ["title", "year", "rated", "released", "runtime", "genre", "director",
                   "writer", "actors", "plot", "language", "country", "awards", "poster",
                   "imdb_rating", "rotten_tomatoes", "metacritic", "metascore", "imdb_votes",
                   "imdb_id", "box_office", "production", "website"]
METADATA = struct(*[(f, S) for f in METADATA_FIELDS], *TECHNICAL)
METADATA_KEYS = ["title"]
METADATA_ORDER = ["_tf_ingestion_time"] + METADATA_FIELDS[1:]

API_RESPONSES = struct(("request_seq", L), ("run_epoch", L), ("requested_title", S), ("body", S))

# The members of an API answer that the pipeline reads.  Ratings is a list of
# {Source, Value} objects; everything else is read as text.
RATING = struct(("Source", S), ("Value", S))
API_BODY_FIELDS = ["Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director",
                   "Writer", "Actors", "Plot", "Language", "Country", "Awards", "Poster",
                   "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type", "DVD",
                   "BoxOffice", "Production", "Website", "Response", "Error"]
API_BODY = T.StructType([T.StructField(f, S, True) for f in API_BODY_FIELDS]
                        + [T.StructField("Ratings", T.ArrayType(RATING, True), True)])

DASHBOARD_SELECTIONS = struct(("selection_id", L), ("enriched_only", T.BooleanType()),
                              ("start_date", S), ("end_date", S), ("distributor", S),
                              ("genre_pattern", S))

# Gold star schema.
FACT_REVENUES = struct(("_sk_revenue_id", S), ("_sk_movie", S), ("_sk_distributor", S),
                       ("date", S), ("revenue", L), ("theaters", L))
MOVIE_ATTRIBUTES = [f for f in METADATA_FIELDS[1:] if f != "website"]
DIM_MOVIES = struct(("_sk_movie", S), ("title", S),
                    *[(f, D if f == "imdb_rating" else S) for f in MOVIE_ATTRIBUTES],
                    ("is_enriched", I))
DIM_DISTRIBUTOR = struct(("_sk_distributor", S), ("distributor", S))
