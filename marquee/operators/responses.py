"""Metadata API answers: classification, rating extraction, flattening and the
per-run rate-limit cut.

Answers land as raw text, one row per request.  They are parsed on the
executors with ``from_json`` against an explicit schema; no Python touches a
body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from marquee import schemas

OK, NOT_FOUND, RATE_LIMITED, ERROR = "ok", "not_found", "rate_limited", "error"

# The body is parsed inside a wrapper object whose last member is a sentinel.
# Spark's JSON reader stops at the end of the first value and ignores what
# follows, so trailing text after a body would otherwise pass as valid; inside
# the wrapper, any such text makes the whole document malformed or adds a member.
_SENTINEL = "__body_end__"
_CORRUPT = "_corrupt_record"
_WRAPPED = T.StructType([T.StructField("b", schemas.API_BODY, True),
                         T.StructField(_SENTINEL, T.IntegerType(), True),
                         T.StructField(_CORRUPT, T.StringType(), True)])
# Strict JSON: double quotes only, no NaN/Infinity literals, no comments.
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "allowUnquotedFieldNames": "false", "allowComments": "false"}


def parse_body(body: Column) -> Column:
    """The parsed answer struct (members as text, Ratings as an array of
    {Source, Value}), or null when the body is not one strict JSON object whose
    Ratings, if present and not null, is an array of objects."""
    wrapped = F.concat(F.lit('{"b":'), body, F.lit(f',"{_SENTINEL}":1}}'))
    doc = F.from_json(wrapped, _WRAPPED, _STRICT)
    members = F.array(F.lit("b"), F.lit(_SENTINEL))
    ratings = doc["b"]["Ratings"]
    well_formed = (doc.isNotNull() & doc[_CORRUPT].isNull() & (doc[_SENTINEL] == 1)
                   & (F.json_object_keys(wrapped) == members)
                   & doc["b"].isNotNull()
                   & (ratings.isNull() | ~F.exists(ratings, lambda r: r.isNull())))
    return F.when(well_formed, doc["b"])


def status_of(parsed: Column) -> Column:
    """ok, not_found, rate_limited or error for a parsed answer."""
    failed = parsed["Response"] == F.lit("False")
    limited = F.lower(parsed["Error"]).contains("limit")
    return (F.when(parsed.isNull(), F.lit(ERROR))
             .when(failed & F.coalesce(limited, F.lit(False)), F.lit(RATE_LIMITED))
             .when(failed, F.lit(NOT_FOUND))
             .otherwise(F.lit(OK)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (the answer struct) and ``status`` to each raw answer."""
    return (responses.withColumn("parsed", parse_body(F.col("body")))
            .withColumn("status", status_of(F.col("parsed"))))


def _source_kind(source: Column) -> Column:
    s = F.coalesce(source, F.lit(""))
    return (F.when(s.contains("Internet Movie Database") | s.contains("IMDb"), F.lit("imdb"))
             .when(s.contains("Rotten Tomatoes"), F.lit("rotten_tomatoes"))
             .when(s.contains("Metacritic"), F.lit("metacritic")))


def _last_value(ratings: Column, kind: str) -> Column:
    """Value of the last entry of one source kind ('' when it has no Value);
    null when no entry is of that kind."""
    hits = F.filter(ratings, lambda r: _source_kind(r["Source"]) == F.lit(kind))
    return F.when(F.size(hits) > 0,
                  F.coalesce(F.try_element_at(hits, F.lit(-1))["Value"], F.lit("")))


def extract_ratings(parsed: Column) -> dict[str, Column]:
    """IMDb, Rotten Tomatoes and Metacritic rating text from the Ratings list.

    A later entry of the same source overwrites an earlier one; an IMDb value
    that is missing or empty falls back to the top-level imdbRating.
    """
    ratings = F.coalesce(parsed["Ratings"], F.array().cast(T.ArrayType(schemas.RATING)))
    imdb = _last_value(ratings, "imdb")
    return {"imdb_rating": F.when(F.coalesce(imdb, F.lit("")) != "", imdb)
                            .otherwise(parsed["imdbRating"]),
            "rotten_tomatoes": _last_value(ratings, "rotten_tomatoes"),
            "metacritic": _last_value(ratings, "metacritic")}


# API member for each flattened column; the three ratings come from the list.
FIELD_SOURCES = {"title": "Title", "year": "Year", "rated": "Rated", "released": "Released",
                 "runtime": "Runtime", "genre": "Genre", "director": "Director",
                 "writer": "Writer", "actors": "Actors", "plot": "Plot",
                 "language": "Language", "country": "Country", "awards": "Awards",
                 "poster": "Poster", "metascore": "Metascore", "imdb_votes": "imdbVotes",
                 "imdb_id": "imdbID", "box_office": "BoxOffice", "production": "Production",
                 "website": "Website"}


def flatten_metadata(classified: DataFrame) -> DataFrame:
    """The 23 metadata text columns of each 'ok' answer, plus the request columns."""
    ok = classified.where(F.col("status") == OK)
    parsed = F.col("parsed")
    ratings = extract_ratings(parsed)
    cols = {name: (ratings[name] if name in ratings else parsed[FIELD_SOURCES[name]])
            for name in schemas.METADATA_FIELDS}
    return ok.select("request_seq", "run_epoch", "requested_title",
                     *[c.alias(n) for n, c in cols.items()])


def rate_limit_cuts(classified: DataFrame) -> DataFrame:
    """Per run: the smallest request_seq answered with a rate-limit error."""
    return (classified.where(F.col("status") == RATE_LIMITED)
            .groupBy("run_epoch").agg(F.min("request_seq").alias("cut_seq")))


def accept_until_limit(classified: DataFrame) -> DataFrame:
    """Keep 'ok' answers that precede their run's first rate-limit answer.

    The cut table has one row per run, so it is tiny next to the answers and
    the join is planned as a broadcast.
    """
    cuts = rate_limit_cuts(classified)
    ok = classified.where(F.col("status") == OK)
    return (ok.join(cuts, "run_epoch", "left")
            .where(F.col("cut_seq").isNull() | (F.col("request_seq") < F.col("cut_seq")))
            .drop("cut_seq"))
