"""Classification and flattening of API answers."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.responses import (accept_until_limit, classify_responses,
                                         extract_ratings, flatten_metadata)

from fixture_tables import api_rows


def answers(spark, bodies, run_epoch=1):
    rows = [(i + 1, run_epoch, f"t{i}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def statuses(spark, bodies):
    df = classify_responses(answers(spark, bodies)).orderBy("request_seq")
    return [r.status for r in df.collect()]


def test_golden_answers(spark):
    df = spark.createDataFrame(api_rows(), schemas.API_RESPONSES)
    got = [r.status for r in classify_responses(df).orderBy("request_seq").collect()]
    assert got == ["ok", "ok", "ok", "ok", "not_found", "error", "rate_limited", "ok"]


def test_only_strict_single_objects_are_well_formed(spark):
    # Made-up bodies covering each kind of malformed answer.
    bodies = ['{"Title":"A"},"x":1', '{"Title":"A"},"b":{"Title":"B"}', '{"Title":"A"} trailing', '{"Title":"A"}{"x":1}', "{'Title':'A'}", '{"Title":"A",',
              "", None, "<html>x</html>", "null", '[{"Title":"A"}]', '"text"',
              '{"Ratings":"N/A","Title":"A"}', '{"Ratings":[1],"Title":"A"}',
              '{"Ratings":[null],"Title":"A"}', '{"Title":NaN}', '{Title:"A"}']
    assert statuses(spark, bodies) == ["error"] * len(bodies)


def test_well_formed_variants(spark):
    bodies = ['  {"Title":"A"}\n', '{"Ratings":null,"Title":"A"}', '{"Title":"A"}',
              '{"Response":"False"}', '{"Response":"False","Error":"Daily LIMIT"}',
              '{"Response":false,"Error":"limit"}', '{"Response":"False","Error":"Too many results."}']
    assert statuses(spark, bodies) == ["ok", "ok", "ok", "not_found", "rate_limited", "ok",
                                       "not_found"]


def test_ratings_last_match_wins_and_imdb_falls_back(spark):
    df = classify_responses(spark.createDataFrame(api_rows(), schemas.API_RESPONSES))
    r = extract_ratings(F.col("parsed"))
    got = {row.request_seq: (row.i, row.rt, row.mc) for row in
           df.where("status = 'ok'").select("request_seq", r["imdb_rating"].alias("i"),
                                            r["rotten_tomatoes"].alias("rt"),
                                            r["metacritic"].alias("mc")).collect()}
    assert got[1] == ("8.0/10", "90%", "75/100")
    assert got[2] == ("N/A", None, None)
    assert got[3] == ("6.0", None, None)
    assert got[4] == ("5.0", None, None)


def test_missing_value_is_empty_text(spark):
    body = json.dumps({"Title": "A", "Ratings": [{"Source": "Rotten Tomatoes"},
                                                 {"Value": "x"}, {"Source": "Metacritic",
                                                                  "Value": "1/100"}]})
    df = classify_responses(answers(spark, [body]))
    r = extract_ratings(F.col("parsed"))
    row = df.select(r["imdb_rating"], r["rotten_tomatoes"], r["metacritic"]).first()
    assert list(row) == [None, "", "1/100"]


def test_cut_at_first_rate_limit_per_run(spark):
    df = spark.createDataFrame(api_rows(), schemas.API_RESPONSES)
    accepted = accept_until_limit(classify_responses(df))
    assert sorted(r.request_seq for r in accepted.collect()) == [1, 2, 3, 4]
    flat = flatten_metadata(accepted).orderBy("request_seq").collect()
    assert [r.title for r in flat] == ["Alpha", "Beta", "Delta", "GAMMA"]
    assert flat[0].year == "2023" and flat[0].genre == "Drama, Music"
