"""Small hand-made input tables, written as a source folder.

The rows are invented for the tests: two revenue deliveries and eight API
answers whose expected results are worked out by hand in the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from marquee import schemas

# Two deliveries; an empty field is written as None (already a missing value).
REVENUE_FEED = [
    ("r1", "2024-01-05", "Alpha", "100", "10", "North", 100),
    ("r2", "2024-01-06", "Alpha", "200", "20", "North", 100),
    ("r3", "2024-01-05", "Beta", "50", None, "-", 100),
    ("r4", "2024-02-05", "Gamma", None, "5", None, 100),
    ("r5", "2024-01-06", "Alpha", "250", "30", "North", 200),
    ("r6", "2024-02-05", "Delta", "400", "40", "South", 200),
]

# Answers for Alpha, Beta, Delta and Gamma (returned as GAMMA), then four
# titles that have no revenue.
BODIES = [
    {"Response": "True", "Title": "Alpha", "Year": "2023", "Genre": "Drama, Music",
     "imdbRating": "1.0", "Ratings": [{"Source": "IMDb", "Value": "2.0/10"},
                                      {"Source": "Internet Movie Database", "Value": "8.0/10"},
                                      {"Source": "Rotten Tomatoes", "Value": "90%"},
                                      {"Source": "Metacritic", "Value": "75/100"}]},
    {"Response": "True", "Title": "Beta", "Genre": "N/A", "imdbRating": "N/A", "Ratings": []},
    {"Response": "True", "Title": "Delta", "Genre": "Drama, Musical", "imdbRating": "6.0",
     "Ratings": [{"Source": "IMDb", "Value": ""}]},
    {"Response": "True", "Title": "GAMMA", "Genre": "Horror", "imdbRating": "5.0"},
    {"Response": "False", "Error": "Movie not found!"},
    "<html>bad gateway</html>",
    {"Response": "False", "Error": "Request limit reached!"},
    {"Response": "True", "Title": "Zeta"},
]
REQUESTED = ["Alpha", "Beta", "Delta", "Gamma", "Omega", "Sigma", "Tau", "Zeta"]


def api_rows(run_epoch: int = 300) -> list[tuple]:
    return [(i + 1, run_epoch, REQUESTED[i], b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(BODIES)]


def write_sources(spark: SparkSession, folder: str, feed=None, history=None, landed=None,
                  answers=None, selections=None) -> str:
    tables = {
        "revenue_feed": (REVENUE_FEED if feed is None else feed, schemas.REVENUE_FEED),
        "revenue_history": (history or [], schemas.REVENUE),
        "metadata_landed": (landed or [], schemas.METADATA),
        "api_responses": (api_rows() if answers is None else answers, schemas.API_RESPONSES),
        "dashboard_selections": (selections or [], schemas.DASHBOARD_SELECTIONS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
             .parquet(f"{folder}/{name}.parquet")
    return folder
