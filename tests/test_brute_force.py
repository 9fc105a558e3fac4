"""Jobs without an SQL statement, checked against direct Python versions."""

from __future__ import annotations

import json
import unicodedata

from pyspark.sql import functions as F

from marquee import schemas
from marquee.jobs import enrichment
from marquee.operators.responses import classify_responses
from marquee.plans import metadata
from marquee.plans.model import Medallion

from fixture_tables import write_sources


def replay_in_order(answers, revenue_titles, landed_titles):
    """The fetch runs replayed one after another, as plain Python."""
    known = set(landed_titles)
    accepted = set()
    for run in sorted({a["run_epoch"] for a in answers}):
        kept = sorted((a for a in answers if a["run_epoch"] == run
                       and a["requested_title"] in revenue_titles
                       and a["requested_title"] not in known), key=lambda a: a["request_seq"])
        limits = [a["request_seq"] for a in kept if a["status"] == "rate_limited"]
        cut = min(limits) if limits else None
        ok = [a for a in kept if a["status"] == "ok" and (cut is None or a["request_seq"] < cut)]
        accepted |= {(a["run_epoch"], a["request_seq"]) for a in ok}
        known |= {a["returned"] for a in ok if a["returned"] is not None}
    return accepted


def fixpoint_and_brute_force(spark, folder):
    m = Medallion(spark, folder)
    answers = [dict(r.asDict(), returned=r.parsed["Title"] if r.parsed else None) for r in
               classify_responses(m.sources.api_responses()).collect()]
    revenue_titles = {r.title for r in m.bronze_revenue.select("title").distinct().collect()}
    landed = {r.title for r in m.metadata_landed.collect() if r.title is not None}
    expected = replay_in_order(answers, revenue_titles, landed)
    candidates = metadata.backfill_candidates(m.sources.api_responses(), m.bronze_revenue,
                                              m.metadata_landed)
    got = {(r.run_epoch, r.request_seq) for r in metadata.replay_fetch_runs(candidates).collect()}
    return got, expected


def test_replay_with_interacting_runs(spark, tmp_path):
    # Invented answers: a respelled title stays pending, and a limit answer for a
    # title that an earlier run already found does not cut its run.
    def ok(title):
        return json.dumps({"Response": "True", "Title": title})
    limit = json.dumps({"Response": "False", "Error": "Request limit reached!"})
    answers = [(1, 10, "A", ok("A")), (2, 10, "B", ok("b")), (3, 20, "A", limit),
               (4, 20, "C", ok("C")), (5, 20, "B", ok("B")), (6, 30, "B", limit),
               (7, 30, "D", ok("D")), (8, 30, "E", ok("E"))]
    feed = [(f"i{t}", "2024-01-01", t, "1", "1", "N", 1) for t in "ABCD"]
    folder = write_sources(spark, str(tmp_path), feed=feed, answers=answers)
    got, expected = fixpoint_and_brute_force(spark, folder)
    assert got == expected == {(10, 1), (10, 2), (20, 4), (20, 5), (30, 7)}
    rows = enrichment.metadata_backfill_rounds(spark, folder)
    assert sorted(r.title for r in rows.collect()) == ["A", "B", "C", "D", "b"]


def test_replay_on_the_small_tables(spark, small_dir):
    got, expected = fixpoint_and_brute_force(spark, small_dir)
    assert got == expected


def test_respelled_titles_match_python_normalisation(spark, small_dir):
    m = Medallion(spark, small_dir)

    def key(t):
        return " ".join(unicodedata.normalize("NFKC", t).lower().split())

    pending = [r.title for r in m.pending_titles.collect()]
    landed = {r.title for r in m.metadata_landed.where(F.col("title").isNotNull()).collect()}
    expected = {}
    for t in pending:
        hits = sorted((x for x in landed if key(x) == key(t)), key=lambda s: s.encode("utf-8"))
        if hits:
            expected[t] = (hits[0], len(hits))
    got = {r.title: (r.matched_title, r.candidates)
           for r in enrichment.respelled_title_matches(spark, small_dir).collect()}
    assert got == expected
