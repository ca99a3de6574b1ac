"""Hand-built rows for the parsing, matching and merge rules.

All titles, names and bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.functions.numbers import decimal_text, id_text, whole_number_text
from marquee.operators import catalog as C
from marquee.operators import merge as M
from marquee.operators import normalize as N
from marquee.sources.payloads import reject_reason

T0 = dt.datetime(2025, 1, 1)


def responses(spark, rows, subject="movie_id"):
    """rows: (request_id, subject, minutes after T0, body text)."""
    data = [(r, s, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1), b) for r, s, m, b in rows]
    return spark.createDataFrame(
        data, f"request_id long, {subject} long, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string")


def movie(mid, **fields):
    body = {"id": mid, "title": f"Film {mid}", "budget": 100000, "status": "Released"}
    body.update(fields)
    return json.dumps(body)


def test_latest_valid_response_wins_and_bad_bodies_are_ignored(spark):
    rows = [
        (1, 10, 0, movie(10, title="Old")),
        (2, 10, 5, movie(10, title="New")),
        (3, 10, 9, '{"ok": false, "code": 404}'),        # error body, later
        (4, 10, 8, movie(10, title="Cut")[:20]),           # truncated, later
        (2, 10, 5, movie(10, title="New")),                # exact copy of a delivery
        (5, 11, 1, movie(11, title="Tie A")),
        (6, 11, 1, movie(11, title="Tie B")),              # same time: higher request wins
    ]
    got = {r.movie_id: r.title for r in N.movie_details(responses(spark, rows)).collect()}
    assert got == {10: "New", 11: "Tie B"}


def test_movie_fields_wrong_types_and_dates(spark):
    rows = [
        (1, 1, 0, movie(1, budget="unknown", release_date="2021-02-30", vote_count=7)),
        (2, 2, 0, movie(2, budget=50001, release_date="", runtime=None)),
        (3, 3, 0, json.dumps({"id": 3, "release_date": "2028-02-29", "overview": ""})),
        (4, 99, 0, movie(5)),                              # body id differs from the request
    ]
    got = {r.movie_id: r for r in N.movie_details(responses(spark, rows)).collect()}
    assert got[1].budget is None and got[1].release_date is None and got[1].vote_count == 7
    assert got[2].budget == 50001.0 and got[2].release_date is None and got[2].runtime is None
    assert got[3].release_date == dt.date(2028, 2, 29) and got[3].overview == "" and got[3].title is None
    assert 99 in got and 5 not in got


def test_reject_reasons(spark):
    df = spark.createDataFrame([('{"id": 1}',), ('{"id": 1',), ("",), ('{"ok": false}',), ('{"id": "7"}',),
                                ('{"id": 2.5}',), ("[1, 2]",)], "body string")
    got = [r[0] for r in df.select(reject_reason(F.col("body"))).collect()]
    assert got == [None, "unparseable", "unparseable", "no_id", "no_id", "no_id", "unparseable"]


def test_credit_roles_and_billing_order(spark):
    body = json.dumps({"id": 7, "cast": [
        {"id": 1, "order": 9}, {"id": 2, "order": 10}, {"id": 3}, {"id": 4, "order": None}, {"id": None, "order": 0},
    ], "crew": [
        {"id": 1, "job": "Director"}, {"id": 5, "job": "Screenplay"}, {"id": 6, "job": "Writer"},
        {"id": 7, "job": "Executive Producer"}, {"id": 8, "job": "Producer"}, {"id": 8, "job": "Producer"},
        {"id": 9, "job": "director"},
    ]})
    links = N.movie_people(responses(spark, [(1, 7, 0, body)]))
    got = sorted((r.person_id, r.role_id) for r in links.collect())
    assert got == [(1, 1), (1, 2), (3, 1), (4, 1), (5, 4), (8, 3)]


def test_missing_arrays_give_no_links(spark):
    rows = [(1, 1, 0, json.dumps({"id": 1, "genres": None})), (2, 2, 0, json.dumps({"id": 2})),
            (3, 3, 0, json.dumps({"id": 3, "genres": [{"id": 4}, {"id": 4}, {"id": None}]}))]
    got = sorted(tuple(r) for r in N.movie_genres(responses(spark, rows)).collect())
    assert got == [(3, 4)]


def test_genre_list_uses_latest_valid_list_first_entry_wins(spark):
    rows = [(1, 0, 0, json.dumps({"genres": [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}]})),
            (2, 0, 5, json.dumps({"genres": [{"id": 1, "name": "A  "}, {"id": 1, "name": "dup"}]})),
            (3, 0, 9, '{"genres": [{"id": 3'),
            (4, 0, 10, '{"ok": false, "code": 500}')]
    df = responses(spark, rows).drop("movie_id")
    got = sorted(tuple(r) for r in N.genre_list(df).collect())
    assert got == [(1, "A  ")]


def test_strict_dates_and_number_text(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-02-30",), ("",), (None,), (" 2021-01-01",), ("2021-1-01",),
                                ("abc",)], "s string")
    got = [r[0] for r in df.select(strict_date(F.col("s"))).collect()]
    assert got == [dt.date(2021, 2, 28)] + [None] * 6
    nums = spark.createDataFrame([("12.0",), ("1e3",), ("abc",), ("",), ("7",), ("12.5",), ("-3",)], "s string")
    rows = nums.select(id_text(F.col("s")), decimal_text(F.col("s")), whole_number_text(F.col("s"))).collect()
    assert [r[0] for r in rows] == [12, None, None, None, 7, None, None]
    assert [r[1] for r in rows] == [12.0, 1000.0, None, None, 7.0, 12.5, -3.0]
    assert [r[2] for r in rows] == [12, 1000, None, None, 7, None, -3]


def test_title_match_is_literal_and_case_insensitive(spark):
    movies = spark.createDataFrame([(1, "100% Pure"), (2, "Ocean's Heist"), (3, "Small RING"), (4, "Ringo"),
                                    (5, None), (6, "1000 Pure")], "movie_id long, title string")
    reqs = spark.createDataFrame([(1, "100%"), (2, "ocean's"), (3, "ring"), (4, "   "), (5, "10_"), (6, "Nonexistent Movie"),
                                  (7, "r")], "request_id long, movie_title string")
    got = sorted(tuple(r) for r in C.title_match(reqs, movies).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (3, 4), (7, 1), (7, 3), (7, 4), (7, 6)]
    first = sorted(tuple(r) for r in C.first_title_match(reqs, movies).collect())
    assert first == [(1, 1, "100% Pure"), (2, 2, "Ocean's Heist"), (3, 3, "Small RING"), (7, 1, "100% Pure")]


def test_title_search_words_any_order(spark):
    movies = spark.createDataFrame([(1, "The War of Worlds"), (2, "Worlds at War"), (3, "Peace"), (4, "The War of Worlds")],
                                   "movie_id long, title string")
    searches = spark.createDataFrame([(1, "war"), (2, "WORLDS\twar"), (3, " "), (4, "ar wa")], "search_id long, query string")
    got = sorted((r.search_id, r.movie_id) for r in C.title_search(searches, movies).collect())
    assert got == [(1, 1), (1, 2), (1, 4), (2, 1), (2, 2), (2, 4), (4, 1), (4, 2), (4, 4)]
    assert [r.search_id for r in C.invalid_searches(searches).collect()] == [3]


def test_top_in_production_nulls_first_and_ties(spark):
    movies = spark.createDataFrame(
        [(i, f"m{i}", float(p) if p is not None else None, 1.0, s, None) for i, p, s in
         [(1, 5, "In Production"), (2, None, "Post Production"), (3, 5, "Post Production"), (4, 9, "Released"),
          (5, 1, "production"), (6, 7, "In Production")]],
        "movie_id long, title string, popularity double, budget double, status string, release_date date")
    got = [(r["rank"], r.movie_id) for r in C.top_in_production(movies).collect()]
    assert got == [(1, 2), (2, 6), (3, 1), (4, 3)]


def test_cohort_boundaries(spark):
    base = dict(budget=60000.0, revenue=60000.0, status="Released", vote_count=101, release_date=dt.date(2001, 1, 1))
    cases = [dict(), dict(budget=50000.0), dict(vote_count=100), dict(release_date=dt.date(2000, 1, 1)),
             dict(status="Post Production"), dict(revenue=None)]
    rows = [(i, {**base, **c}) for i, c in enumerate(cases)]
    df = spark.createDataFrame([(i, r["budget"], r["revenue"], r["status"], r["vote_count"], r["release_date"])
                                for i, r in rows],
                               "movie_id long, budget double, revenue double, status string, vote_count int, release_date date")
    assert [r.movie_id for r in C.training_cohort(df, "revenue").collect()] == [0]
    assert sorted(r.movie_id for r in C.refresh_cohort(df).collect()) == [0, 4]
    with pytest.raises(ValueError):
        C.training_cohort(df, "Revenue")


def test_keyed_update_null_overwrites_unknown_ignored(spark):
    stored = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "movie_id long, title string, popularity double")
    updates = spark.createDataFrame([(1, None), (3, 9.0)], "movie_id long, popularity double")
    got = sorted(tuple(r) for r in M.keyed_update(stored, updates, "movie_id", ["popularity"]).collect())
    assert got == [(1, "a", None), (2, "b", 2.0)]


def test_new_entities_first_arrival_and_stored_wins(spark):
    batch = spark.createDataFrame([(1, T0, 1, "late"), (1, T0 - dt.timedelta(days=1), 2, "first"), (2, T0, 3, "stored")],
                                  "person_id long, fetched_at timestamp_ntz, request_id long, name string")
    stored = spark.createDataFrame([(2,)], "person_id long")
    got = [tuple(r) for r in M.new_entities(batch, stored, "person_id", ["person_id", "name"]).collect()]
    assert got == [(1, "first")]
    links = spark.createDataFrame([(1, 2, 1), (1, 2, 1), (1, 3, 1)], "movie_id long, person_id long, role_id int")
    have = spark.createDataFrame([(1, 3, 1)], "movie_id long, person_id long, role_id int")
    assert [tuple(r) for r in M.new_links(links, have, ["movie_id", "person_id", "role_id"]).collect()] == [(1, 2, 1)]


def test_text_and_numbers_of_the_wrong_json_type_are_null(spark):
    rows = [(1, 1, 0, movie(1, title=2012, budget="NaN", overview={"text": "x"}, status="Released")),
            (2, 2, 0, movie(2, title="2012", budget=7))]
    got = {r.movie_id: r for r in N.movie_details(responses(spark, rows)).collect()}
    assert (got[1].title, got[1].budget, got[1].overview, got[1].status) == (None, None, None, "Released")
    assert (got[2].title, got[2].budget) == ("2012", 7.0)
    people = responses(spark, [(1, 5, 0, '{"id": 5, "name": 50, "popularity": 1.5}')], "person_id")
    person = N.person_details(people).first()
    assert person.person_name is None and person.popularity == 1.5
