"""Rows that arrive late, repeated loads, and what jobs leave stored."""

import os

from pyspark.sql import functions as F

from marquee import queries as q
from marquee.operators import catalog as C
from marquee.operators import discovery as D
from marquee.operators import normalize as N
from marquee.operators.features import FeatureEstimator, cohort_profile, top_k_vocabulary
from marquee.plans import catalog_jobs as CJ
from marquee.plans import export_load as EL
from marquee.sources import csv as CSV
from marquee.sources.landing import Landing
from marquee.sources.payloads import body_id, reject_reason


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_links_wait_for_late_people(spark, sf001, tmp_path):
    late = tmp_path / "landing"
    late.mkdir()
    for name in os.listdir(sf001):
        if name != "person_responses.parquet":
            os.symlink(f"{sf001}/{name}", late / name)
    everything = Landing(spark, sf001)
    everything.person_responses.where("person_id % 2 = 0").write.parquet(str(late / "person_responses.parquet"))

    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    CJ.bootstrap_load(everything, once)
    CJ.incremental_ingest(everything, once, str(tmp_path / "s1"))
    CJ.bootstrap_load(everything, twice)
    staged = CJ.incremental_ingest(Landing(spark, str(late)), twice, str(tmp_path / "s2"))
    assert staged["held_movie_people"].count() > 0
    CJ.incremental_ingest(everything, twice, str(tmp_path / "s3"))
    expected, found = C.Catalog.read(spark, once), C.Catalog.read(spark, twice)
    for name in ("movie_people", "people", "movies", "movie_keywords"):
        assert rows(getattr(found, name)) == rows(getattr(expected, name)), name

    CJ.bootstrap_load(everything, twice)
    assert rows(C.Catalog.read(spark, twice).movie_people) == rows(expected.movie_people)


def test_vocabulary_ids_ascend_in_the_vector(spark, sf001):
    profile = cohort_profile(C.Catalog.from_landing(Landing(spark, sf001)), "revenue").cache()
    model = FeatureEstimator().fit(profile)
    assert profile.is_cached
    chosen = top_k_vocabulary(profile).groupBy("family").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()
    for row in chosen:
        assert model.vocab(row["family"]) == row["ids"]
        assert [n for n in model.feature_names() if n.startswith(f"{row['family']}_id_")] == [
            f"{row['family']}_id_{i}" for i in row["ids"]]


def test_csv_keeps_outer_spaces(spark, tmp_path):
    frame = spark.createDataFrame([(1, " lead"), (2, "trail "), (3, ""), (4, None), (5, 'a "b", c\nd')], "id int, name string")
    CSV.overwrite_csv(frame, str(tmp_path / "t"))
    CSV.append_csv(frame, str(tmp_path / "t"))
    assert rows(CSV.read_csv_table(spark, str(tmp_path / "t"), frame.schema)) == rows(frame.union(frame))


def test_only_one_whole_object_is_usable(spark):
    bodies = [('{"id":1}', None), (' {"id":1} ', None), ('{"id":1} x', "unparseable"), ('{"id":1}{"id":2}', "unparseable"),
              ('{"id":1},{"id":2}', "unparseable"), ('{"id":1', "unparseable"), ("", "unparseable"), ('{"ok":false}', "no_id"),
              ('{"id":"a"}', "no_id")]
    frame = spark.createDataFrame(bodies, "body string, reason string")
    for row in frame.select("reason", reject_reason(F.col("body")).alias("found"), body_id(F.col("body")).alias("id")).collect():
        assert row.found == row.reason and (row.id is None) == (row.reason is not None)


def test_rejects_and_invalid_searches(spark, sf001, odd):
    for folder in (sf001, odd):
        assert q.quarantine_summary(spark, folder).agg(F.sum("responses")).first()[0] == q.payload_rejects(spark, folder).count()
        invalid = q.invalid_searches(spark, folder)
        assert invalid.where(F.col("query").rlike(r"\S")).count() == 0
        assert invalid.join(q.title_search(spark, folder), "search_id").count() == 0
        rejects = q.movie_snapshot_rejects(spark, folder)
        assert rejects.where(F.col("raw_id").rlike(r"^[0-9]{1,18}(\.0)?$")).count() == 0
        violations = q.constraint_violations(spark, folder)
        assert violations.count() == violations.distinct().count()


def test_exports_load_once_and_report_what_is_left_out(spark, tmp_path):
    catalog = str(tmp_path / "catalog")
    lines = [("movie_people", ["1", "7", "1"]), ("movie_people", ["1", "7", "9"]), ("movies", ["1.0", "First"]),
             ("movies", ["1", "Second"]), ("movies", ["x", "Broken key"]), ("people", ["7", "2", "Name "]),
             ("roles", ["1", " Actor"]), ("keywords", ["3", "same"]), ("keywords", ["4", "same"]),
             ("movie_keywords", ["1", "3"]), ("movie_keywords", ["1"]), ("elsewhere", ["1"]), (None, None)]
    records = spark.createDataFrame([(n, *line) for n, line in enumerate(lines)],
                                    "line_no long, table_name string, fields array<string>")
    for run in ("first", "second"):
        EL.load_exports(records, catalog, str(tmp_path / run))
        stored = C.Catalog.read(spark, catalog)
        assert rows(stored.movies.select("movie_id", "title")) == [(1, "First")]
        assert rows(stored.people.select("person_id", "gender", "person_name")) == [(7, 2, "Name ")]
        assert rows(EL.stored_links(spark, catalog)) == [("movie_keywords", 1, 3, 0), ("movie_people", 1, 7, 1)]
        report = lambda name: rows(spark.read.parquet(f"{catalog}/_report/{name}"))
        assert report("export_rejects") == sorted([("movies", 4), ("movie_keywords", 10), ("elsewhere", 11), (None, 12)], key=str)
        assert report("export_orphans") == [("movie_people", 1, 7, 9)]
        assert report("shared_names") == [("keywords", "same", 2)]


def test_whole_objects_and_window_coverage(spark):
    page = lambda n, of, more="": f'{{"page": {n}, "total_pages": {of}, "results": [{{"id": {n}}}]}}{more}'
    rows_of = [(1, "2026-01", None, 1, page(1, 2)), (2, "2026-01", None, 2, page(2, 2)), (3, "2026-02", None, 1, page(7, 1, " x")),
               (4, "2026-03", None, 1, page(1, 2)), (5, "2026-03", None, 1, page(8, 2, "{}")), (6, "2026-04", "FR", 1, page(9, 1))]
    pages = spark.createDataFrame(rows_of, "request_id long, month string, country string, page int, body string").selectExpr(
        "request_id", "to_date(month || '-01') AS start_date", "last_day(to_date(month || '-01')) AS end_date", "country", "page",
        "TIMESTAMP_NTZ'2026-01-01' AS fetched_at", "body")
    assert rows(D.discover_ids(pages).select("movie_id")) == [(1,), (1,), (2,)]
    found = {r.start_date.month: (r.landed, r.announced, r.complete) for r in D.window_coverage(pages, 2026, 2026).collect()}
    assert found == {1: (2, 2, True), 3: (1, 2, False), **{m: (0, None, False) for m in (2, 4, 5, 6, 7, 8, 9, 10, 11, 12)}}

    lists = [(1, '{"genres": [{"id": 1, "name": "a"}]}'), (2, '{"genres": [{"id": 2, "name": "b"}]}{"genres": []}'), (3, '{"genres": []} x')]
    responses = spark.createDataFrame(lists, "request_id long, body string").withColumn("fetched_at", F.col("request_id"))
    assert rows(N.genre_list(responses)) == [(1, "a")]
