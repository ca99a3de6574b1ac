"""Invariants of the catalog jobs, exports and streams at sf0.01."""

import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import queries as Q
from marquee.operators import catalog as C
from marquee.operators import normalize as N
from marquee.plans import catalog_jobs as CJ
from marquee.sources.landing import Landing
from marquee.sources.tables import KeyedTable
from marquee.streaming import ingest as SI
from marquee.streaming import jobs as SJ


def rows(df, *cols):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def test_loading_twice_equals_loading_once(spark, sf001, tmp_path):
    landing = Landing(spark, sf001)
    first = rows(CJ.bootstrap_load(landing, str(tmp_path / "c")).movies)
    assert rows(CJ.bootstrap_load(landing, str(tmp_path / "c")).movies) == first
    assert rows(C.Catalog.read(spark, str(tmp_path / "c")).roles) == [(1, "Actor"), (2, "Director"), (3, "Producer"), (4, "Writer")]


def test_ingest_rerun_adds_nothing_and_leaves_no_orphans(spark, sf001, tmp_path):
    landing = Landing(spark, sf001)
    path = str(tmp_path / "c")
    CJ.bootstrap_load(landing, path)
    staged = CJ.incremental_ingest(landing, path, str(tmp_path / "s1"))
    assert staged["movies"].count() > 0
    again = CJ.incremental_ingest(landing, path, str(tmp_path / "s2"))
    assert all(again[t].count() == 0 for t in CJ.INGEST_ORDER)
    cat = C.Catalog.read(spark, path)
    for links, dim, key in [(cat.movie_people, cat.people, "person_id"), (cat.movie_keywords, cat.keywords, "keyword_id"),
                            (cat.movie_productions, cat.productions, "production_id"), (cat.movie_genres, cat.genres, "genre_id")]:
        assert links.join(dim, key, "left_anti").count() == 0
        assert links.join(cat.movies, "movie_id", "left_anti").count() == 0
    audit = CJ.load_audit(staged, spark)
    assert audit.count() == 11 * 8 and audit.where("inserted > staged").count() == 0


def test_csv_append_keeps_every_row(spark, sf001):
    out = Q.csv_append(spark, sf001)
    details = Q.movie_details(spark, sf001)
    assert out.count() >= details.count()
    assert rows(out.select("movie_id").distinct()) == rows(details.select("movie_id"))


def _landing_in_parts(src, dst, tables, parts=3):
    """Lay each landed table out as several files in landing order."""
    os.makedirs(dst, exist_ok=True)
    for name in tables:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        order = "landed_at" if "landed_at" in table.column_names else "fetched_at"
        table = table.sort_by(order)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{name}-{i:03d}.parquet"))
    for path in glob.glob(os.path.join(src, "*_snapshot.parquet")):
        shutil.copy(path, dst)


def test_stream_upsert_equals_batch_after_restart(spark, sf001, tmp_path):
    landing_dir = str(tmp_path / "landing")
    _landing_in_parts(sf001, landing_dir, ["movie_responses"])
    work = str(tmp_path / "w")
    first = SJ.upsert_current_movies(spark, landing_dir, f"{work}/t", f"{work}/ck", f"{work}/q", files_per_batch=1)
    assert first.count() > 0
    again = SJ.upsert_current_movies(spark, landing_dir, f"{work}/t", f"{work}/ck", f"{work}/q", files_per_batch=1)
    assert rows(again) == rows(first) == rows(Q.movie_details(spark, sf001))


def test_stream_discovered_ids_equal_batch(spark, sf001, tmp_path):
    landing_dir = str(tmp_path / "landing")
    _landing_in_parts(sf001, landing_dir, ["discover_pages"], parts=4)
    out = SJ.accumulate_discovered(spark, landing_dir, str(tmp_path / "o"), str(tmp_path / "ck"), files_per_batch=1)
    assert rows(out, "year", "movie_id") == rows(Q.union_discovered(spark, sf001))


CATALOG = ["movies", "people", "productions", "keywords", "genres", "movie_people", "movie_genres", "movie_productions", "movie_keywords"]


@pytest.fixture(scope="module")
def ingested_once(spark, small, tmp_path_factory):
    """(folder of the loaded catalog, the catalog after one ingest of everything)."""
    root, landing = tmp_path_factory.mktemp("once"), Landing(spark, small)
    for name in ("loaded", "once"):
        CJ.bootstrap_load(landing, str(root / name))
    CJ.incremental_ingest(landing, str(root / "once"), str(root / "staging"))
    return str(root / "loaded"), C.Catalog.read(spark, str(root / "once"))


def test_ingest_after_every_delivery_equals_one_ingest(spark, small, tmp_path, ingested_once):
    loaded, expected = ingested_once
    frames = {name: Landing(spark, small).table(name).toPandas().sort_values("fetched_at", ascending=False)
              for name in [*SI.SUBJECTS, "genre_responses", "discover_pages"]}
    (tmp_path / "landing").mkdir()
    for delivery in range(3):  # the newest responses come first, and tables do not arrive together
        for place, (name, frame) in enumerate(frames.items()):
            part = (delivery + place) % 3
            rows_of = frame.iloc[len(frame) * part // 3:len(frame) * (part + 1) // 3]
            pq.write_table(pa.Table.from_pandas(rows_of, preserve_index=False).cast(_schema(small, name)),
                           tmp_path / "landing" / f"{name}_{delivery}.parquet")
        found = SI.resumable_ingest(spark, str(tmp_path / "landing"), loaded, str(tmp_path / "work"), buckets=2)
    assert expected.movies.count() > C.Catalog.read(spark, loaded).movies.count()
    for name in CATALOG:
        assert rows(getattr(found, name)) == rows(getattr(expected, name)), name


def _schema(folder, name):
    return pq.read_schema(f"{folder}/{name}.parquet")


def test_stopped_ingest_is_done_again(spark, small, tmp_path, monkeypatch, ingested_once):
    loaded, whole = ingested_once
    ingest = SI.ChangeIngest(spark, loaded, str(tmp_path / "stopped"), buckets=2)
    ingest.take_in(small)
    replace, calls = KeyedTable.replace, []

    def stop_at_fifth(table, *frames):
        calls.append(table)
        if len(calls) == 5:
            raise InterruptedError
        return replace(table, *frames)

    monkeypatch.setattr(KeyedTable, "replace", stop_at_fifth)
    with pytest.raises(InterruptedError):
        ingest.apply_changes()
    monkeypatch.undo()
    found = SI.resumable_ingest(spark, small, loaded, str(tmp_path / "stopped"), buckets=2)
    for name in CATALOG:
        assert rows(getattr(found, name)) == rows(getattr(whole, name)), name


def test_many_micro_batches_are_merged_once(spark, small, tmp_path, ingested_once):
    (tmp_path / "landing").mkdir()
    responses = Landing(spark, small).movie_responses.toPandas()
    for k in range(4):
        part = pa.Table.from_pandas(responses.iloc[k::4], preserve_index=False).cast(_schema(small, "movie_responses"))
        pq.write_table(part, tmp_path / "landing" / f"movie_responses_{k}.parquet")
    for name in [*SI.SUBJECTS, "genre_responses", "discover_pages"]:
        if name != "movie_responses":
            pq.write_table(pq.read_table(f"{small}/{name}.parquet"), tmp_path / "landing" / f"{name}_0.parquet")
    ingest = SI.ChangeIngest(spark, ingested_once[0], str(tmp_path / "work"), buckets=2)
    ingest.take_in(str(tmp_path / "landing"), files_per_batch=1)
    assert len(list((tmp_path / "work" / "changes" / "movie_responses").glob("batch=*"))) == 4
    assert len(list((tmp_path / "work" / "tables" / "current_movie_responses").glob("version=*"))) == 1
    assert rows(ingest.current["movie_responses"].read().select("id")) == rows(N.movie_details(Landing(spark, small).movie_responses).select("movie_id"))


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, name string")
    table = KeyedTable(spark, str(tmp_path / "t"), schema, "id", buckets=8)
    assert table.read().count() == 0
    table.replace(spark.range(100), spark.range(100).selectExpr("id", "'a' AS name"))
    assert table.replace(spark.range(1), spark.createDataFrame([(0, "b")], schema)) == 1
    assert len(os.listdir(tmp_path / "t" / "version=1")) <= 4  # one bucket, the success mark and its checksum
    assert table.replace(spark.range(1, 100), spark.createDataFrame([], schema)) == 8
    assert rows(table.read()) == [(0, "b")]
    os.remove(tmp_path / "t" / "version=2" / "_SUCCESS")  # as if the update had been stopped
    assert table.read().count() == 100


def test_refresh_rewrites_only_what_changed(spark, small, tmp_path):
    landing = Landing(spark, small)
    CJ.bootstrap_load(landing, str(tmp_path / "stored"))
    stored = C.Catalog.read(spark, str(tmp_path / "stored"))
    expected = CJ.refreshed_tables(landing, stored)
    first = CJ.catalog_refresh(landing, str(tmp_path / "stored"), str(tmp_path / "new"), buckets=8)
    for name in ("movies", "people", "genres", "roles"):
        assert rows(getattr(first, name)) == rows(expected[name]), name
    assert rows(expected["movies"]) != rows(stored.movies)
    versions = len(os.listdir(tmp_path / "new" / "movies"))
    CJ.catalog_refresh(landing, str(tmp_path / "stored"), str(tmp_path / "new"), buckets=8)
    assert len(os.listdir(tmp_path / "new" / "movies")) == versions  # nothing changed, nothing written

    movie = C.refresh_cohort(first.movies).first().movie_id
    body = f'{{"id": {movie}, "title": "x", "status": "Made up", "revenue": null}}'  # a response made up for this test
    late = spark.createDataFrame([(-1, movie, body)], "request_id long, movie_id long, body string").selectExpr(
        "request_id", "movie_id", "TIMESTAMP_NTZ'2030-01-01' AS fetched_at", "TIMESTAMP_NTZ'2030-01-01' AS landed_at", "body")
    more = tmp_path / "more"
    more.mkdir()
    for name in os.listdir(small):
        if name != "movie_responses.parquet":
            os.symlink(f"{small}/{name}", more / name)
    landing.movie_responses.unionByName(late).write.parquet(str(more / "movie_responses.parquet"))
    found = CJ.catalog_refresh(Landing(spark, str(more)), str(tmp_path / "stored"), str(tmp_path / "new"), buckets=8).movies
    written = os.listdir(tmp_path / "new" / "movies" / f"version={versions}")
    assert sum(name.startswith("bucket=") for name in written) == 1
    changed = set(rows(found)) ^ set(rows(first.movies))
    assert {r[0] for r in changed} <= {movie} and found.where(f"movie_id = {movie}").first().status == "Made up"
