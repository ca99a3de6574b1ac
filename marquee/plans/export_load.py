"""Loading exported catalog files into the stored catalog, with keys and references intact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.constraints import union_all
from marquee.operators.latest import first_by_key
from marquee.schemas import CATALOG_TABLES
from marquee.sources.snapshots import exported_lines
from marquee.sources.tables import read_if_stored

# The table that holds each key of a link.
PARENTS = {"movie_id": "movies", "genre_id": "genres", "production_id": "productions",
           "person_id": "people", "role_id": "roles", "keyword_id": "keywords"}
LINK_TABLES = [name for name, (_, keys) in CATALOG_TABLES.items() if len(keys) > 1]
NAMES = {"genres": "genre_name", "productions": "production_name", "keywords": "keyword_name", "roles": "role_name"}


def _all_keys(test, keys: list[str]):
    return reduce(lambda a, b: a & b, [test(F.col(k)) for k in keys])


def load_exports(export_records: DataFrame, catalog_path: str, staging_path: str) -> None:
    """Add the exported rows that the catalog lacks; stored rows stay as they are.

    ``export_records`` holds the lines of all files: ``line_no``, ``table_name`` and ``fields``, the values
    as text in column order. Of lines with one key the first counts. Links are added after all other
    rows, and only if every row they refer to is then stored, so the order of the files does not matter
    and loading again adds nothing. Tables that do not exist yet are created.

    Written below ``{catalog_path}/_report``: ``export_rejects`` (lines with a broken key or
    naming no table), ``export_orphans`` (links without a parent row) and ``shared_names`` (names that several ids have).
    """
    spark = export_records.sparkSession
    known = F.coalesce(F.col("table_name").isin(list(CATALOG_TABLES)), F.lit(False))
    export_records.where(known).write.partitionBy("table_name").parquet(f"{staging_path}/lines")
    lines = spark.read.schema(export_records.schema).parquet(f"{staging_path}/lines")
    report = f"{catalog_path}/_report"
    rejects = [export_records.where(~known).select("table_name", "line_no")]
    orphans = []
    for name in sorted(CATALOG_TABLES, key=LINK_TABLES.__contains__):
        schema, keys = CATALOG_TABLES[name]
        typed = exported_lines(lines, name)
        complete = _all_keys(lambda key: key.isNotNull(), keys)
        rejects.append(typed.where(~complete).select(F.lit(name).alias("table_name"), "line_no"))
        new = first_by_key(typed.where(complete), keys, schema.names, order=("line_no",)).select(schema.names)
        path = f"{catalog_path}/{name}"
        stored = read_if_stored(spark, path)
        if stored is not None:
            new = new.join(stored.select(*keys), keys, "left_anti")
        if name in LINK_TABLES:
            for key in keys:
                parents = spark.read.parquet(f"{catalog_path}/{PARENTS[key]}").select(key, F.lit(True).alias(f"has_{key}"))
                new = new.join(parents, key, "left")
            whole = _all_keys(lambda key: key.isNotNull(), [f"has_{key}" for key in keys])
            orphans.append(new.where(~whole).select(
                F.lit(name).alias("table_name"), "movie_id", F.col(keys[1]).alias("linked_id"),
                (F.col("role_id") if "role_id" in keys else F.lit(0)).cast("long").alias("role_id")))
            orphans[-1].write.parquet(f"{staging_path}/orphans/{name}")  # before the append changes what is stored
            orphans[-1] = spark.read.parquet(f"{staging_path}/orphans/{name}")
            new = new.where(whole).select(schema.names)
        new.write.mode("append").parquet(path)
    union_all(rejects).write.mode("overwrite").parquet(f"{report}/export_rejects")
    union_all(orphans).write.mode("overwrite").parquet(f"{report}/export_orphans")
    shared = [spark.read.parquet(f"{catalog_path}/{name}").where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name"))
              .agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").select(F.lit(name).alias("table_name"), "name", "ids")
              for name, column in NAMES.items()]
    union_all(shared).write.mode("overwrite").parquet(f"{report}/shared_names")


def stored_links(spark: SparkSession, catalog_path: str) -> DataFrame:
    """All links of a stored catalog: table_name, movie_id, linked_id, role_id (0 but for people)."""
    def of(name: str) -> DataFrame:
        keys = CATALOG_TABLES[name][1]
        role = F.col("role_id") if "role_id" in keys else F.lit(0)
        return spark.read.parquet(f"{catalog_path}/{name}").select(
            F.lit(name).alias("table_name"), "movie_id", F.col(keys[1]).alias("linked_id"), role.cast("long").alias("role_id"))

    return union_all([of(name) for name in LINK_TABLES])
