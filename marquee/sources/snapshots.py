"""CSV exports of the stored catalog, every value kept as text, made typed.

Exports were written by a dataframe library: integers may read ``12.0``,
numbers may be in exponent form, and empty text stands for NULL. Parsing is
lenient and never fails: an id that is not digits (optionally ``.0``)
rejects its line, other bad values become NULL. A key written on several
lines keeps its first line (lowest ``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.functions.numbers import decimal_text, id_text, whole_number_text
from marquee.operators.latest import first_by_key
from marquee.schemas import CATALOG_TABLES, MOVIE_COLUMNS, PEOPLE_COLUMNS

_MOVIE_TYPES = {
    "popularity": "number", "budget": "number", "revenue": "number", "runtime": "number",
    "vote_average": "number", "vote_count": "whole", "release_date": "date",
}
_PEOPLE_TYPES = {"gender": "whole", "popularity": "number", "birthday": "date", "deathday": "date"}


def _typed(column: str, kind: str | None):
    text = F.nullif(F.col(column), F.lit(""))
    if kind == "number":
        return decimal_text(text).alias(column)
    if kind == "whole":
        return whole_number_text(text).alias(column)
    if kind == "date":
        return strict_date(text).alias(column)
    return text.alias(column)


def typed_lines(snapshot: DataFrame, key: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Every export line typed: (line_no, key or NULL when rejected, columns...)."""
    return snapshot.select(
        "line_no",
        id_text(F.nullif(F.col(key), F.lit(""))).alias(key),
        *[_typed(c, types.get(c)) for c in columns if c != key])


def exported_lines(export_records: DataFrame, table: str) -> DataFrame:
    """Typed lines of one catalog table: (line_no, columns...), broken keys and fields missing at the end as NULL."""
    schema, keys = CATALOG_TABLES[table]
    types = _MOVIE_TYPES if table == "movies" else _PEOPLE_TYPES if table == "people" else {}
    lines = export_records.where(F.col("table_name") == table).select(
        "line_no", *[F.get("fields", F.lit(k)).alias(name) for k, name in enumerate(schema.names)])
    return lines.select("line_no", *[
        id_text(F.nullif(F.col(f.name), F.lit(""))).try_cast(f.dataType).alias(f.name) if f.name in keys
        else _typed(f.name, types.get(f.name)) for f in schema])


def _load(snapshot: DataFrame, key: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    lines = typed_lines(snapshot, key, columns, types).where(F.col(key).isNotNull())
    first = first_by_key(lines, [key], [c for c in columns if c != key], order=("line_no",))
    return first.select(*columns)


def load_movies(movie_snapshot: DataFrame) -> DataFrame:
    """The ``movies`` table of a movie export: one row per accepted id."""
    return _load(movie_snapshot, "movie_id", MOVIE_COLUMNS, _MOVIE_TYPES)


def load_people(people_snapshot: DataFrame) -> DataFrame:
    """The ``people`` table of a people export: one row per accepted id."""
    return _load(people_snapshot, "person_id", PEOPLE_COLUMNS, _PEOPLE_TYPES)


def stored_ids(snapshot: DataFrame, key: str) -> DataFrame:
    """Distinct accepted ids of an export, without typing the other columns."""
    return (snapshot.select(id_text(F.nullif(F.col(key), F.lit(""))).alias(key))
            .where(F.col(key).isNotNull()).distinct())


def rejected_lines(snapshot: DataFrame, key: str) -> DataFrame:
    """Lines whose id is not an integer: (line_no, raw id text)."""
    return (snapshot.where(id_text(F.nullif(F.col(key), F.lit(""))).isNull())
            .select("line_no", F.col(key).alias("raw_id")))


def rejected_keys(movie_snapshot: DataFrame, people_snapshot: DataFrame, export_records: DataFrame) -> DataFrame:
    """Every key field of the exports that is not an integer, with its text as given.

    Link lines may have several. ``export_records`` holds the lines of all ten tables with their
    values in column order; a value missing at the end of a line is a null key.
    """
    def of(lines: DataFrame, source: str, table: str, column: str, text) -> DataFrame:
        rejected = id_text(F.nullif(text, F.lit(""))).isNull()
        return lines.where(rejected).select(
            F.lit(source).alias("source"), F.lit(table).alias("table_name"), F.col("line_no"),
            F.lit(column).alias("key_column"), text.alias("raw_id"))

    fields = export_records.select("table_name", "line_no", "fields", F.posexplode(F.create_map(*[
        x for table, (_, names) in CATALOG_TABLES.items() for x in (F.lit(table), F.array(*[F.lit(n) for n in names]))
    ])[F.col("table_name")]).alias("place", "key_column")).withColumn("raw_id", F.get("fields", F.col("place")))
    exported = fields.where(id_text(F.nullif(F.col("raw_id"), F.lit(""))).isNull()).select(
        F.lit("export_records").alias("source"), "table_name", "line_no", "key_column", "raw_id")
    return (of(movie_snapshot, "movie_snapshot", "movies", "movie_id", F.col("movie_id"))
            .unionByName(of(people_snapshot, "people_snapshot", "people", "person_id", F.col("person_id")))
            .unionByName(exported))


def repeated_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """Accepted ids written on more than one line: (id, lines)."""
    ids = snapshot.select(id_text(F.nullif(F.col(key), F.lit(""))).alias(key)).where(F.col(key).isNotNull())
    return ids.groupBy(key).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)


def lenient_dates(people_snapshot: DataFrame) -> DataFrame:
    """Birth and death dates of each export line; bad text becomes NULL."""
    return people_snapshot.select("line_no", strict_date(F.col("birthday")).alias("birthday"),
                                  strict_date(F.col("deathday")).alias("deathday"))
