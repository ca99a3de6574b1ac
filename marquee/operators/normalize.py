"""Landed JSON responses -> rows of the catalog tables.

Each function turns a whole table of landed responses into one catalog table,
instead of one HTTP call per id. The current state of a subject is its usable
response with the latest ``fetched_at`` (ties to the higher ``request_id``),
whether it landed on time or days late. Movie-scoped rows take ``movie_id``
from the request; people, companies and keywords take their id from the body.

Only the winning response of each subject is parsed with the full schema;
all other rows are parsed for their ``id`` alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.dates import strict_date
from marquee.operators.latest import latest_by_key
from marquee.sources.payloads import is_object, valid_responses


def _ids(entries: Column) -> Column:
    """Distinct non-null ``id`` values of an array of objects; empty when absent."""
    ids = F.filter(F.transform(entries, lambda e: e.getField("id")), lambda x: x.isNotNull())
    return F.coalesce(F.array_distinct(ids), F.array().cast(T.ArrayType(T.LongType())))


def current_responses(responses: DataFrame, key: str) -> DataFrame:
    """Latest usable response per key as (key, fetched_at, request_id, body)."""
    valid = valid_responses(responses)
    return latest_by_key(valid, [key], ["body"])


def parsed_bodies(rows: DataFrame, key: str, schema: T.StructType, name: str) -> DataFrame:
    """(key, name): each ``body`` parsed as a struct in which fields of the wrong JSON type are NULL.

    Text fields are read as variants first: read as text, a number or an object would become its JSON text.
    """
    text = [f.name for f in schema if f.dataType == T.StringType()]
    read_as = T.StructType([T.StructField(f.name, T.VariantType() if f.name in text else f.dataType) for f in schema])
    read = rows.select(key, F.from_json("body", read_as, {"allowNonNumericNumbers": "false"}).alias(name))
    fields = []
    for field in schema.names:
        value = F.col(name).getField(field)
        if field in text:
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        fields.append(value.alias(field))
    return read.select(key, F.struct(*fields).alias(name))


def current_movies(movie_responses: DataFrame) -> DataFrame:
    """Per requested movie id, its latest usable response parsed: (movie_id, m)."""
    return parsed_bodies(current_responses(movie_responses, "movie_id"), "movie_id", schemas.MOVIE_BODY, "m")


def details_from_current(cur: DataFrame, *more: str) -> DataFrame:
    """The typed ``movies`` columns of parsed current movie responses, then ``more`` columns of theirs."""
    m = F.col("m")
    return cur.select(
        "movie_id",
        *[m.getField(c).alias(c) for c in schemas.MOVIE_COLUMNS[1:-1]],
        strict_date(m.getField("release_date")).alias("release_date"),
        *more,
    )


def movie_details(movie_responses: DataFrame) -> DataFrame:
    """Current movie record per requested movie id, in the ``movies`` schema."""
    return details_from_current(current_movies(movie_responses))


def genres_from_current(cur: DataFrame) -> DataFrame:
    return cur.select("movie_id", F.explode(_ids(F.col("m.genres"))).alias("genre_id"))


def productions_from_current(cur: DataFrame) -> DataFrame:
    return cur.select("movie_id", F.explode(_ids(F.col("m.production_companies"))).alias("production_id"))


def movie_genres(movie_responses: DataFrame) -> DataFrame:
    """(movie_id, genre_id) for each genre listed in a movie's current response."""
    return genres_from_current(current_movies(movie_responses))


def movie_productions(movie_responses: DataFrame) -> DataFrame:
    """(movie_id, production_id) for each company listed in a movie's current response."""
    return productions_from_current(current_movies(movie_responses))


def movie_keywords(keyword_responses: DataFrame) -> DataFrame:
    """(movie_id, keyword_id) from each movie's current keyword response."""
    cur = current_responses(keyword_responses, "movie_id")
    body = F.from_json("body", schemas.KEYWORDS_BODY)
    return cur.select("movie_id", F.explode(_ids(body.getField("keywords"))).alias("keyword_id"))


def _top_billed(cast: Column) -> Column:
    """Cast entries with an id and a billing order below ten (missing order = 0)."""
    return F.filter(cast, lambda e: e.getField("id").isNotNull()
                    & (F.coalesce(e.getField("order"), F.lit(0.0)) < schemas.TOP_BILLED_ORDER))


def credit_links(credits: Column) -> Column:
    """array<struct<person_id, role_id>> of one parsed credits body, distinct.

    Top-billed cast -> role 1; crew whose job is exactly Director, Producer or
    Screenplay -> roles 2, 3, 4. Every other job is dropped.
    """
    link = T.ArrayType(T.StructType([T.StructField("person_id", T.LongType()),
                                     T.StructField("role_id", T.IntegerType())]))
    empty = F.array().cast(link)
    cast = F.transform(_top_billed(credits.getField("cast")),
                       lambda e: F.struct(e.getField("id").alias("person_id"), F.lit(1).alias("role_id")))
    roles = F.create_map(*[F.lit(x) for pair in schemas.CREW_JOB_ROLES.items() for x in pair])
    crew = F.transform(
        F.filter(credits.getField("crew"),
                 lambda e: e.getField("id").isNotNull() & roles[e.getField("job")].isNotNull()),
        lambda e: F.struct(e.getField("id").alias("person_id"),
                           roles[e.getField("job")].alias("role_id")))
    return F.array_distinct(F.concat(F.coalesce(cast.cast(link), empty), F.coalesce(crew.cast(link), empty)))


def people_links_of(credit_rows: DataFrame) -> DataFrame:
    """(movie_id, person_id, role_id) of credit rows holding a raw ``body``."""
    body = F.from_json("body", schemas.CREDIT_BODY)
    return (credit_rows.select("movie_id", F.explode(credit_links(body)).alias("l"))
            .select("movie_id", "l.person_id", "l.role_id"))


def movie_people(credit_responses: DataFrame) -> DataFrame:
    """Credit links with roles from each movie's current credits response."""
    return people_links_of(current_responses(credit_responses, "movie_id"))


def top_billed_cast(credit_responses: DataFrame) -> DataFrame:
    """(movie_id, actor_id) for top-billed cast of each movie's current credits."""
    cur = current_responses(credit_responses, "movie_id")
    cast = _top_billed(F.from_json("body", schemas.CREDIT_BODY).getField("cast"))
    return cur.select("movie_id", F.explode(_ids(cast)).alias("actor_id"))


def _current_by_body_id(responses: DataFrame, schema: T.StructType) -> DataFrame:
    valid = valid_responses(responses)
    return parsed_bodies(latest_by_key(valid, ["body_id"], ["body"]), "body_id", schema, "b")


def person_details(person_responses: DataFrame) -> DataFrame:
    """Current ``people`` row per person id found in the body."""
    cur = _current_by_body_id(person_responses, schemas.PERSON_BODY)
    return people_from_parsed(cur)


def people_from_parsed(cur: DataFrame) -> DataFrame:
    b = F.col("b")
    return cur.select(
        F.col("body_id").alias("person_id"), b.getField("gender").alias("gender"),
        b.getField("name").alias("person_name"), b.getField("popularity").alias("popularity"),
        strict_date(b.getField("birthday")).alias("birthday"),
        strict_date(b.getField("deathday")).alias("deathday"),
        b.getField("place_of_birth").alias("place_of_birth"))


def actor_details(person_responses: DataFrame) -> DataFrame:
    """Legacy actor rows (actor_id, gender, name, popularity) of current person responses."""
    cur = _current_by_body_id(person_responses, schemas.PERSON_BODY)
    b = F.col("b")
    return cur.select(F.col("body_id").alias("actor_id"), b.getField("gender").alias("gender"),
                      b.getField("name").alias("name"), b.getField("popularity").alias("popularity"))


def production_details(company_responses: DataFrame) -> DataFrame:
    """Current ``productions`` row per company id found in the body."""
    cur = _current_by_body_id(company_responses, schemas.COMPANY_BODY)
    return cur.select(F.col("body_id").alias("production_id"),
                      F.col("b.name").alias("production_name"),
                      F.col("b.origin_country").alias("origin_country"))


def keyword_details(keyword_detail_responses: DataFrame) -> DataFrame:
    """Current ``keywords`` row per keyword id found in the body."""
    cur = _current_by_body_id(keyword_detail_responses, schemas.KEYWORD_BODY)
    return cur.select(F.col("body_id").alias("keyword_id"), F.col("b.name").alias("keyword_name"))


def genre_list(genre_responses: DataFrame) -> DataFrame:
    """Genres of the latest usable genre-list response.

    The list is one small document, so the latest one is picked with a global
    aggregate; within it, the first entry of a repeated id wins.
    """
    parsed = genre_responses.select(
        "fetched_at", "request_id", is_object(F.col("body")).alias("usable"),
        F.from_json("body", schemas.GENRE_LIST_BODY).getField("genres").alias("genres"))
    latest = (parsed.where(F.col("genres").isNotNull() & F.col("usable"))
              .agg(F.max(F.struct("fetched_at", "request_id", "genres")).alias("w")))
    entries = (latest.select(F.posexplode("w.genres").alias("pos", "g"))
               .where(F.col("g.id").isNotNull()))
    first = entries.groupBy(F.col("g.id").alias("genre_id")).agg(F.min(F.struct("pos", F.col("g.name").alias("name"))).alias("f"))
    return first.select("genre_id", F.col("f.name").alias("genre_name"))
