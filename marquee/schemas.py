"""Declared schemas: JSON bodies of the film-database API and the catalog tables.

Bodies are parsed with these schemas only (never inferred): a field that is
absent, JSON null or of the wrong JSON type becomes NULL, and fields nobody
reads are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


ID_ONLY = struct_of(("id", L))

ID_ENTRY = struct_of(("id", L))
GENRE_ENTRY = struct_of(("id", L), ("name", S))

MOVIE_BODY = struct_of(
    ("id", L), ("title", S), ("overview", S), ("original_language", S),
    ("popularity", D), ("budget", D), ("imdb_id", S), ("revenue", D),
    ("runtime", D), ("status", S), ("vote_average", D), ("vote_count", I),
    ("release_date", S),
    ("genres", T.ArrayType(GENRE_ENTRY)),
    ("production_companies", T.ArrayType(ID_ENTRY)),
)

CREDIT_BODY = struct_of(
    ("id", L),
    ("cast", T.ArrayType(struct_of(("id", L), ("order", D)))),
    ("crew", T.ArrayType(struct_of(("id", L), ("job", S)))),
)

KEYWORDS_BODY = struct_of(("id", L), ("keywords", T.ArrayType(ID_ENTRY)))

PERSON_BODY = struct_of(
    ("id", L), ("name", S), ("gender", I), ("popularity", D),
    ("birthday", S), ("deathday", S), ("place_of_birth", S),
)

COMPANY_BODY = struct_of(("id", L), ("name", S), ("origin_country", S))

KEYWORD_BODY = struct_of(("id", L), ("name", S))

GENRE_LIST_BODY = struct_of(("genres", T.ArrayType(GENRE_ENTRY)))

DISCOVER_BODY = struct_of(("page", I), ("total_pages", I), ("results", T.ArrayType(ID_ENTRY)))

# Catalog tables.
MOVIES = struct_of(
    ("movie_id", L), ("title", S), ("overview", S), ("original_language", S),
    ("popularity", D), ("budget", D), ("imdb_id", S), ("revenue", D),
    ("runtime", D), ("status", S), ("vote_average", D), ("vote_count", I),
    ("release_date", T.DateType()),
)
MOVIE_COLUMNS = [f.name for f in MOVIES.fields]

# The six movie columns that change over time and get refreshed.
CHANGING_MOVIE_COLUMNS = ["release_date", "vote_average", "vote_count", "popularity", "revenue", "status"]

PEOPLE = struct_of(
    ("person_id", L), ("gender", I), ("person_name", S), ("popularity", D),
    ("birthday", T.DateType()), ("deathday", T.DateType()), ("place_of_birth", S),
)
PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]

GENRES = struct_of(("genre_id", L), ("genre_name", S))
PRODUCTIONS = struct_of(("production_id", L), ("production_name", S), ("origin_country", S))
KEYWORDS = struct_of(("keyword_id", L), ("keyword_name", S))
ROLES = struct_of(("role_id", I), ("role_name", S))
MOVIE_GENRES = struct_of(("movie_id", L), ("genre_id", L))
MOVIE_PRODUCTIONS = struct_of(("movie_id", L), ("production_id", L))
MOVIE_KEYWORDS = struct_of(("movie_id", L), ("keyword_id", L))
MOVIE_PEOPLE = struct_of(("movie_id", L), ("person_id", L), ("role_id", I))

# Name -> (schema, key columns) of the ten catalog tables.
CATALOG_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "movies": (MOVIES, ["movie_id"]),
    "genres": (GENRES, ["genre_id"]),
    "productions": (PRODUCTIONS, ["production_id"]),
    "people": (PEOPLE, ["person_id"]),
    "keywords": (KEYWORDS, ["keyword_id"]),
    "roles": (ROLES, ["role_id"]),
    "movie_genres": (MOVIE_GENRES, ["movie_id", "genre_id"]),
    "movie_productions": (MOVIE_PRODUCTIONS, ["movie_id", "production_id"]),
    "movie_people": (MOVIE_PEOPLE, ["movie_id", "person_id", "role_id"]),
    "movie_keywords": (MOVIE_KEYWORDS, ["movie_id", "keyword_id"]),
}

# Seeded role rows: role id and name.
ROLE_SEED = [(1, "Actor"), (2, "Director"), (3, "Producer"), (4, "Writer")]

# Crew jobs that become credit links, with their role ids (cast members are role 1).
CREW_JOB_ROLES = {"Director": 2, "Producer": 3, "Screenplay": 4}

# Billing order below which a cast member counts as top-billed.
TOP_BILLED_ORDER = 10
