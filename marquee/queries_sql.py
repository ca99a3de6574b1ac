"""DuckDB SQL stating what the queries of
:mod:`marquee.queries` return, over the landed tables registered as views
under their own names.

They are an independent statement of the same rules, used by the tests to
check the Spark plans. Each constant is named for the query it states.
"""

from __future__ import annotations

_INT = "('UBIGINT', 'BIGINT')"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _valid(table: str, subject: str | None) -> str:
    """Usable, de-duplicated responses of a landed detail table."""
    subj = f", {subject}" if subject else ""
    return f"""
    SELECT DISTINCT request_id{subj}, fetched_at, landed_at, body,
           CAST(json_extract_string(body, '$.id') AS BIGINT) AS body_id
    FROM {table}
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN {_INT}"""


def _latest(valid: str, key: str) -> str:
    return f"""
    SELECT * FROM {valid}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, request_id DESC) = 1"""


def _str(field: str, src: str = "body") -> str:
    return f"CASE WHEN json_type({src}, '$.{field}') = 'VARCHAR' THEN json_extract_string({src}, '$.{field}') END"


def _dbl(field: str, src: str = "body") -> str:
    return f"CASE WHEN json_type({src}, '$.{field}') IN {_NUM} THEN CAST(json_extract_string({src}, '$.{field}') AS DOUBLE) END"


def _int(field: str, src: str = "body") -> str:
    return f"CASE WHEN json_type({src}, '$.{field}') IN {_INT} THEN TRY_CAST(json_extract_string({src}, '$.{field}') AS INTEGER) END"


def _date(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND strftime(TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE), '%Y-%m-%d') = {text} "
            f"THEN TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items()) + "\n"


_MOVIE_COLS = ", ".join([
    _str("title") + " AS title", _str("overview") + " AS overview",
    _str("original_language") + " AS original_language", _dbl("popularity") + " AS popularity",
    _dbl("budget") + " AS budget", _str("imdb_id") + " AS imdb_id", _dbl("revenue") + " AS revenue",
    _dbl("runtime") + " AS runtime", _str("status") + " AS status", _dbl("vote_average") + " AS vote_average",
    _int("vote_count") + " AS vote_count", _date(_str("release_date")) + " AS release_date"])

_MOVIES_CTES = dict(
    vm=_valid("movie_responses", "movie_id"),
    cm=_latest("vm", "movie_id"),
    md=f"SELECT movie_id, {_MOVIE_COLS} FROM cm",
)


def _entry_ids(cte: str, array: str, key: str = "movie_id") -> str:
    return f"""
    SELECT DISTINCT {key}, CAST(json_extract_string(e, '$.id') AS BIGINT) AS id
    FROM (SELECT {key}, unnest(json_extract(body, '$.{array}[*]')) AS e FROM {cte}
          WHERE json_type(body, '$.{array}') = 'ARRAY')
    WHERE json_type(e, '$.id') IN {_INT}"""


_LINK_CTES = dict(
    **_MOVIES_CTES,
    mg=_entry_ids("cm", "genres"),
    mp=_entry_ids("cm", "production_companies"),
    vk=_valid("keyword_responses", "movie_id"),
    ck=_latest("vk", "movie_id"),
    mk=_entry_ids("ck", "keywords"),
    vc=_valid("credit_responses", "movie_id"),
    cc=_latest("vc", "movie_id"),
    cast_e=f"""SELECT movie_id, unnest(json_extract(body, '$.cast[*]')) AS e FROM cc
               WHERE json_type(body, '$.cast') = 'ARRAY'""",
    crew_e=f"""SELECT movie_id, unnest(json_extract(body, '$.crew[*]')) AS e FROM cc
               WHERE json_type(body, '$.crew') = 'ARRAY'""",
    top_cast=f"""SELECT DISTINCT movie_id, CAST(json_extract_string(e, '$.id') AS BIGINT) AS actor_id FROM cast_e
                 WHERE json_type(e, '$.id') IN {_INT}
                   AND coalesce(CASE WHEN json_type(e, '$.order') IN {_NUM}
                                     THEN CAST(json_extract_string(e, '$.order') AS DOUBLE) END, 0) < 10""",
    mpe=f"""SELECT movie_id, actor_id AS person_id, 1 AS role_id FROM top_cast
            UNION
            SELECT movie_id, CAST(json_extract_string(e, '$.id') AS BIGINT),
                   CASE {_str('job', 'e')} WHEN 'Director' THEN 2 WHEN 'Producer' THEN 3 WHEN 'Screenplay' THEN 4 END
            FROM crew_e
            WHERE json_type(e, '$.id') IN {_INT} AND {_str('job', 'e')} IN ('Director', 'Producer', 'Screenplay')""",
)

MOVIE_DETAILS_SQL = _with(**_MOVIES_CTES) + "SELECT * FROM md"

MOVIE_COUNT_SQL = _with(**_MOVIES_CTES) + "SELECT count(DISTINCT movie_id) AS movie_count FROM md"

MOVIE_GENRES_SQL = _with(**_LINK_CTES) + "SELECT movie_id, id AS genre_id FROM mg"
MOVIE_PRODUCTIONS_SQL = _with(**_LINK_CTES) + "SELECT movie_id, id AS production_id FROM mp"
MOVIE_KEYWORDS_SQL = _with(**_LINK_CTES) + "SELECT movie_id, id AS keyword_id FROM mk"
TOP_BILLED_CAST_SQL = _with(**_LINK_CTES) + "SELECT movie_id, actor_id FROM top_cast"
MOVIE_PEOPLE_SQL = _with(**_LINK_CTES) + "SELECT movie_id, person_id, role_id FROM mpe"

_PERSON_CTES = dict(
    vpe=_valid("person_responses", "person_id"),
    cpe=_latest("vpe", "body_id"),
    pd=f"""SELECT body_id AS person_id, {_int('gender')} AS gender, {_str('name')} AS person_name,
                  {_dbl('popularity')} AS popularity, {_date(_str('birthday'))} AS birthday,
                  {_date(_str('deathday'))} AS deathday, {_str('place_of_birth')} AS place_of_birth FROM cpe""",
)

PERSON_DETAILS_SQL = _with(**_PERSON_CTES) + "SELECT * FROM pd"

ACTOR_DETAILS_SQL = _with(**_PERSON_CTES) + \
    "SELECT person_id AS actor_id, gender, person_name AS name, popularity FROM pd"

_DIM_CTES = dict(
    vco=_valid("company_responses", "company_id"),
    cco=_latest("vco", "body_id"),
    prd=f"""SELECT body_id AS production_id, {_str('name')} AS production_name,
                   {_str('origin_country')} AS origin_country FROM cco""",
    vkd=_valid("keyword_detail_responses", "keyword_id"),
    ckd=_latest("vkd", "body_id"),
    kwd=f"SELECT body_id AS keyword_id, {_str('name')} AS keyword_name FROM ckd",
    vg="""SELECT DISTINCT request_id, fetched_at, body FROM genre_responses
          WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.genres') = 'ARRAY'""",
    cg="SELECT * FROM vg ORDER BY fetched_at DESC, request_id DESC LIMIT 1",
    ge=f"""SELECT e, pos FROM (SELECT unnest(json_extract(body, '$.genres[*]')) AS e,
                                      unnest(range(CAST(json_array_length(body, '$.genres') AS BIGINT))) AS pos FROM cg)
           WHERE json_type(e, '$.id') IN {_INT}""",
    gl=f"""SELECT CAST(json_extract_string(e, '$.id') AS BIGINT) AS genre_id, {_str('name', 'e')} AS genre_name
           FROM ge QUALIFY row_number() OVER (PARTITION BY json_extract_string(e, '$.id') ORDER BY pos) = 1""",
)

PRODUCTION_DETAILS_SQL = _with(**_DIM_CTES) + "SELECT * FROM prd"
KEYWORD_DETAILS_SQL = _with(**_DIM_CTES) + "SELECT * FROM kwd"
GENRE_LIST_SQL = _with(**_DIM_CTES) + "SELECT * FROM gl"

_DETAIL_TABLES = [("movie", "movie_id"), ("credit", "movie_id"), ("keyword", "movie_id"),
                  ("person", "person_id"), ("company", "company_id"), ("keyword_detail", "keyword_id")]

_ALL_DETAIL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, request_id, {subject} AS subject_id, fetched_at, landed_at, body FROM {kind}_responses"
    for kind, subject in _DETAIL_TABLES)

PAYLOAD_SCAN_SQL = f"""
SELECT DISTINCT kind, request_id, subject_id, CAST(json_extract_string(body, '$.id') AS BIGINT) AS body_id,
       fetched_at, landed_at
FROM ({_ALL_DETAIL})
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN {_INT}"""

PAYLOAD_REJECTS_SQL = f"""
SELECT DISTINCT kind, request_id, subject_id,
       CASE WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'unparseable' ELSE 'no_id' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM ({_ALL_DETAIL}))
WHERE NOT coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.id') IN {_INT}, false)"""

LENIENT_DATES_SQL = f"""
SELECT line_no, {_date('birthday')} AS birthday, {_date('deathday')} AS deathday FROM people_snapshot"""

BUDGET_GATE_SQL = _with(**_MOVIES_CTES) + "SELECT movie_id, budget FROM md WHERE coalesce(budget, 0) > 50000"


def _cohort(target: str) -> str:
    return f"""SELECT *, CAST({target} AS DOUBLE) AS target FROM md
               WHERE budget > 50000 AND revenue > 50000 AND status = 'Released' AND vote_count > 100
                 AND release_date > DATE '2000-01-01' AND {target} IS NOT NULL"""


TRAINING_COHORT_SQL = _with(**_MOVIES_CTES, co=_cohort("revenue")) + "SELECT movie_id, target FROM co"

TARGET_PROJECTION_SQL = _with(**_MOVIES_CTES) + "SELECT movie_id, CAST(revenue AS DOUBLE) AS target FROM md"

TOP_IN_PRODUCTION_SQL = _with(**_MOVIES_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS FIRST, movie_id) AS INTEGER) AS rank,
       movie_id, title, popularity, budget, status, release_date
FROM md WHERE suffix(status, 'Production')
ORDER BY popularity DESC NULLS FIRST, movie_id LIMIT 10"""

_BLANK = r"regexp_full_match(movie_title, '\s*')"

TITLE_MATCH_SQL = _with(**_MOVIES_CTES) + f"""
SELECT r.request_id, m.movie_id
FROM predict_requests r JOIN md m
  ON m.title IS NOT NULL AND NOT {_BLANK} AND contains(lower(m.title), lower(r.movie_title))"""

FIRST_TITLE_MATCH_SQL = _with(**_MOVIES_CTES) + f"""
SELECT r.request_id, min(m.movie_id) AS movie_id, arg_min(m.title, m.movie_id) AS title
FROM predict_requests r JOIN md m
  ON m.title IS NOT NULL AND NOT {_BLANK} AND contains(lower(m.title), lower(r.movie_title))
GROUP BY r.request_id"""

TITLE_SEARCH_SQL = _with(**_MOVIES_CTES, w=r"""
    SELECT search_id, list_filter(regexp_split_to_array(lower(query), '\s+'), lambda x: x <> '') AS words
    FROM search_requests""") + """
SELECT w.search_id, m.movie_id, m.title
FROM w JOIN md m
  ON len(w.words) > 0 AND m.title IS NOT NULL
 AND len(list_filter(w.words, lambda x: NOT contains(lower(m.title), x))) = 0"""

MOVIE_ID_ARRAYS_SQL = _with(**_LINK_CTES) + """
SELECT md.movie_id,
       coalesce((SELECT list_sort(list(DISTINCT id)) FROM mg WHERE mg.movie_id = md.movie_id), []) AS genres,
       coalesce((SELECT list_sort(list(DISTINCT person_id)) FROM mpe WHERE mpe.movie_id = md.movie_id), []) AS actors,
       coalesce((SELECT list_sort(list(DISTINCT id)) FROM mk WHERE mk.movie_id = md.movie_id), []) AS keywords,
       coalesce((SELECT list_sort(list(DISTINCT id)) FROM mp WHERE mp.movie_id = md.movie_id), []) AS productions
FROM md"""

CALENDAR_FEATURES_SQL = _with(**_MOVIES_CTES) + """
SELECT movie_id, CAST(year(release_date) AS INTEGER) AS year,
       sin(2 * pi() * month(release_date) / 12) AS month_sin,
       cos(2 * pi() * month(release_date) / 12) AS month_cos FROM md"""

FIXED_SCALING_SQL = _with(**_MOVIES_CTES) + """
SELECT movie_id, coalesce((budget - 50000000) / 100000000, 0) AS budget_s,
       coalesce((runtime - 110) / 20, 0) AS runtime_s,
       coalesce((year(release_date) - 2010) / 10, 0) AS year_s FROM md"""

_DISCOVER_CTES = dict(
    pages_ok="""SELECT DISTINCT request_id, start_date, end_date, country, page, body FROM discover_pages
                WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'""",
    listed=f"""SELECT request_id, start_date, end_date, country, page,
                      CAST(json_extract_string(e, '$.id') AS BIGINT) AS movie_id
               FROM (SELECT *, unnest(json_extract(body, '$.results[*]')) AS e FROM pages_ok)
               WHERE json_type(e, '$.id') IN {_INT}""",
    di="""SELECT movie_id, request_id, start_date, end_date, page FROM listed
          WHERE country IS NULL AND start_date >= DATE '2026-01-01' AND end_date <= DATE '2036-12-31'""",
)

DISCOVER_IDS_SQL = _with(**_DISCOVER_CTES) + "SELECT * FROM di"

DISCOVER_BY_COUNTRY_SQL = _with(**_DISCOVER_CTES) + """
SELECT c.country, count(l.movie_id) AS listed, count(DISTINCT l.movie_id) AS distinct_ids
FROM (SELECT DISTINCT country FROM discover_pages
      WHERE country IS NOT NULL AND start_date >= DATE '2026-01-01' AND end_date <= DATE '2036-12-31') c
LEFT JOIN listed l ON l.country = c.country
     AND l.start_date >= DATE '2026-01-01' AND l.end_date <= DATE '2036-12-31'
GROUP BY c.country"""

UNION_DISCOVERED_SQL = _with(**_DISCOVER_CTES) + \
    "SELECT DISTINCT CAST(year(start_date) AS INTEGER) AS year, movie_id FROM di"

_ID_TEXT = r"regexp_full_match({c}, '[0-9]+(\.0)?')"


def _id(c: str) -> str:
    return f"CASE WHEN {_ID_TEXT.format(c=c)} THEN TRY_CAST(regexp_replace({c}, '\\.0$', '') AS BIGINT) END"


_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST({c} AS DOUBLE) END"


def _whole(c: str) -> str:
    return f"CASE WHEN {_num(c)} = floor({_num(c)}) THEN TRY_CAST({_num(c)} AS INTEGER) END"


def _nz(c: str) -> str:
    return f"nullif({c}, '')"


_STORED_CTES = dict(
    sm_lines=f"""SELECT line_no, {_id(_nz('movie_id'))} AS movie_id, {_nz('title')} AS title,
                        {_nz('overview')} AS overview, {_nz('original_language')} AS original_language,
                        {_num(_nz('popularity'))} AS popularity, {_num(_nz('budget'))} AS budget,
                        {_nz('imdb_id')} AS imdb_id, {_num(_nz('revenue'))} AS revenue,
                        {_num(_nz('runtime'))} AS runtime, {_nz('status')} AS status,
                        {_num(_nz('vote_average'))} AS vote_average, {_whole(_nz('vote_count'))} AS vote_count,
                        {_date(_nz('release_date'))} AS release_date FROM movie_snapshot""",
    sm="""SELECT * EXCLUDE (line_no) FROM sm_lines WHERE movie_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1""",
    sp_lines=f"""SELECT line_no, {_id(_nz('person_id'))} AS person_id, {_whole(_nz('gender'))} AS gender,
                        {_nz('person_name')} AS person_name, {_num(_nz('popularity'))} AS popularity,
                        {_date(_nz('birthday'))} AS birthday, {_date(_nz('deathday'))} AS deathday,
                        {_nz('place_of_birth')} AS place_of_birth FROM people_snapshot""",
    sp="""SELECT * EXCLUDE (line_no) FROM sp_lines WHERE person_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY line_no) = 1""",
)

BOOTSTRAP_LOAD_SQL = _with(**_STORED_CTES) + "SELECT * FROM sm"

NEW_MOVIE_IDS_SQL = _with(**_DISCOVER_CTES, **_STORED_CTES) + \
    "SELECT DISTINCT movie_id FROM di WHERE movie_id NOT IN (SELECT movie_id FROM sm)"

REFRESH_COHORT_SQL = _with(**_STORED_CTES) + """
SELECT movie_id FROM sm WHERE budget > 50000 AND revenue > 50000 AND vote_count > 100
  AND release_date > DATE '2000-01-01'"""

BACKFILL_COHORT_SQL = _with(**_STORED_CTES) + "SELECT movie_id, budget FROM sm WHERE budget > 50000"

PEOPLE_TO_REFRESH_SQL = _with(**_LINK_CTES, **_STORED_CTES) + """
SELECT DISTINCT person_id FROM mpe WHERE movie_id IN (
  SELECT movie_id FROM sm WHERE budget > 50000 AND revenue > 50000 AND vote_count > 100
    AND release_date > DATE '2000-01-01')"""

KEY_EXISTS_SQL = _with(**_LINK_CTES, **_STORED_CTES) + """
SELECT DISTINCT person_id, person_id IN (SELECT person_id FROM sp) AS stored FROM mpe"""

UPDATE_MOVIES_SQL = _with(**_MOVIES_CTES, **_STORED_CTES) + """
SELECT s.movie_id, s.title, s.overview, s.original_language,
       CASE WHEN u.movie_id IS NULL THEN s.popularity ELSE u.popularity END AS popularity,
       s.budget, s.imdb_id,
       CASE WHEN u.movie_id IS NULL THEN s.revenue ELSE u.revenue END AS revenue,
       s.runtime,
       CASE WHEN u.movie_id IS NULL THEN s.status ELSE u.status END AS status,
       CASE WHEN u.movie_id IS NULL THEN s.vote_average ELSE u.vote_average END AS vote_average,
       CASE WHEN u.movie_id IS NULL THEN s.vote_count ELSE u.vote_count END AS vote_count,
       CASE WHEN u.movie_id IS NULL THEN s.release_date ELSE u.release_date END AS release_date
FROM sm s LEFT JOIN md u ON u.movie_id = s.movie_id"""

UPDATE_PEOPLE_SQL = _with(**_PERSON_CTES, **_STORED_CTES) + """
SELECT s.person_id, s.gender, s.person_name,
       CASE WHEN u.person_id IS NULL THEN s.popularity
            WHEN isnan(u.popularity) THEN NULL ELSE u.popularity END AS popularity,
       s.birthday, s.deathday, s.place_of_birth
FROM sp s LEFT JOIN pd u ON u.person_id = s.person_id"""

INSERT_ENTITIES_SQL = _with(**_STORED_CTES, vpe=_valid("person_responses", "person_id"), fpe="""
    SELECT * FROM vpe QUALIFY row_number() OVER (PARTITION BY body_id ORDER BY fetched_at, request_id) = 1""") + f"""
SELECT body_id AS person_id, {_int('gender')} AS gender, {_str('name')} AS person_name,
       {_dbl('popularity')} AS popularity, {_date(_str('birthday'))} AS birthday,
       {_date(_str('deathday'))} AS deathday, {_str('place_of_birth')} AS place_of_birth
FROM fpe WHERE body_id NOT IN (SELECT person_id FROM sp)"""

BACKFILL_REVENUE_STATUS_SQL = _with(**_MOVIES_CTES, **_STORED_CTES) + """
SELECT s.movie_id,
       CASE WHEN s.budget > 50000 AND u.movie_id IS NOT NULL THEN u.revenue ELSE s.revenue END AS revenue,
       CASE WHEN s.budget > 50000 AND u.movie_id IS NOT NULL THEN u.status ELSE s.status END AS status
FROM sm s LEFT JOIN md u ON u.movie_id = s.movie_id"""

STORED_PEOPLE_SQL = _with(**_STORED_CTES) + "SELECT * FROM sp"

_STATE = "popularity, revenue, status, vote_average, vote_count, release_date"

MOVIE_HISTORY_SQL = _with(
    vm=_valid("movie_responses", "movie_id"),
    states=f"""SELECT movie_id, fetched_at, {_MOVIE_COLS} FROM vm
               QUALIFY row_number() OVER (PARTITION BY movie_id, fetched_at ORDER BY request_id DESC) = 1""",
    texts=f"""SELECT movie_id, fetched_at, {_STATE}, CAST([{", ".join(
        f"CAST({c} AS VARCHAR)" for c in _STATE.split(", "))}] AS VARCHAR) AS held FROM states""",
    starts="""SELECT * FROM texts QUALIFY held IS DISTINCT FROM
              lag(held) OVER (PARTITION BY movie_id ORDER BY fetched_at)""",
) + f"""SELECT movie_id, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY movie_id ORDER BY fetched_at) AS valid_to, {_STATE} FROM starts"""


def _attempts(kind: str, subject: str) -> str:
    return f"""SELECT '{kind}' AS kind, {subject} AS id, count(DISTINCT request_id) AS attempts,
                      max(fetched_at) AS last_attempt FROM {kind}_responses GROUP BY {subject}"""


FETCH_BACKLOG_SQL = _with(
    **_DISCOVER_CTES, **_STORED_CTES, **_LINK_CTES,
    vpe=_valid("person_responses", None), vco=_valid("company_responses", None),
    vkd=_valid("keyword_detail_responses", None),
    found="SELECT DISTINCT movie_id FROM di WHERE movie_id NOT IN (SELECT movie_id FROM sm)",
    admitted="SELECT movie_id FROM md WHERE budget > 50000 AND movie_id IN (SELECT movie_id FROM found)",
    wanted="""SELECT 'movie' AS kind, movie_id AS id FROM found WHERE movie_id NOT IN (SELECT movie_id FROM md)
    UNION SELECT 'credit', movie_id FROM admitted WHERE movie_id NOT IN (SELECT movie_id FROM vc)
    UNION SELECT 'keyword', movie_id FROM admitted WHERE movie_id NOT IN (SELECT movie_id FROM vk)
    UNION SELECT 'person', person_id FROM mpe WHERE movie_id IN (SELECT movie_id FROM admitted)
      AND person_id NOT IN (SELECT person_id FROM sp) AND person_id NOT IN (SELECT body_id FROM vpe)
    UNION SELECT 'company', id FROM mp WHERE movie_id IN (SELECT movie_id FROM admitted)
      AND id NOT IN (SELECT body_id FROM vco)
    UNION SELECT 'keyword_detail', id FROM mk WHERE movie_id IN (SELECT movie_id FROM admitted)
      AND id NOT IN (SELECT body_id FROM vkd)""",
    attempts=" UNION ALL ".join(_attempts(kind, subject) for kind, subject in [
        ("movie", "movie_id"), ("credit", "movie_id"), ("keyword", "movie_id"), ("person", "person_id"),
        ("company", "company_id"), ("keyword_detail", "keyword_id")]),
) + """SELECT kind, id, coalesce(attempts, 0) AS attempts, last_attempt
FROM wanted LEFT JOIN attempts USING (kind, id)"""

LOAD_EXPORTS_SQL = _with(
    **_STORED_CTES,
    lines=f"""SELECT table_name AS t, {_id("nullif(fields[1], '')")} AS a, {_id("nullif(fields[2], '')")} AS b,
                     {_id("nullif(fields[3], '')")} AS c FROM export_records""",
    keys="""SELECT t, a FROM lines WHERE a IS NOT NULL UNION SELECT 'movies', movie_id FROM sm
            UNION SELECT 'people', person_id FROM sp UNION SELECT 'roles', unnest([1, 2, 3, 4])""",
    parents="""SELECT * FROM (VALUES ('movie_genres', 'genres'), ('movie_productions', 'productions'),
               ('movie_keywords', 'keywords'), ('movie_people', 'people')) AS v(t, parent)""",
) + """SELECT DISTINCT l.t AS table_name, l.a AS movie_id, l.b AS linked_id,
  CASE WHEN l.t = 'movie_people' THEN l.c ELSE 0 END AS role_id
FROM lines l JOIN parents p ON l.t = p.t
JOIN keys m ON m.t = 'movies' AND m.a = l.a JOIN keys k ON k.t = p.parent AND k.a = l.b
WHERE l.t <> 'movie_people' OR l.c IN (SELECT a FROM keys WHERE t = 'roles')"""
