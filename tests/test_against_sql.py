"""Each query equals its DuckDB statement at sf0.01 and on the odd tables."""

import pytest

from marquee import queries as Q
from marquee import queries_sql as R

from .oracle import assert_same

PAIRS = [
    ("movie_details", R.MOVIE_DETAILS_SQL),
    ("movie_count", R.MOVIE_COUNT_SQL),
    ("movie_genres", R.MOVIE_GENRES_SQL),
    ("movie_productions", R.MOVIE_PRODUCTIONS_SQL),
    ("movie_keywords", R.MOVIE_KEYWORDS_SQL),
    ("top_billed_cast", R.TOP_BILLED_CAST_SQL),
    ("movie_people", R.MOVIE_PEOPLE_SQL),
    ("person_details", R.PERSON_DETAILS_SQL),
    ("actor_details", R.ACTOR_DETAILS_SQL),
    ("production_details", R.PRODUCTION_DETAILS_SQL),
    ("keyword_details", R.KEYWORD_DETAILS_SQL),
    ("genre_list", R.GENRE_LIST_SQL),
    ("payload_scan", R.PAYLOAD_SCAN_SQL),
    ("payload_rejects", R.PAYLOAD_REJECTS_SQL),
    ("lenient_dates", R.LENIENT_DATES_SQL),
    ("budget_gate", R.BUDGET_GATE_SQL),
    ("training_cohort", R.TRAINING_COHORT_SQL),
    ("target_projection", R.TARGET_PROJECTION_SQL),
    ("top_in_production", R.TOP_IN_PRODUCTION_SQL),
    ("title_match", R.TITLE_MATCH_SQL),
    ("first_title_match", R.FIRST_TITLE_MATCH_SQL),
    ("title_search", R.TITLE_SEARCH_SQL),
    ("movie_id_arrays", R.MOVIE_ID_ARRAYS_SQL),
    ("calendar_features", R.CALENDAR_FEATURES_SQL),
    ("fixed_scaling", R.FIXED_SCALING_SQL),
    ("discover_ids", R.DISCOVER_IDS_SQL),
    ("discover_by_country", R.DISCOVER_BY_COUNTRY_SQL),
    ("union_discovered", R.UNION_DISCOVERED_SQL),
    ("stored_movies", R.BOOTSTRAP_LOAD_SQL),
    ("new_movie_ids", R.NEW_MOVIE_IDS_SQL),
    ("refresh_cohort", R.REFRESH_COHORT_SQL),
    ("backfill_cohort", R.BACKFILL_COHORT_SQL),
    ("people_to_refresh", R.PEOPLE_TO_REFRESH_SQL),
    ("key_exists", R.KEY_EXISTS_SQL),
    ("update_movies", R.UPDATE_MOVIES_SQL),
    ("update_people", R.UPDATE_PEOPLE_SQL),
    ("insert_entities", R.INSERT_ENTITIES_SQL),
    ("stored_people", R.STORED_PEOPLE_SQL),
    ("bootstrap_load", R.BOOTSTRAP_LOAD_SQL),
    ("backfill_revenue_status", R.BACKFILL_REVENUE_STATUS_SQL),
    ("movie_history", R.MOVIE_HISTORY_SQL),
    ("fetch_backlog", R.FETCH_BACKLOG_SQL),
    ("load_exports", R.LOAD_EXPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, folder), folder, sql)
