"""The DuckDB statements of the jobs that have one, by job name."""

from catalog_etl.plans import catalogue, exports, harvest, latency, load, search

ORACLE_SQL = {
    "games_per_release_year": catalogue.GAMES_PER_RELEASE_YEAR_SQL,
    "games_per_platform": catalogue.GAMES_PER_PLATFORM_SQL,
    "games_per_genre": catalogue.GAMES_PER_GENRE_SQL,
    "genre_platform_counts": catalogue.GENRE_PLATFORM_COUNTS_SQL,
    "rating_by_genre": catalogue.RATING_BY_GENRE_SQL,
    "top_metacritic_per_year": catalogue.TOP_METACRITIC_PER_YEAR_SQL,
    "top_metacritic_per_genre": catalogue.TOP_METACRITIC_PER_GENRE_SQL,
    "stored_games_anomalies": catalogue.STORED_GAMES_ANOMALIES_SQL,
    "export_catalogue": exports.EXPORT_CATALOGUE_SQL,
    "export_playstation_games": exports.EXPORT_PLAYSTATION_GAMES_SQL,
    "harvest_durations": harvest.HARVEST_DURATIONS_SQL,
    "harvest_page_latency": latency.HARVEST_PAGE_LATENCY_SQL,
    "game_search_index": search.GAME_SEARCH_INDEX_SQL,
    "new_stored_rows": load.NEW_STORED_ROWS_SQL,
    "staged_row_outcomes": load.STAGED_ROW_OUTCOMES_SQL,
    "load_summary_per_batch": load.LOAD_SUMMARY_PER_BATCH_SQL,
    "ignored_updates": load.IGNORED_UPDATES_SQL,
}
