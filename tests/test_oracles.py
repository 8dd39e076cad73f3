"""Each deterministic job equals a DuckDB query over the same tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import compare, duck
from turnout.plans import browse, dashboard, models, stores

CASES = [
    (dashboard.country_counters, dashboard.COUNTRY_COUNTERS_SQL),
    (dashboard.city_counters, dashboard.CITY_COUNTERS_SQL),
    (dashboard.feed_overview, dashboard.FEED_OVERVIEW_SQL),
    (dashboard.response_histogram, dashboard.RESPONSE_HISTOGRAM_SQL),
    (dashboard.top_places, dashboard.TOP_PLACES_SQL),
    (dashboard.top_countries_named, dashboard.TOP_COUNTRIES_NAMED_SQL),
    (dashboard.with_country_name, dashboard.WITH_COUNTRY_NAME_SQL),
    (dashboard.responses_by_event, dashboard.RESPONSES_BY_EVENT_SQL),
    (dashboard.top_events_by_country, dashboard.TOP_EVENTS_BY_COUNTRY_SQL),
    (dashboard.burst_alerts, dashboard.BURST_ALERTS_SQL),
    (dashboard.alert_history, dashboard.ALERT_HISTORY_SQL),
    (dashboard.window_leaderboard, dashboard.WINDOW_LEADERBOARD_SQL),
    (dashboard.trending_board, dashboard.TRENDING_BOARD_SQL),
    (dashboard.latest_trending, dashboard.LATEST_TRENDING_SQL),
    (dashboard.search_trending, dashboard.SEARCH_TRENDING_SQL),
    (dashboard.response_rate, dashboard.RESPONSE_RATE_SQL),
    (dashboard.member_activity, dashboard.MEMBER_ACTIVITY_SQL),
    (dashboard.event_response_timeline, dashboard.EVENT_RESPONSE_TIMELINE_SQL),
    (dashboard.weekly_response_profile, dashboard.WEEKLY_RESPONSE_PROFILE_SQL),
    (stores.rsvp_store_compaction, stores.RSVP_STORE_COMPACTION_SQL),
    (models.prediction_accuracy, models.PREDICTION_ACCURACY_SQL),
    (browse.browse_groups, browse.BROWSE_GROUPS_SQL),
    (browse.browse_events, browse.BROWSE_EVENTS_SQL),
    (browse.browse_total_hits, browse.BROWSE_TOTAL_HITS_SQL),
    (browse.group_country_facet, browse.GROUP_COUNTRY_FACET_SQL),
    (browse.event_country_facet, browse.EVENT_COUNTRY_FACET_SQL),
    (stores.pending_rsvps, stores.PENDING_RSVPS_SQL),
    (stores.stale_groups, stores.STALE_GROUPS_SQL),
    (stores.lookup_events, stores.LOOKUP_EVENTS_SQL),
    (stores.referenced_events, stores.REFERENCED_EVENTS_SQL),
    (stores.geo_cardinality, stores.GEO_CARDINALITY_SQL),
    (stores.event_local_time, stores.EVENT_LOCAL_TIME_SQL),
    (stores.store_feed_messages, stores.STORE_FEED_MESSAGES_SQL),
    (stores.purge_orphan_rsvps, stores.PURGE_ORPHAN_RSVPS_SQL),
    (models.training_rows, models.TRAINING_ROWS_SQL),
    (models.export_training_csv, models.EXPORT_TRAINING_CSV_SQL),
    (models.load_training_csv, models.LOAD_TRAINING_CSV_SQL),
    (models.browse_predictions, models.BROWSE_PREDICTIONS_SQL),
    (models.group_topics, models.GROUP_TOPICS_SQL),
    (models.topic_vocabulary, models.TOPIC_VOCABULARY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, sf):
    base = data_dir(sf)
    compare(job(spark, base), duck(base), sql)
