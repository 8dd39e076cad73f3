"""Declared schemas of the documents the service reads and stores.

Upstream documents are decoded against these with unknown fields ignored;
missing fields decode as null.
"""

RSVP_EVENT = "STRUCT<event_id: STRING, event_name: STRING, event_url: STRING, time: BIGINT>"
RSVP_MEMBER = (
    "STRUCT<member_id: BIGINT, member_name: STRING, photo: STRING, "
    "other_services: MAP<STRING, STRUCT<identifier: STRING>>>"
)
RSVP_GROUP = (
    "STRUCT<group_city: STRING, group_country: STRING, group_id: BIGINT, group_lat: DOUBLE, "
    "group_lon: DOUBLE, group_name: STRING, group_state: STRING, group_urlname: STRING, "
    "group_topics: ARRAY<STRUCT<topic_name: STRING, urlkey: STRING>>>"
)
RSVP_VENUE = "STRUCT<venue_id: BIGINT, venue_name: STRING, lat: DOUBLE, lon: DOUBLE>"

# An RSVP message as the live feed sends it.
RSVP_DOC = (
    f"rsvp_id BIGINT, guests INT, mtime BIGINT, response STRING, visibility STRING, "
    f"event {RSVP_EVENT}, member {RSVP_MEMBER}, `group` {RSVP_GROUP}, venue {RSVP_VENUE}"
)

# Fields the enrichment step adds to a stored RSVP.
ENRICHMENT_FIELDS = ["group_members", "localized_country_name", "local_date", "local_hour", "week_day"]

PHOTO = "STRUCT<id: STRING, name: STRING, highres_link: STRING, photo_link: STRING, thumb_link: STRING>"

# A group document (stored and upstream share this shape).
GROUP_DOC = (
    "id BIGINT, name STRING, link STRING, urlname STRING, description STRING, created BIGINT, "
    "city STRING, country STRING, localized_country_name STRING, state STRING, join_mode STRING, "
    "visibility STRING, lat DOUBLE, lon DOUBLE, members INT, "
    f"organizer STRUCT<id: BIGINT, name: STRING, bio: STRING, photo: {PHOTO}>, "
    "who STRING, timezone STRING, "
    "category STRUCT<id: INT, name: STRING, shortname: STRING, sort_name: STRING>, "
    f"group_photo {PHOTO}"
)

# Top-level fields of a group document, in order.
GROUP_COLUMNS = [
    "id", "name", "link", "urlname", "description", "created", "city", "country",
    "localized_country_name", "state", "join_mode", "visibility", "lat", "lon", "members",
    "organizer", "who", "timezone", "category", "group_photo",
]

EVENT_VENUE = (
    "STRUCT<id: BIGINT, name: STRING, city: STRING, country: STRING, localized_country_name: STRING, "
    "state: STRING, address_1: STRING, lat: DOUBLE, lon: DOUBLE>"
)

# The small copy of its group an upstream event carries.
STUB_GROUP = (
    "STRUCT<id: BIGINT, urlname: STRING, name: STRING, join_mode: STRING, created: BIGINT, "
    "group_lat: DOUBLE, group_lon: DOUBLE, who: STRING>"
)

# An event document as upstream sends it.
EVENT_DOC = (
    "id STRING, name STRING, utc_offset INT, time BIGINT, waitlist_count INT, yes_rsvp_count INT, "
    "link STRING, event_url STRING, description STRING, visibility STRING, "
    f"venue {EVENT_VENUE}, `group` {STUB_GROUP}"
)

# Columns of a stored event, in order; ``group`` holds a full group document.
EVENT_STORE_COLUMNS = [
    "id", "name", "utc_offset", "time", "waitlist_count", "yes_rsvp_count", "link",
    "description", "visibility", "venue", "group", "prediction_yes",
]

# Eight columns of an attendance training row, in file order.
TRAINING_ROW = (
    "yes_rsvp_count INT, month INT, week_day STRING, hour INT, city STRING, country STRING, "
    "members INT, category_id INT"
)
