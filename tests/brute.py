"""Plain-Python versions of jobs, computed from the Parquet rows, for comparison."""

from __future__ import annotations

import datetime as dt
import json
import zoneinfo

import pyarrow.parquet as pq

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def zone_of(name):
    if not name:
        return None
    if name not in zoneinfo.available_timezones():
        return None
    return zoneinfo.ZoneInfo(name)


def local_fields(mtime, zone_name):
    zone = zone_of(zone_name)
    if zone is None or mtime is None:
        return None, None, None
    utc = dt.datetime.fromtimestamp(mtime / 1000, dt.timezone.utc)
    local = utc.astimezone(zone)
    wall = local.replace(tzinfo=dt.timezone.utc)
    return int(round(wall.timestamp() * 1000)), local.hour, WEEKDAYS[local.weekday()]


def decode_object(text):
    """The document when ``text`` is one JSON object, else None."""
    s = text.strip(" \t\r\n")
    if not s:
        return None
    try:
        doc = json.loads(s)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def rsvp_status(text):
    s = text.strip(" \t\r\n")
    if not s:
        return "blank", None
    doc = decode_object(text)
    if doc is None:
        return "malformed", None
    for key in ("rsvp_id", "guests", "mtime"):
        v = doc.get(key)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            return "malformed", None
    if doc.get("rsvp_id") is None:
        return "no_key", None
    if not isinstance(doc.get("event"), dict) or doc["event"].get("event_id") is None:
        return "no_event", None
    if doc.get("group") is None:
        return "no_group", None
    return "ok", doc


def good_group(payload):
    doc = decode_object(payload)
    if doc is None or doc.get("id") is None or not isinstance(doc.get("id"), int):
        return None
    return doc
