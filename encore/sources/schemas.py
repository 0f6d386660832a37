"""Wire layouts of the raw inputs: field names in file order with their JSON kinds.

The kinds say what a JSON value must be to load: ``string`` a JSON string, ``int`` and
``bigint`` a JSON integer in range, ``double`` any JSON number.
"""

from __future__ import annotations

# Keys of one activity-log record, in the order the staging table lists them.
LOG_FIELDS: list[tuple[str, str]] = [
    ("artist", "string"),
    ("auth", "string"),
    ("firstName", "string"),
    ("gender", "string"),
    ("itemInSession", "int"),
    ("lastName", "string"),
    ("length", "double"),
    ("level", "string"),
    ("location", "string"),
    ("method", "string"),
    ("page", "string"),
    ("registration", "double"),
    ("sessionId", "int"),
    ("song", "string"),
    ("status", "int"),
    ("ts", "bigint"),
    ("userAgent", "string"),
    ("userId", "string"),
]

# Keys of one song-catalog record.
CATALOG_FIELDS: list[tuple[str, str]] = [
    ("num_songs", "int"),
    ("artist_id", "string"),
    ("artist_latitude", "double"),
    ("artist_longitude", "double"),
    ("artist_location", "string"),
    ("artist_name", "string"),
    ("song_id", "string"),
    ("title", "string"),
    ("duration", "double"),
    ("year", "int"),
]

# Header of the CSV activity log: the JSON keys without userAgent, in file order.
CSV_LOG_COLUMNS: list[str] = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]

# The eleven columns of the event extract cut from the CSV log.
EXTRACT_COLUMNS: list[str] = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

# Columns of the typed activity log, in table order.
PLAY_LOG_COLUMNS: list[str] = ["file_path"] + [name for name, _ in LOG_FIELDS]

# Columns of the typed song catalog, in table order.
SONG_CATALOG_COLUMNS: list[str] = ["file_path"] + [name for name, _ in CATALOG_FIELDS]
