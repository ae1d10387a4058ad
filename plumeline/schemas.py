"""Explicit schemas for records, messages and stored tables. Schema inference is never used."""

RECORD_SCHEMA = (
    "location string, parameter string, date map<string,string>, coordinates map<string,double>, "
    "unit string, country string, city string, value double"
)

# The eight record fields, in table column order and in message JSON key order respectively.
RECORD_FIELDS = (
    "location",
    "parameter",
    "date",
    "coordinates",
    "unit",
    "country",
    "city",
    "value",
)
MESSAGE_KEYS = (
    "location",
    "parameter",
    "date",
    "value",
    "unit",
    "coordinates",
    "country",
    "city",
)

# Columns that identify a message's position in its topic and a record's position in the feed.
OFFSET_COLUMNS = ("partition_id", "msg_offset")
ORIGIN_COLUMNS = ("run_id", "page", "pos")

MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, sent_at timestamp, key binary, value binary"
ORIGIN_TYPE = "struct<run_id:bigint,page:int,pos:int>"

TABLE_SCHEMAS = {
    "ingest_runs": (
        "run_id bigint, endpoint string, profile string, as_of timestamp, page_limit int, "
        "found bigint"
    ),
    "feed_pages": (
        "run_id bigint, page int, attempt int, fetched_at timestamp, status int, body string"
    ),
    "typed_messages": MESSAGE_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "measurements": f"row_id bigint, {RECORD_SCHEMA}, received_at timestamp",
    "places": (
        "place_id bigint, place_name string, latitude double, longitude double, population bigint"
    ),
    "parameter_units": (
        "parameter string, unit string, ugm3_factor double, hourly_limit double, daily_limit double"
    ),
    "index_bands": (
        "parameter string, conc_low double, index_low double, index_slope double, category string"
    ),
}
