"""Names and declared schemas of what is read or stored. Column names at the edges are those the partners use."""

from collections.abc import Iterable

REGIONS = ("apac", "emea", "latam", "na")
SOURCES = tuple(f"conversions_{region}" for region in REGIONS)
REGIONAL_TABLES = {region: f"conversions_{region}.parquet" for region in REGIONS}
PRIMARY_FEED_TABLE = "exported_conversions.parquet"
LEDGER_TABLE = "reported_users.parquet"
SECONDARY_FEED_TABLE = "secondary_conversions.parquet"

# The tracker's columns: source name -> (type, name inside the library). The feeds need only the first group.
FEED_COLUMNS = {
    "user_id": ("string", "user_id"),
    "conversionTimestamp": ("timestamp", "ts"),
    "floodlightActivity": ("string", "activity"),
    "conversionVisitExternalClickId": ("string", "click_id"),
    "conversionDate": ("date", "event_date"),
    "floodlightEventRequestString": ("string", "request"),
}
SOURCE_COLUMNS = FEED_COLUMNS | {
    "conversionId": ("bigint", "conversionId"),
    "campaignId": ("bigint", "campaignId"),
    "deviceSegment": ("string", "deviceSegment"),
    "loadedAt": ("timestamp", "loaded_at"),
}
REGIONAL_SCHEMA = ", ".join(
    f"{name} {kind}" for name, (kind, _) in SOURCE_COLUMNS.items()
)

# Events that agree in these columns are copies of one another.
EVENT_DEDUP_KEYS = ("user_id", "ts_us", "activity", "click_id", "event_date", "request")

# Day-sharded tables. Each also has the partition column ``partition_day``.
PRIMARY_FEED_SCHEMA = "gclid string, timestampMicros bigint"
LEDGER_SCHEMA = "user_id string"
SECONDARY_FEED_SCHEMA = (
    "Microsoft_Click_ID string, Conversion_Name string, Conversion_Time string, "
    "Conversion_Value double, Conversion_Currency string"
)

OUTBOUND_LINES_SCHEMA = (
    "line_id bigint, file_name string, line string, landed_at timestamp"
)
UPLOAD_PROFILES_SCHEMA = (
    "api string, env string, cmAccountId string, cmConfig struct<idType string, "
    "conversion struct<floodlightConfigurationId string, floodlightActivityId string, quantity int>>"
)
UPLOAD_RECORD_SCHEMA = (
    "line_id bigint, api string, env string, partition_day string, gclid string, timestampMicros bigint, "
    "cmAccountId string, floodlightConfigurationId string, floodlightActivityId string, quantity int"
)
RUN_TRIGGERS_SCHEMA = (
    "message_id bigint, published_at timestamp, timezone string, partitionDay string"
)

# Declaring ``ts`` as an instant reads a column stored without a zone as UTC.
PRODUCT_EVENTS_SCHEMA = "user_id bigint, ts timestamp, event_type string"


def event_schema(columns: Iterable[str]) -> str:
    """The schema of some event columns, named as inside the library."""
    kinds = {"region": "string", "ts_us": "bigint"} | {
        name: kind for kind, name in SOURCE_COLUMNS.values()
    }
    return ", ".join(f"{name} {kinds[name]}" for name in columns)
