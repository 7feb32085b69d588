"""Declared schemas of the raw exports.

Reading with a declared schema ignores extra fields, reads absent fields as
null and never infers types from the data, so every job sees the same types
whatever the files hold.
"""

from pyspark.sql import types as T

ACTIVITY_TYPE = T.StructType(
    [
        T.StructField("typeKey", T.StringType()),
        T.StructField("typeId", T.IntegerType()),
    ]
)

ACTIVITY_RECORDS = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("activityName", T.StringType()),
        T.StructField("activityType", ACTIVITY_TYPE),
        T.StructField("startTimeLocal", T.StringType()),
        T.StructField("startTimeGMT", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("calories", T.DoubleType()),
        T.StructField("elevationGain", T.DoubleType()),
        T.StructField("averageSpeed", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# One raw activity as exported in a yearly JSON array (no owner column; the
# owner comes from the folder the file sits in).
ACTIVITY_EXPORT = T.StructType(
    [f for f in ACTIVITY_RECORDS.fields if f.name != "athlete_id"]
)

CACHED_YEARS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cached_at", T.TimestampType()),
    ]
)

# One yearly export file per row: its text should be a JSON list of activities.
YEAR_EXPORTS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

EVENT_TIME = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("timeZone", T.StringType()),
    ]
)

CALENDAR_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("start", EVENT_TIME),
        T.StructField("end", EVENT_TIME),
        T.StructField("updated", T.StringType()),
    ]
)

CALENDAR_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("time_min", T.StringType()),
        T.StructField("time_max", T.StringType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("next_page_token", T.StringType()),
        T.StructField("items", T.ArrayType(CALENDAR_ITEM)),
    ]
)

WEIGHT_DOCS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("calendarDate", T.DateType()),
        T.StructField(
            "totalAverage",
            T.StructType(
                [
                    T.StructField("weight", T.DoubleType()),
                    T.StructField("bmi", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

STRESS_DOCS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("calendarDate", T.DateType()),
        T.StructField(
            "stressValuesArray", T.ArrayType(T.ArrayType(T.LongType()))
        ),
    ]
)

SYNC_LEDGER = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

TABLES = {
    "activity_records": ACTIVITY_RECORDS,
    "cached_years": CACHED_YEARS,
    "year_exports": YEAR_EXPORTS,
    "calendar_pages": CALENDAR_PAGES,
    "weight_docs": WEIGHT_DOCS,
    "stress_docs": STRESS_DOCS,
    "sync_ledger": SYNC_LEDGER,
}
