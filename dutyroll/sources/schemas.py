"""Declared schemas of the source tables and their change feeds.

Amounts are exact decimals so that sums do not depend on evaluation order and
signed retractions cancel exactly.  Times carry no zone (TIMESTAMP_NTZ): the
calendar date of a timestamp is the date as stored, never shifted.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
# Sum of MONEY amounts as Spark widens it (precision + 10).
MONEY_SUM = T.DecimalType(28, 4)
# Sum of MONEY_SUM values, used by reports that re-aggregate a rollup.
MONEY_TOTAL = T.DecimalType(38, 4)

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("application_type_id", T.IntegerType()),
        T.StructField("sector_id", T.IntegerType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("total_shipping_amount", MONEY),
        T.StructField("actual_waiver_amount", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_type_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)


def change_feed_schema(row_schema: T.StructType) -> T.StructType:
    """Schema of a change feed whose images have the layout ``row_schema``."""
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("changed_at", T.TimestampNTZType()),
            T.StructField("before", row_schema),
            T.StructField("after", row_schema),
        ]
    )


APPLICATION_CHANGE_SCHEMA = change_feed_schema(APPLICATION_SCHEMA)
USER_CHANGE_SCHEMA = change_feed_schema(USER_SCHEMA)

STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]
)

# The four code lookups: name used in reports and checks -> source table.
LOOKUPS = {
    "application_type": "lk_application_types",
    "sector": "lk_sectors",
    "status": "lk_status",
    "user_type": "lk_user_types",
}

TABLE_SCHEMAS = {
    "applications": APPLICATION_SCHEMA,
    "users": USER_SCHEMA,
    "application_changes": APPLICATION_CHANGE_SCHEMA,
    "user_changes": USER_CHANGE_SCHEMA,
    "application_status_log": STATUS_LOG_SCHEMA,
    **{table: LOOKUP_SCHEMA for table in LOOKUPS.values()},
}

APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]
