"""Column layouts of the ticket exports and of every warehouse table.

The raw export has 32 columns in a fixed order; a typed read binds them by
position, whatever the header says. Bronze adds the derived order location,
silver keeps 21 columns, and the star schema is described by the dimension
and fact modules.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 raw export columns, in export order, with their declared types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.LongType()),
    ("order_id", T.LongType()),
    ("order_date", T.TimestampType()),
    ("email", T.StringType()),
    ("quantity", T.IntegerType()),
    ("ticket_type", T.StringType()),
    ("attendee_id", T.LongType()),
    ("buyer_email", T.StringType()),
    ("event_date", T.TimestampType()),
    ("order_city", T.StringType()),
    ("order_state", T.StringType()),
    ("order_country", T.StringType()),
    ("discount", T.StringType()),
    ("affiliate", T.StringType()),
    ("total_paid", T.DoubleType()),
    ("home_address_1", T.StringType()),
    ("home_address_2", T.StringType()),
    ("home_city", T.StringType()),
    ("home_state", T.StringType()),
    ("home_zip", T.IntegerType()),
    ("home_country", T.StringType()),
    ("survey_excited_for", T.StringType()),
    ("survey_heard_from", T.StringType()),
    ("survey_attended_before", T.StringType()),
    ("survey_attended_last_year", T.StringType()),
    ("billing_address_1", T.StringType()),
    ("billing_address_2", T.StringType()),
    ("billing_city", T.StringType()),
    ("billing_state", T.StringType()),
    ("billing_country", T.StringType()),
    ("billing_zip", T.IntegerType()),
    ("zip", T.IntegerType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_TYPES: dict[str, T.DataType] = dict(RAW_FIELDS)

BRONZE_COLUMNS: list[str] = RAW_COLUMNS + ["order_location"]
BRONZE_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("order_location", T.StringType(), True)])

# The 21 silver columns, in the order every silver table must keep.
SILVER_COLUMNS: list[str] = [
    "attendee_id",
    "event_id",
    "order_id",
    "order_date",
    "email",
    "quantity",
    "ticket_type",
    "event_date",
    "order_location",
    "order_city",
    "order_state",
    "order_country",
    "discount",
    "affiliate",
    "total_paid",
    "home_address_1",
    "home_address_2",
    "home_city",
    "home_state",
    "home_country",
    "zip",
]

_BRONZE_TYPES = {f.name: f.dataType for f in BRONZE_SCHEMA.fields}
SILVER_SCHEMA = T.StructType([T.StructField(c, _BRONZE_TYPES[c], True) for c in SILVER_COLUMNS])

# Labels used where the source has no value.
NO_AFFILIATE = "No Affiliate"
NO_DISCOUNT = "No Discount"


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a Spark type (bigint, int, double, string, timestamp, ...)."""
    return dtype.simpleString()
