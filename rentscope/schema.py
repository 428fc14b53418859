"""Column layouts and types of the listing tables.

A unit row is fifteen property fields followed by six unit fields. Raw rows
carry every field as text; cleaned rows carry the serving types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 unit columns in raw-file order.
UNIT_COLUMNS = [
    "id", "url", "name", "tel", "address", "city", "state", "zip", "neighborhood",
    "built", "units", "stories", "management", "rating", "num_ratings",
    "unit_no", "unit_beds", "unit_baths", "unit_price", "unit_sqft", "unit_avail",
]

# The older raw layout lacks the two review columns.
LEGACY_MISSING_COLUMNS = ["rating", "num_ratings"]

KEY_COLUMNS = ["id", "unit_no"]

# Serving type of each cleaned column; columns not listed stay text.
CLEAN_TYPES: dict[str, T.DataType] = {
    "built": T.IntegerType(),
    "units": T.IntegerType(),
    "stories": T.IntegerType(),
    "rating": T.DecimalType(4, 2),
    "num_ratings": T.IntegerType(),
    "unit_beds": T.DecimalType(3, 1),
    "unit_baths": T.DecimalType(3, 1),
    "unit_price": T.DecimalType(10, 2),
    "unit_sqft": T.DecimalType(10, 2),
    "unit_avail": T.DateType(),
}


def clean_type(column: str) -> T.DataType:
    return CLEAN_TYPES.get(column, T.StringType())


RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in UNIT_COLUMNS]
    + [T.StructField("row_seq", T.LongType())]
)

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, clean_type(c)) for c in UNIT_COLUMNS]
    + [T.StructField("row_seq", T.LongType())]
)

# Cleaned rows as stored in the unit history table.
UNIT_TABLE_COLUMNS = UNIT_COLUMNS + ["row_seq", "ingested_at", "unit_id"]

UNIT_TABLE_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [T.StructField("ingested_at", T.DateType()), T.StructField("unit_id", T.LongType())]
)

# The legacy current-state table: cleaned columns plus the time of the last write.
STATE_SCHEMA = T.StructType(
    [T.StructField(c, clean_type(c)) for c in UNIT_COLUMNS]
    + [T.StructField("updated_at", T.TimestampType())]
)

# Dated aggregate tables, one partition per ingested_at.
MANAGEMENT_SCHEMA = T.StructType([
    T.StructField("management", T.StringType()),
    T.StructField("avg_rating", T.DecimalType(4, 2)),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("ingested_at", T.DateType()),
])

NEIGHBORHOOD_SCHEMA = T.StructType([
    T.StructField("neighborhood", T.StringType()),
    T.StructField("avg_price_per_sqft", T.DecimalType(12, 2)),
    T.StructField("unit_count", T.IntegerType()),
    T.StructField("ingested_at", T.DateType()),
])

# Columns of the dashboard listing, in display order.
LISTING_COLUMNS = [
    "name", "address", "built", "units", "stories", "unit_no",
    "unit_beds", "unit_baths", "unit_price", "unit_sqft", "unit_avail",
]

# Listing columns sorted as text, as numbers and as dates.
TEXT_SORT_COLUMNS = {"name", "address", "unit_no"}
DATE_SORT_COLUMNS = {"unit_avail"}
