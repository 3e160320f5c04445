"""Listing schemas and the ordering columns used to select the latest record."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Record fields, with the same names and order as in the API response.
FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
ATTRIBUTES = tuple(field for field in FIELDS if field != "id")
COORDINATES = ("longitude", "latitude")
CITY_KEY = ("country", "state_province", "city")

RAW_SCHEMA = StructType([StructField(field, StringType()) for field in FIELDS])
SILVER_SCHEMA = StructType(
    [
        StructField(field, DoubleType() if field in COORDINATES else StringType())
        for field in FIELDS
    ]
)
RAW_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RAW_SCHEMA
)
SILVER_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in SILVER_SCHEMA
)

# Sort keys for parsed extractions and landing file lines. The greater tuple is the newer record.
FETCH_ORDER = ("fetched_at", "record_no")
LINE_ORDER = ("landed_at", "file_name", "line_no")
LANDING_ORDER = (*LINE_ORDER, "position")
ORDER_TYPES = {
    "fetched_at": "timestamp",
    "record_no": "bigint",
    "landed_at": "timestamp",
    "file_name": "string",
    "line_no": "int",
    "position": "int",
}
