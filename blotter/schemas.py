"""Schemas for incident records and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Incident record fields, in the column order of the raw table.
RECORD_FIELDS = (
    "id",
    "case_number",
    "date",
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    "year",
    "updated_on",
    "latitude",
    "longitude",
)
TIME_FIELDS = ("date", "updated_on")
FLAG_FIELDS = ("arrest", "domestic")
COORDINATE_FIELDS = ("latitude", "longitude")


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _record_types(
    time_type: DataType, flag_type: DataType, coordinate_type: DataType
) -> dict[str, DataType]:
    return {
        **dict.fromkeys(RECORD_FIELDS, StringType()),
        **dict.fromkeys(TIME_FIELDS, time_type),
        **dict.fromkeys(FLAG_FIELDS, flag_type),
        **dict.fromkeys(COORDINATE_FIELDS, coordinate_type),
    }


# A stored record. Timestamps have no time zone, and codes are strings to preserve leading zeros.
RAW = _struct(**_record_types(TimestampNTZType(), BooleanType(), DoubleType()))

# A record in the legacy storage format: timestamps as epoch nanoseconds and flags as strings.
ARCHIVE = _struct(**_record_types(LongType(), StringType(), DoubleType()))

# A record in a JSON page. The feed mixes JSON types, so every field is read as a string.
PAGE_RECORD = _struct(**_record_types(StringType(), StringType(), StringType()))

# A decoded change record before casting, with its arrival sequence number and batch date.
CHANGES = _struct(
    change_id=LongType(),
    batch_date=DateType(),
    **_record_types(StringType(), BooleanType(), StringType()),
    location=_struct(latitude=StringType(), longitude=StringType()),
)

# One row per page fetch attempt. A transport failure has a `fault` and a null `http_status`.
REPLIES = _struct(
    reply_id=LongType(),
    pull_id=LongType(),
    page_no=IntegerType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    fault=StringType(),
    body=StringType(),
)

OFFENSE_CODES = _struct(
    iucr=StringType(),
    primary_type=StringType(),
    description=StringType(),
    fbi_code=StringType(),
)

POLICE_BEATS = _struct(beat=StringType(), sector=StringType(), district=StringType())

COMMUNITY_AREAS = _struct(
    community_area=StringType(),
    area_name=StringType(),
    residents=LongType(),
    boundary=ArrayType(_struct(latitude=DoubleType(), longitude=DoubleType())),
)

CHECK_RULES = _struct(
    rule_id=LongType(),
    table_name=StringType(),
    column_name=StringType(),
    rule_kind=StringType(),
    accepted=ArrayType(StringType()),
    severity=StringType(),
)
