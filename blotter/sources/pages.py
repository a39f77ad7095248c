"""Decode feed replies. A valid page is a reply with status 200 and a JSON array of objects."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    reverse,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from blotter.operators.normalize import is_noise_key
from blotter.schemas import COORDINATE_FIELDS, PAGE_RECORD, RECORD_FIELDS
from blotter.sources.dataset import cast_records
from blotter.sources.verbatim import with_values_quoted
from blotter.storage.files import literal_pattern

# Rejection reasons for replies that are not valid pages.
BROKEN_TRANSFER = "broken_transfer"
REFUSED = "refused"
BAD_BODY = "bad_body"

# A record with arbitrary keys and string values. Preserves key order and duplicate keys.
OPEN_RECORD_SCHEMA = MapType(StringType(), StringType())

# For records that are only validated and counted. A stored struct needs at least one field.
MINIMAL_RECORD_SCHEMA = StructType([PAGE_RECORD["id"]])

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Struct in which `decode_with_unlisted` stores undeclared fields: `keys` (uppercased) and `values`.
UNLISTED = "unlisted"

# Spark reformats nested values and numbers such as 1.50, 1e3 or -0 when reading them as strings.
# This matches the reformatted output at the start of a line, for all cases except -0.
_REFORMATTED_VALUE_PATTERN = r'\n(?:[\[{]|-?\d++\.\d|"?-?Infinity)'

# A string or a plain 0 can produce the same output, so also check the raw body for a nested value
# or float under a non-coordinate key, or for -0.
_NOT_COORDINATE_PATTERN = "".join(rf'(?<![^\\]"{name}")' for name in COORDINATE_FIELDS)
_NESTED_OR_FLOAT_PATTERN = (
    rf'"(?=\s*+:\s*+(?:[\[{{]|-?\d++[.eE])){_NOT_COORDINATE_PATTERN}'
)
_NEGATIVE_ZERO_PATTERN = r"-0\s*+[,}]"

# Randomized so that a reply body cannot spoof the end of the envelope.
_SENTINEL = uuid.uuid4().hex


def decode(
    replies: DataFrame, record_type: DataType, body: Column | None = None
) -> DataFrame:
    """Add `records` to valid pages and a `reason` to rejected replies, parsing each body once.

    Only rejected replies keep their body. Pass `body` to parse an expression instead of the column.
    """
    text = col("body") if body is None else body
    return _classify_replies(
        _with_records(replies, _parse_page_body(text, record_type))
    )


def decode_incidents(
    replies: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Like `decode`, but read the declared record fields and preserve their original text.

    Coordinates keep their numeric value but may be reformatted.
    """

    def get_text_values(record: Column) -> Column:
        values = (record[name] for name in fields if name not in COORDINATE_FIELDS)
        return array(*values).cast("array<string>")

    return _decode_verbatim(
        replies, StructType([PAGE_RECORD[name] for name in fields]), get_text_values
    )


def decode_with_unlisted(replies: DataFrame) -> DataFrame:
    """Like `decode_incidents`, but also collect undeclared, non-noise fields in `UNLISTED`."""

    def get_text_values(record: Column) -> Column:
        def is_text_field(key: Column, _value: Column) -> Column:
            return ~is_noise_key(key) & ~key.isin(*COORDINATE_FIELDS)

        return map_values(map_filter(record, is_text_field))

    def build_record(entries: Column) -> Column:
        def is_unlisted(entry: Column) -> Column:
            is_listed = upper(entry.key).isin(*map(str.upper, RECORD_FIELDS))
            return ~is_listed & ~is_noise_key(entry.key)

        unlisted_entries = F.filter(entries, is_unlisted)
        unlisted_keys = transform(unlisted_entries.key, lambda key: upper(key))
        unlisted = struct(
            unlisted_keys.alias("keys"), unlisted_entries.value.alias("values")
        )
        listed = (
            get_last_value(key, entries.key, entries.value).alias(key)
            for key in RECORD_FIELDS
        )
        return struct(*listed, unlisted.alias(UNLISTED))

    reversed_entries = transform("records", lambda record: reverse(map_entries(record)))
    decoded = _decode_verbatim(replies, OPEN_RECORD_SCHEMA, get_text_values)
    return decoded.withColumn("records", transform(reversed_entries, build_record))


def _decode_verbatim(
    replies: DataFrame,
    record_type: DataType,
    get_text_values: Callable[[Column], Column],
) -> DataFrame:
    """Decode replies, reparsing only pages whose text values Spark may have reformatted."""

    def may_be_reformatted(record: Column) -> Column:
        return concat_ws("\n", lit(""), get_text_values(record), lit("")).rlike(
            _REFORMATTED_VALUE_PATTERN
        )

    def has_zero(record: Column) -> Column:
        return array_contains(get_text_values(record), "0")

    body = col("body")
    looks_reformatted = exists("records", may_be_reformatted)
    needs_reparse = when(
        body.rlike(_NEGATIVE_ZERO_PATTERN),
        looks_reformatted | exists("records", has_zero),
    ).otherwise(looks_reformatted & body.rlike(_NESTED_OR_FLOAT_PATTERN))
    parsed = _with_records(replies, _parse_page_body(body, record_type))
    quoted = parsed.withColumn("_quoted", with_values_quoted(when(needs_reparse, body)))
    records = coalesce(_parse_page_body(col("_quoted"), record_type), "records")
    return _classify_replies(_with_records(quoted, records).drop("_quoted"))


def _parse_page_body(body: Column, record_type: DataType) -> Column:
    """Parse a successful reply's records, or return null unless it is exactly one array of objects.

    `from_json` accepts a single object as an array, ignores content after the first value, and
    misses some malformed strings. To detect these, the body is parsed between two sentinel pages.
    """
    sentinel_field = (
        record_type.names[0] if isinstance(record_type, StructType) else "seal"
    )
    sentinel_page = f'[{{"{sentinel_field}":"{_SENTINEL}"}}]'
    wrapped = concat(
        lit(f'{{"pages":[{sentinel_page},'), body, lit(f",{sentinel_page}]}}")
    )
    schema = (
        StructType()
        .add("pages", ArrayType(ArrayType(record_type)))
        .add("corrupt", "string")
    )

    def extract_records(parsed: Column) -> Column:
        first, records, last = (get(parsed.pages, index) for index in range(3))
        is_valid_page = (
            parsed.corrupt.isNull()
            & (get(first, 0)[sentinel_field] == _SENTINEL)
            & (get(last, 0)[sentinel_field] == _SENTINEL)
            & forall(records, lambda record: record.isNotNull())
        )
        return when(is_valid_page, records)

    parsed = from_json(
        when(col("http_status") == 200, wrapped), schema, _STRICT_JSON_OPTIONS
    )
    return get(transform(array(parsed), extract_records), 0)


def _with_records(replies: DataFrame, records: Column) -> DataFrame:
    """Add `records` via a generator so the optimizer cannot inline the parse into later filters."""
    return replies.withColumn("records", explode(array(records)))


def _classify_replies(parsed: DataFrame) -> DataFrame:
    is_valid_page = col("records").isNotNull()
    status = col("http_status")
    reason = (
        when(is_valid_page, None)
        .when(status.isNull(), BROKEN_TRANSFER)
        .when(status != 200, REFUSED)
        .otherwise(BAD_BODY)
    )
    return parsed.withColumns(
        {"reason": reason, "body": when(~is_valid_page, col("body"))}
    )


def explode_records(decoded: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record with the `keep` columns, a 1-based `record_no` and its fields."""
    exploded = decoded.select(*keep, posexplode("records").alias("_index", "_record"))
    return exploded.select(*keep, (col("_index") + 1).alias("record_no"), "_record.*")


def explode_typed_records(decoded: DataFrame, *keep: str) -> DataFrame:
    """Like `explode_records`, but cast the fields to the raw table's types."""
    return cast_records(explode_records(decoded, *keep))


def explode_replies(decoded: DataFrame) -> DataFrame:
    """Like `explode_typed_records`, but keep all reply columns and add the reply's `n_records`.

    A reply without records produces one row with a null `record_no`.
    """
    # Count before exploding so that each row does not carry a copy of the whole page.
    counted = decoded.withColumn("n_records", array_size("records"))
    reply_cols = counted.drop("records").columns
    exploded = counted.select(
        *reply_cols, posexplode_outer("records").alias("_index", "_record")
    )
    record_no = (col("_index") + 1).alias("record_no")
    return cast_records(exploded.select(*reply_cols, record_no, "_record.*"))


def extract_keys_and_values(decoded: DataFrame, *keep: str) -> DataFrame:
    """Return one row per `OPEN_RECORD_SCHEMA` record, with reversed `keys` and `values` arrays."""

    def reverse_entries(record: Column) -> Column:
        keys = reverse(map_keys(record))
        values = reverse(map_values(record))
        return struct(keys.alias("keys"), values.alias("values"))

    return decoded.select(*keep, inline(transform("records", reverse_entries)))


def get_last_value(
    key: Column | str, keys: Column | str = "keys", values: Column | str = "values"
) -> Column:
    """Return a record's last value for `key`, or null. Expects reversed `keys` and `values`."""
    return get(values, (array_position(keys, key) - 1).cast("int"))


def get_rejected_replies(decoded: DataFrame) -> DataFrame:
    """Return the raw replies that are not valid pages, with their rejection reason."""
    return decoded.filter(col("reason").isNotNull()).drop("records")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read pages saved as JSON files, treating each file as one reply body.

    The file path is used as `reply_id`, so the path that sorts last breaks ties in a merge.
    """
    bodies = spark.read.text(
        literal_pattern(folder), wholetext=True, recursiveFileLookup=True
    )
    return bodies.select(
        col("_metadata.file_path").alias("reply_id"),
        lit(None).cast("long").alias("pull_id"),
        lit(None).cast("int").alias("page_no"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(200).alias("http_status"),
        lit(None).cast("string").alias("fault"),
        col("value").alias("body"),
    )
