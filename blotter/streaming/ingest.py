"""Streaming ingestion that deduplicates pages and records, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, sha2, to_json, unhex, when
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.text import to_lossless_string
from blotter.schemas import RAW
from blotter.sources.dataset import stream_changes, stream_table
from blotter.sources.pages import (
    decode_incidents,
    explode_typed_records,
    get_rejected_replies,
)
from blotter.storage.scratch import new_folder_path
from blotter.streaming.batches import MicroBatch, StreamWorkspace

RECORDS, QUARANTINE = "records", "quarantine"

_NUM_SALT_BUCKETS = 64


def arrival_salt(sequence_col: str) -> Column:
    """Return a salt that spreads duplicates by arrival number and is stable across retries."""
    return pmod(F.hash(sequence_col), lit(_NUM_SALT_BUCKETS)).alias("_salt")


def record_identity() -> list[Column]:
    """Return string columns that all match if and only if two typed records are equal."""
    return [to_lossless_string(F.col(field.name), field.dataType) for field in RAW]


def hash_identity(key_cols: list[Column]) -> Column:
    return unhex(sha2(to_json(array(*key_cols)), 256))


def deduplicate_stream(
    stream_df: DataFrame, key_cols: list[Column], sequence_col: str
) -> DataFrame:
    """Keep the first row per `key_cols` (string columns), however late a duplicate arrives.

    The state store holds only a SHA-256 digest of each key. Streaming deduplication has no map-side
    reduction before the shuffle, so rows are first salted by `sequence_col` to mitigate skew.
    """
    return (
        stream_df.select(
            "*", hash_identity(key_cols).alias("_digest"), arrival_salt(sequence_col)
        )
        .dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_salt")
    )


def ingest_pages(replies_df: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Append the records of each new page to `RECORDS`, and rejected replies to `QUARANTINE`."""
    decoded_df = decode_incidents(
        replies_df.withColumn("body_digest", sha2("body", 256))
    )
    rejected_reply_id = when(F.col("reason").isNotNull(), F.col("reply_id"))
    key_cols = [
        F.col("pull_id"),
        F.col("page_no"),
        F.col("body_digest"),
        rejected_reply_id,
    ]
    deduplicated_df = deduplicate_stream(
        decoded_df, [col.cast("string") for col in key_cols], "reply_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            home.table(RECORDS), explode_typed_records(batch.rows, "pull_id", "page_no")
        )
        batch.append(home.table(QUARANTINE), get_rejected_replies(batch.rows))

    return home.for_each_batch(deduplicated_df.drop("body_digest"), process_batch)


def drop_replays(changes: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Append each distinct typed record to `RECORDS` when it is first seen."""
    deduplicated_df = deduplicate_stream(
        changes, record_identity(), "change_id"
    ).select(*RAW.names)
    return home.append_to(RECORDS, deduplicated_df)


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages as a deduplicated stream, and return their records."""
    home = StreamWorkspace(spark, new_folder_path(spark, "landed-pages"))
    ingest_pages(stream_table(spark, data_dir, "feed_pages"), home).awaitTermination()
    return home.table(RECORDS).read()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records without duplicates caused by the inclusive cursor and retries."""
    home = StreamWorkspace(spark, new_folder_path(spark, "distinct-records"))
    drop_replays(stream_changes(spark, data_dir), home).awaitTermination()
    return home.table(RECORDS).read()
