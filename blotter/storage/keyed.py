"""Merge-on-read tables with one current row per key. Write cost scales with the rows changed.

Changes are appended with a sequence number, and readers keep the latest row per key. Above
`MAX_PARTS`, the newest parts of similar size are compacted, which limits write amplification.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from blotter.operators.ranking import max_row_per_key
from blotter.operators.skew import semi_join_on_keys
from blotter.storage.table import Progress, Table, empty_dataframe

MAX_PARTS = 16

_SEQUENCE_COLUMN = "_serial"


def upsert_rows(
    table: Table, df: DataFrame, keys: Sequence[str], progress: Progress
) -> None:
    """Upsert the rows of `df` into the table by `keys`."""
    snapshot = table.snapshot()
    df = df.withColumn(_SEQUENCE_COLUMN, lit(snapshot.number + 1 if snapshot else 0))
    parts, n_rows = table.write_counted(df)
    row_counts = [n_rows]
    if snapshot:
        parts = snapshot.parts + parts
        row_counts = snapshot.progress["sizes"] + row_counts
    if len(parts) > MAX_PARTS:
        start = len(parts) - 2
        while start and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        latest = max_row_per_key(snapshot.read(parts[start:]), keys, [_SEQUENCE_COLUMN])
        compacted_parts, n_rows = table.write_counted(latest)
        parts[start:], row_counts[start:] = compacted_parts, [n_rows]
    table.commit(
        snapshot,
        df.schema,
        parts,
        {**progress, "keys": list(keys), "sizes": row_counts},
    )


def read_current_rows(table: Table) -> DataFrame:
    """Return the latest row per key, or all rows if the table was not written by `upsert_rows`."""
    snapshot = table.current()
    df = snapshot.read()
    keys = snapshot.progress.get("keys")
    if keys and len(snapshot.parts) > 1:
        df = max_row_per_key(df, keys, [_SEQUENCE_COLUMN])
    return df.drop(_SEQUENCE_COLUMN)


def lookup_current_rows(table: Table, lookup_keys: DataFrame, schema: str) -> DataFrame:
    """Return the current rows matching `lookup_keys`, or an empty DataFrame before any write."""
    snapshot = table.snapshot()
    if snapshot is None:
        return empty_dataframe(table.spark, schema)
    matched = semi_join_on_keys(snapshot.read(), lookup_keys, lookup_keys.columns)
    return max_row_per_key(matched, snapshot.progress["keys"], [_SEQUENCE_COLUMN]).drop(
        _SEQUENCE_COLUMN
    )
