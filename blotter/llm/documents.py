"""Shared helpers for operators on document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Sort key for null ids, so that those documents sort last.
MAX_DOC_ID = 2**63 - 1


def doc_id_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def text_hash() -> Column:
    """Hash `text` to distinguish rows with the same id. Null is hashed as an empty string."""
    return xxhash64(coalesce("text", lit("")))


def nest_rows(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a `row` struct and add `columns`, avoiding name collisions."""
    return docs_df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unnest_rows_with_text(nested_df: DataFrame, new_text: Column) -> DataFrame:
    """Undo `nest_rows`, updating `text` and `n_chars` (if present) where `new_text` is not null."""
    updated_row = col("row").withField("text", coalesce(new_text, "row.text"))
    row_schema = nested_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(new_text).cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", coalesce(length, "row.n_chars"))
    return nested_df.select(updated_row.alias("row")).select("row.*")
