"""Table export in the feed's format: JSON pages ordered by case number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, concat, lit, struct, to_json, when

from blotter.functions.text import LOSSLESS_JSON_OPTIONS
from blotter.operators.numbering import OFFSET, RowNumbering
from blotter.sources.dataset import read_raw
from blotter.sources.live import PAGE_ORDER, PAGE_SIZE
from blotter.storage.scratch import new_folder_path


def export_pages(
    df: DataFrame, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write each page of stored records as a JSON array under `page_no=<n>/` in a new `output_dir`.

    Returns each record's `row_offset`, `page_no`, case number and id. Records are written one per
    line with their bracket or comma, so a whole page is never held in memory.
    """
    numbering = RowNumbering(df, PAGE_ORDER)
    offset = col(OFFSET)
    page_no = call_function("div", offset, lit(page_size)).alias("page_no")

    is_last_in_page = (offset % page_size == page_size - 1) | (
        offset == numbering.n_rows - 1
    )
    line = concat(
        when(offset % page_size == 0, "[").otherwise(","),
        to_json(struct(*df.columns), LOSSLESS_JSON_OPTIONS),
        when(is_last_in_page, "]").otherwise(""),
    )
    paged_df = numbering.in_blocks(page_size).select("*", page_no)
    lines_df = paged_df.sortWithinPartitions("page_no", OFFSET).select("page_no", line)
    lines_df.write.option("maxRecordsPerFile", 0).partitionBy("page_no").text(
        output_dir
    )
    return numbering.offsets().select(OFFSET, page_no, *PAGE_ORDER)


def export_ordered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table in pages of 20,000 records and return each record's page and offset."""
    return export_pages(
        read_raw(spark, data_dir), new_folder_path(spark, "exported-pages")
    )
