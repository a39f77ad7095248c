"""Determine pull outcomes. A pull reads pages from 0 and is complete at the first empty page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from blotter.operators.skew import salted_join
from blotter.sources.fetching import MAX_ATTEMPTS

COMPLETE = "complete"
EXHAUSTED = "exhausted"
MISSING = "missing"


def limit_attempts(replies: DataFrame) -> DataFrame:
    """Keep the first `MAX_ATTEMPTS` replies per page, matching the reader's retry limit."""
    attempt = row_number().over(
        Window.partitionBy("pull_id", "page_no").orderBy("reply_id")
    )
    numbered = replies.withColumn("_attempt", attempt)
    return numbered.filter(col("_attempt") <= MAX_ATTEMPTS).drop("_attempt")


def page_results(decoded: DataFrame, size: Column | None = None) -> DataFrame:
    """Return one row per requested page with `n_records`, `broken_transfers` and `ending`.

    `ending` is the outcome that ends the pull, or null if the page returned records. `size` is the
    record count per reply and defaults to the length of `records`.
    """
    size = array_size("records") if size is None else size
    n_records = coalesce(size, lit(0)).alias("n_records")
    has_status = col("http_status").isNotNull().alias("answered")
    attempts = limit_attempts(
        decoded.select(
            "pull_id", "page_no", "reply_id", has_status, "reason", n_records
        )
    )
    sorted_attempts = sort_array(
        collect_list(struct("reply_id", "answered", "reason", "n_records"))
    )
    pages = attempts.groupBy("pull_id", "page_no").agg(
        sorted_attempts.alias("attempts")
    )

    response_index = (array_position("attempts.answered", True) - 1).cast("int")
    response = get("attempts", response_index)
    ending = (
        when(response.isNull() & (F.size("attempts") == MAX_ATTEMPTS), EXHAUSTED)
        .when(response.isNull(), MISSING)
        .when(response["n_records"] == 0, coalesce(response["reason"], lit(COMPLETE)))
    )
    n_transport_failures = when(response.isNull(), F.size("attempts")).otherwise(
        response_index
    )
    return pages.select(
        "pull_id",
        "page_no",
        coalesce(response["n_records"], lit(0)).alias("n_records"),
        n_transport_failures.alias("broken_transfers"),
        ending.alias("ending"),
    )


def pull_ends(pages: DataFrame, first_page: int = 0) -> DataFrame:
    """Return each pull's first page without records (`end_page`) and its `outcome`.

    `pages` is the output of `page_results`. The end page either has its own result, is the first
    page, or follows a page with records. Checking only these candidates avoids a sequential scan.
    """
    page_no = col("page_no").cast("long")
    null_outcome = lit(None).cast("string")
    candidates = array(
        struct(page_no.alias("end_page"), coalesce("ending", lit("")).alias("outcome")),
        struct((page_no + 1).alias("end_page"), null_outcome.alias("outcome")),
        struct(
            lit(first_page).cast("long").alias("end_page"),
            null_outcome.alias("outcome"),
        ),
    )
    return (
        pages.select("pull_id", inline(candidates))
        .filter(col("end_page") >= first_page)
        .groupBy("pull_id", "end_page")
        .agg(coalesce(F.max("outcome"), lit(MISSING)).alias("outcome"))
        .filter(col("outcome") != "")
        .groupBy("pull_id")
        .agg(
            F.min("end_page").alias("end_page"),
            min_by("outcome", "end_page").alias("outcome"),
        )
    )


def filter_complete_pull_pages(decoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Filter the decoded output of `fetch_replies` to pages that belong to complete pulls."""
    complete_pulls = outcomes.filter(col("outcome") == COMPLETE).select(
        "pull_id", "end_page"
    )
    pages = salted_join(
        decoded.filter(col("reason").isNull()), complete_pulls, ["pull_id"]
    )
    return pages.filter(col("page_no").between(0, col("end_page") - 1)).drop("end_page")
