"""Extract individual posts from saved search result pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, inline, least, size

from tagflow.defaults import RESULT_CAP
from tagflow.functions.arguments import validate_cap
from tagflow.operators.joins import join_lookup
from tagflow.operators.ranking import get_max_row_per_key, top_per_group


def unnest_pages(pages: DataFrame, array_col: str = "posts") -> DataFrame:
    """Explode each page into one row per post, keeping the page's other columns and skipping null entries."""
    return pages.select(
        *(name for name in pages.columns if name != array_col),
        inline(array_compact(array_col))
    )


def get_latest_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate pages by search and page number, keeping `columns` from the latest saved response."""
    attempts = pages.select(
        "search_id", "page_no", col("page_id").alias("attempt"), *columns
    )
    return get_max_row_per_key(attempts, ["search_id", "page_no"], ["attempt"])


def get_first_page_results(
    pages: DataFrame, page_metadata: DataFrame, cap: int = RESULT_CAP
) -> DataFrame:
    """Return the first `cap` posts of each search, by page order.

    The required pages are determined from `page_metadata`. Each non-empty page has at least one post, so the
    first `cap` such pages suffice, which bounds the running-total window regardless of the search's length.
    """
    validate_cap(cap)
    page_sizes = get_latest_pages(
        page_metadata, "page_id", size(array_compact("posts")).alias("entries")
    )
    offset = F.sum("entries").over(
        Window.partitionBy("search_id").orderBy("page_no")
    ) - col("entries")
    page_limits = (
        top_per_group(page_sizes.filter("entries > 0"), ["search_id"], ["page_no"], cap)
        .select("page_id", least("entries", cap - offset).alias("wanted"))
        .filter("wanted > 0")
    )
    capped_posts = F.slice(array_compact("posts"), 1, col("wanted").cast("int"))
    capped_pages = join_lookup(pages, page_limits, "page_id").withColumn(
        "posts", capped_posts
    )
    return unnest_pages(capped_pages.drop("wanted"))
