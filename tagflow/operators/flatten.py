"""Flatten nested posts into the landing and delivery schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tagflow.functions.arguments import parse_keywords, upper_keyword
from tagflow.functions.dates import created_date, post_day, post_month, post_year
from tagflow.schemas import FLAT_POST, LANDING

# Maps each flat author column to its source field in the post's `user` struct.
_AUTHOR_FIELDS = {
    "user_id": "id",
    "screen_name": "screen_name",
    "user_description": "description",
    "user_location": "location",
    "following_count": "friends_count",
    "follower_count": "followers_count",
    "user_post_count": "statuses_count",
}


def author_columns(*names: str) -> list[Column]:
    """Return the named flat author columns of a nested post, or all seven by default."""
    return [
        col(f"user.{_AUTHOR_FIELDS[name]}").alias(name)
        for name in names or _AUTHOR_FIELDS
    ]


def select_full_text() -> Column:
    """Return a post's full text as `post_text`, without truncation or cleaning."""
    return col("full_text").alias("post_text")


def flatten_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten posts into the nine `FLAT_POST` columns, followed by the columns in `keep`."""
    date_col = created_date("created_at").alias("created_date")
    return posts.select(*author_columns(), select_full_text(), date_col, *keep).select(
        *FLAT_POST.names, *keep
    )


def label_hashtag(df: DataFrame, keyword: str) -> DataFrame:
    """Set `hashtag` to the uppercased search keyword, regardless of other tags in the text."""
    (tag,) = parse_keywords(keyword)
    return df.withColumn("hashtag", upper_keyword(lit(tag)))


def enforce_schema(df: DataFrame, schema: StructType = FLAT_POST) -> DataFrame:
    """Select and cast columns to match `schema`, failing on missing columns or incompatible values.

    Fractional columns are also rejected where integers are expected, since the cast would silently truncate them.
    """
    df = df.select(*schema.names)
    for actual, expected in zip(df.schema, schema, strict=True):
        is_fractional = (
            isinstance(actual.dataType, FractionalType)
            and getattr(actual.dataType, "scale", None) != 0
        )
        if is_fractional and isinstance(expected.dataType, IntegralType):
            raise TypeError(
                f"column {expected.name} must hold integers, not {actual.dataType.simpleString()}"
            )
    return df.to(schema)


def to_landing_rows(matches: DataFrame, schema: StructType = LANDING) -> DataFrame:
    """Flatten labelled posts and conform them to a landing schema."""
    extra_columns = [name for name in schema.names if name not in FLAT_POST.names]
    return enforce_schema(flatten_posts(matches, keep=extra_columns), schema)


def add_calendar_columns(landed: DataFrame) -> DataFrame:
    """Add the year, month and day of `created_date`, converting landing rows to delivery rows."""
    date_col = col("created_date")
    return landed.withColumns(
        {
            "post_year": post_year(date_col),
            "post_month": post_month(date_col),
            "post_day": post_day(date_col),
        }
    )
