"""Reports on message propagation through reposts and coordinated posting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    left,
    lit,
    lower,
    max_by,
    octet_length,
    size,
    stack,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tagflow.functions.dates import MICROS_PER_SECOND, SECONDS_PER_MINUTE, time_bucket
from tagflow.functions.text import (
    ELLIPSIS,
    REPOST_PREFIX,
    fingerprint,
    is_repost,
    repost_quote,
    repost_source,
)
from tagflow.operators.flatten import author_columns
from tagflow.operators.joins import COLD_ROWS, join_lookup, join_skewed
from tagflow.operators.ranking import (
    get_max_row_per_key,
    get_latest_posts,
    top_per_group,
)
from tagflow.operators.running import add_running_aggregate
from tagflow.sources.scratch import materialize


def most_reposted(landed: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` messages per hashtag by distinct reposter count."""
    messages = (
        landed.filter(col("user_id").isNotNull() & is_repost("post_text"))
        .withColumns(
            {
                "source_name": repost_source("post_text"),
                "quoted_text": repost_quote("post_text"),
            }
        )
        .groupBy("hashtag", "source_name", "quoted_text")
        .agg(
            count_distinct("user_id").alias("reposter_count"),
            F.min("created_date").alias("first_date"),
        )
    )
    ranked = top_per_group(
        messages, ["hashtag"], [desc("reposter_count"), "source_name", "quoted_text"], n
    )
    return ranked.select(
        "hashtag",
        "rank_no",
        "source_name",
        "quoted_text",
        "reposter_count",
        "first_date",
    )


def repost_cascades(archive: DataFrame) -> DataFrame:
    """Compute repost and reposter counts, and the first and last repost times, for each reposted post.

    A repost's original is the source account's latest earlier post that matches the quoted text, either exactly
    or by prefix if the quote was truncated. Both sides are hashed to a message key, and each repost takes the
    running maximum original id within that key. This avoids joining each repost to all of its candidates.
    """
    snapshots = materialize(_extract_repost_quotes(archive))
    quote_keys = snapshots.select(
        "id", "fetched_at", "repost", when(isnotnull("repost"), array("quote.key"))
    )
    # A candidate original appears on both sides of the union; deduplication keeps the row with message keys.
    keyed = quote_keys.toDF("id", "fetched_at", "repost", "messages").unionByName(
        _get_candidate_originals(archive, snapshots), True
    )
    latest = get_max_row_per_key(
        keyed.withColumn("has_keys", isnotnull("messages")),
        ["id"],
        ["fetched_at", "has_keys"],
    )
    posts = latest.select(
        explode("messages").alias("message"),
        "id",
        "repost",
        when(col("repost").isNull(), col("id")).alias("candidate_id"),
    )
    return (
        add_running_aggregate(
            posts, "original_id", F.max, "candidate_id", by=["message"], order=["id"]
        )
        .filter(col("repost").isNotNull() & col("original_id").isNotNull())
        .groupBy("original_id")
        .agg(
            count("*").alias("repost_count"),
            count_distinct("repost.user_id").alias("reposter_count"),
            F.min("repost.created_at").alias("first_repost_at"),
            F.max("repost.created_at").alias("last_repost_at"),
        )
    )


def coordinated_posting(
    archive: DataFrame,
    period_seconds: int = 15 * SECONDS_PER_MINUTE,
    min_authors: int = 5,
) -> DataFrame:
    """Find texts posted by at least `min_authors` accounts within a sliding window, and when each peaked.

    Only non-reposts containing "#" are considered. Authors per window are counted with a running total over
    each text's timeline, which avoids a self-join on the posts of a large campaign.
    """
    text = col("full_text")
    is_eligible = text.contains("#") & ~text.startswith(REPOST_PREFIX)
    keyed = archive.withColumn("text_key", when(is_eligible, fingerprint(text)))
    latest = get_latest_posts(
        keyed, "text_key", "created_at", *author_columns("user_id")
    )
    posts = materialize(latest.dropna().drop("id"))
    # A window spans at most two buckets of the same length, so one of them holds at least half of its posts.
    bucket_counts = posts.groupBy(
        "text_key", time_bucket("created_at", period_seconds)
    ).count()
    candidate_keys = (
        bucket_counts.filter(2 * col("count") >= min_authors)
        .select("text_key")
        .distinct()
    )
    candidate_posts = join_lookup(posts, candidate_keys, "text_key", "semi")

    totals = candidate_posts.groupBy("text_key").agg(
        count("*").alias("post_count"), count_distinct("user_id").alias("author_count")
    )
    campaigns = _find_peak_windows(candidate_posts, period_seconds, min_authors).join(
        totals, "text_key"
    )
    texts = archive.filter(is_eligible).select(
        text, fingerprint(text).alias("text_key")
    )
    return join_lookup(texts, campaigns, "text_key").drop("text_key").distinct()


def _extract_repost_quotes(archive: DataFrame) -> DataFrame:
    """Extract each post snapshot's source `account` and, for reposts, its quote metadata, dropping the text."""
    text = col("quoted_text")
    has_source = isnotnull("source")
    is_truncated = text.endswith(ELLIPSIS)
    prefix_length = F.length(text) - 1
    quote = struct(
        when(is_truncated, _prefix_key(text, prefix_length))
        .otherwise(_full_text_key(text))
        .alias("key"),
        when(is_truncated, prefix_length).alias("cut"),
        when(~is_truncated, octet_length(text)).alias("whole_size"),
    )
    return (
        archive.withColumn(
            "source",
            when(
                col("full_text").startswith(REPOST_PREFIX), repost_source("full_text")
            ),
        )
        .withColumn("account", coalesce("source", lower("user.screen_name")))
        .withColumn("quoted_text", when(has_source, repost_quote("full_text")))
        .select(
            "id",
            "fetched_at",
            "account",
            when(has_source, struct("created_at", *author_columns("user_id"))).alias(
                "repost"
            ),
            when(has_source, quote).alias("quote"),
        )
    )


def _get_candidate_originals(archive: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return non-repost snapshots, with the keys that a quote could match in `messages`.

    Keys are generated only for the quote lengths observed for the post's account, so most posts get none.
    """
    text = col("full_text")
    byte_length = octet_length("full_text")
    account_stats = (
        snapshots.groupBy("account")
        .agg(
            collect_set("quote.cut").alias("cuts"),
            collect_set("quote.whole_size").alias("whole_sizes"),
            count_if(isnull("quote")).alias("posts"),
        )
        .filter((size("cuts") + size("whole_sizes") > 0) | (col("posts") > COLD_ROWS))
    )
    posts = archive.select(
        "id", "fetched_at", text, lower("user.screen_name").alias("account")
    ).dropna()
    prefix_keys = transform(
        F.filter("cuts", lambda n: n <= byte_length), lambda n: _prefix_key(text, n)
    )
    all_keys = array_append(prefix_keys, _full_text_key(text))
    message_keys = when(array_contains("whole_sizes", byte_length), all_keys).otherwise(
        prefix_keys
    )
    return (
        join_skewed(posts.filter(~is_repost(text)), account_stats, "account", "posts")
        .filter(
            (array_min("cuts") <= byte_length)
            | array_contains("whole_sizes", byte_length)
        )
        .select("id", "fetched_at", message_keys.alias("messages"))
    )


def _full_text_key(text: Column) -> Column:
    return fingerprint(concat("account", lit(" says "), text))


def _prefix_key(text: Column, length: Column) -> Column:
    return fingerprint(concat("account", lit(" starts "), left(text, length)))


def _find_peak_windows(
    posts: DataFrame, period_seconds: int, min_authors: int
) -> DataFrame:
    """Return each text's peak author count and the start of the earliest window that reaches it.

    Only windows that start at one of the text's posts and have at least `min_authors` authors are considered.
    """
    deltas = _compute_author_count_deltas(posts, period_seconds)
    earliest_peak = max_by("micros", struct("authors", -col("micros")))
    return (
        add_running_aggregate(
            deltas, "authors", F.sum, "change", by=["text_key"], order=["micros"]
        )
        .filter(col("opens_period") & (col("authors") >= min_authors))
        .groupBy("text_key")
        .agg(
            F.max("authors").alias("peak_authors"),
            timestamp_micros(earliest_peak).alias("peak_start"),
        )
    )


def _compute_author_count_deltas(posts: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the `change` in the sliding window's author count per text and window start time.

    An author counts toward every window starting at, or up to `period_seconds` before, one of their posts.
    Their posts in each bucket of that length are merged into one interval, clipped to not overlap the previous one.
    """
    micros = unix_micros("created_at")
    previous_end = lag("leaves").over(
        Window.partitionBy("text_key", "user_id").orderBy("leaves")
    )
    boundary_events = stack(lit(2), "enters", lit(1), "leaves", lit(-1))
    deltas = (
        posts.groupBy("text_key", "user_id", time_bucket("created_at", period_seconds))
        .agg(
            (F.min(micros) - period_seconds * MICROS_PER_SECOND).alias("enters"),
            (F.max(micros) + 1).alias("leaves"),
        )
        .withColumn("enters", greatest("enters", previous_end))
        .select("text_key", boundary_events.alias("micros", "change"))
    )
    window_starts = posts.select(
        "text_key", micros.alias("micros"), lit(0).alias("change")
    )
    return (
        deltas.unionByName(window_starts)
        .groupBy("text_key", "micros")
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") == 0).alias("opens_period"),
        )
    )
