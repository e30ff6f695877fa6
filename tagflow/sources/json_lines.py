"""Strict parsing of JSON Lines archives: each line is parsed into a typed post or rejected with a reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    format_string,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from tagflow.schemas import POST, build_schema

# Read the timestamp as a string and validate it separately, since Spark also accepts bare dates and numbers.
_POST_JSON_SCHEMA = build_schema(
    **{field.name: field.dataType for field in POST} | {"created_at": StringType()}
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_BASIC_TIMESTAMP_PATTERN = (
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?:\d\d)?)\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as unparsed lines. `line_id` is unique but not consecutive."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("json_text"),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `json_text` into the post columns and add a rejection `reason`, which is null for valid lines.

    Reasons, in order of precedence: "blank"; "malformed" (not exactly one JSON object); "bad_value" (a value does
    not fit its type; it is never silently wrapped or nulled); "no_id". Only rejected lines keep their `json_text`.
    """
    text = col("json_text")
    # Wrap in a generator so each line is parsed once; a plain column would be re-parsed by every filter.
    parsed_df = lines_df.withColumn(
        "parsed", explode(array(_parse_with_sentinels(text, _POST_JSON_SCHEMA)))
    )
    post = get("parsed.values", 1)
    created_at = _parse_iso_timestamp(post["created_at"])
    matches_schema = (
        _has_intact_sentinels(col("parsed"), col("parsed.values.id"), xxhash64(text))
        & post.isNotNull()
    )
    has_invalid_timestamp = post["created_at"].isNotNull() & created_at.isNull()
    reason = (
        when(
            matches_schema,
            when(has_invalid_timestamp, "bad_value").when(post["id"].isNull(), "no_id"),
        )
        .when(text.isNull() | text.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(_is_single_json_object(text), "bad_value")
        .otherwise("malformed")
    )
    fields = {name: post[name] for name in POST.names} | {"created_at": created_at}
    validated_df = parsed_df.withColumns({"reason": reason, **fields}).drop("parsed")
    return validated_df.withColumn("json_text", when(col("reason").isNotNull(), text))


def get_valid_posts(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid lines from `validate_lines` as nested posts. With `strict`, any invalid line fails the job."""
    is_valid = col("reason").isNull()
    if strict:
        message = format_string(
            "line %d of %s is rejected: %s", "line_id", "file_name", "reason"
        )
        is_valid = assert_true(is_valid, message).isNull()
    return validated_df.filter(is_valid).select("line_id", *POST.names)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `validate_lines`, with their original text and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "line_id", "file_name", "reason", "json_text"
    )


def write_quarantine(validated_df: DataFrame, path: str) -> None:
    """Append the lines rejected by `validate_lines` to a quarantine folder, so they can be fixed and reloaded."""
    get_rejected_lines(validated_df).hint("rebalance").write.mode("append").parquet(
        path
    )


def _build_sentinel(text: Column) -> Column:
    return concat(lit('{"id":'), xxhash64(text).cast("string"), lit("}"))


def _parse_with_sentinels(text: Column, element_type: DataType) -> Column:
    """Parse the line as a JSON array element between two sentinels derived from the line's hash.

    Spark's parser stops after one JSON value and ignores trailing content. The array parses as one element
    between the two sentinels only if the line contains exactly one value.
    """
    document = concat(
        lit('{"values":['),
        concat_ws(",", _build_sentinel(text), text, _build_sentinel(text)),
        lit("]}"),
    )
    return from_json(
        document,
        build_schema(values=ArrayType(element_type), failure=StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _has_intact_sentinels(parsed: Column, elements: Column, sentinel: Column) -> Column:
    has_sentinels = (get(elements, 0) == sentinel) & (get(elements, 2) == sentinel)
    return parsed["failure"].isNull() & (size(elements) == 3) & has_sentinels


def _is_single_json_object(text: Column) -> Column:
    def is_single_value(parsed: Column) -> Column:
        return _has_intact_sentinels(parsed, parsed["values"], _build_sentinel(text))

    return text.rlike(r"\A[ \t\r\n]*\{") & exists(
        array(_parse_with_sentinels(text, StringType())), is_single_value
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset, normalizing decimal commas and missing seconds for Spark's cast."""
    normalized = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    timestamp = coalesce(
        text.try_cast("timestamp_ltz"), normalized.try_cast("timestamp_ltz")
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp).when(
        text.rlike(_BASIC_TIMESTAMP_PATTERN), _parse_basic_timestamp(text)
    )


def _parse_basic_timestamp(text: Column) -> Column:
    """The form without separators, such as 20240101T101500Z."""
    extended = regexp_replace(
        translate(text, ",", "."), _BASIC_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7"
    )
    return regexp_replace(extended, r":(?!\d)", ":00").try_cast("timestamp_ltz")
