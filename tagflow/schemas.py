"""Schemas for the archive, the landing zone and the delivery zone. All columns are nullable."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def rename_fields(schema: StructType, name_mapping: Mapping[str, str]) -> StructType:
    return build_schema(
        **{name_mapping.get(field.name, field.name): field.dataType for field in schema}
    )


AUTHOR = build_schema(
    id=LongType(),
    screen_name=StringType(),
    description=StringType(),
    location=StringType(),
    friends_count=IntegerType(),
    followers_count=IntegerType(),
    statuses_count=IntegerType(),
)
POST = build_schema(
    id=LongType(),
    created_at=TimestampType(),
    lang=StringType(),
    full_text=StringType(),
    user=AUTHOR,
)

# The archive has one snapshot row for each time a post was fetched.
RAW_POST = build_schema(POST, fetched_at=TimestampType())
POST_LINE = build_schema(
    line_id=LongType(), file_name=StringType(), json_text=StringType()
)
SEARCH_PAGE = build_schema(
    page_id=LongType(),
    search_id=LongType(),
    keyword=StringType(),
    run_date=DateType(),
    page_no=LongType(),
    posts=ArrayType(POST),
)
# A page with its posts pruned to their ids, which is enough to count and order them.
PAGE_OUTLINE = build_schema(
    page_id=LongType(),
    search_id=LongType(),
    page_no=LongType(),
    posts=ArrayType(build_schema(id=LongType())),
)
SEARCH_REQUEST = build_schema(
    request_id=LongType(), keyword=StringType(), lower_bound=StringType()
)

FLAT_POST = build_schema(
    user_id=LongType(),
    post_text=StringType(),
    created_date=DateType(),
    screen_name=StringType(),
    user_description=StringType(),
    user_location=StringType(),
    following_count=IntegerType(),
    follower_count=IntegerType(),
    user_post_count=IntegerType(),
)

# Landing has one row per post, searched hashtag and run. With no primary key, identical rows may be different posts.
LANDING = build_schema(FLAT_POST, hashtag=StringType())
LANDING_BY_RUN = build_schema(LANDING, run_date=DateType())
KEYED_LANDING = build_schema(build_schema(post_id=LongType()), LANDING)
KEYED_LANDING_BY_RUN = build_schema(KEYED_LANDING, run_date=DateType())

# Delivery is partitioned by hashtag, so that column comes last on read.
DELIVERY = build_schema(
    FLAT_POST,
    post_year=IntegerType(),
    post_month=IntegerType(),
    post_day=IntegerType(),
    hashtag=StringType(),
)
KEYED_DELIVERY = build_schema(
    build_schema(post_id=LongType()), DELIVERY, run_date=DateType()
)

# Names of the 13 delivery columns in Portuguese-language datasets and SQL.
PORTUGUESE_NAMES = {
    "user_id": "ID_USUARIO",
    "post_text": "TWEET",
    "created_date": "DATA_CRIACAO",
    "screen_name": "USUARIO",
    "user_description": "DESCRICAO_DO_USUARIO",
    "user_location": "LOCALIZACAO_DO_USUARIO",
    "following_count": "SEGUINDO",
    "follower_count": "SEGUIDORES",
    "user_post_count": "NUMERO_TOTAL_DE_TWEETS",
    "hashtag": "HASHTAG_PESQUISADA",
    "post_year": "ANO_DO_TWEET",
    "post_month": "MES_DO_TWEET",
    "post_day": "DIA_DO_TWEET",
}
ENGLISH_NAMES = {
    portuguese: english for english, portuguese in PORTUGUESE_NAMES.items()
}
