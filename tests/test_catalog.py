"""Tests for publishing the delivery zone as a catalog table and querying it with SQL."""

import pytest
from pyspark.sql.functions import lit

from tagflow.operators.flatten import add_calendar_columns
from tagflow.schemas import DELIVERY, LANDING
from tagflow.sources import catalog
from tagflow.sources.zones import write_delivery, write_landing
from tests.rows import to_multiset, list_data_files, make_df, make_landing_row


def make_delivery_df(spark, *hashtags):
    return add_calendar_columns(
        make_df(spark, [make_landing_row(1, hashtag) for hashtag in hashtags], LANDING)
    )


def test_publish_empty_delivery_creates_empty_table(spark, table, delivery):
    catalog.publish(spark, table, delivery)
    assert spark.table(table).schema == DELIVERY
    assert spark.table(table).isEmpty()


def test_republish_picks_up_new_files_partitions_and_columns(spark, table, delivery):
    write_delivery(make_delivery_df(spark, "007", "GRIPE"), delivery)
    catalog.publish(spark, table, delivery)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('team' = 'health')")
    initial_files = list_data_files(delivery)

    write_delivery(
        make_delivery_df(spark, "GRIPE", "A b/+=").withColumn("post_id", lit(5)),
        delivery,
    )
    catalog.publish(spark, table, delivery)

    expected = {("007", None): 1, ("GRIPE", None): 1, ("GRIPE", 5): 1, ("A b/+=", 5): 1}
    assert to_multiset(spark.table(table), "hashtag", "post_id") == expected
    assert to_multiset(catalog.list_hashtag_partitions(spark, table)) == {
        ("007",): 1,
        ("GRIPE",): 1,
        ("A b/+=",): 1,
    }
    assert ("team", "health") in to_multiset(spark.sql(f"SHOW TBLPROPERTIES {table}"))
    assert spark.catalog.getTable(table).tableType == "EXTERNAL"
    assert initial_files < list_data_files(delivery)


def test_publish_drops_stale_partitions_after_overwrite(spark, table, delivery):
    for hashtag in ("DENGUE", "GRIPE"):
        write_delivery(make_delivery_df(spark, hashtag), delivery, mode="overwrite")
        catalog.publish(spark, table, delivery)
    assert to_multiset(catalog.list_hashtag_partitions(spark, table)) == {("GRIPE",): 1}


def test_publish_rejects_existing_table_with_different_location(spark, table, delivery):
    catalog.publish(spark, table, delivery)
    with pytest.raises(ValueError, match="another folder"):
        catalog.publish(spark, table, f"{delivery}-other")


def test_schemas_are_merged_by_column_name(spark, landing):
    write_landing(spark.sql("SELECT 1 AS a, 2 AS b"), landing, files=1)
    write_landing(spark.sql("SELECT 30 AS c, 20 AS b, 10 AS a"), landing, files=1)
    assert to_multiset(
        catalog.read_with_merged_schema(spark, landing), "a", "b", "c"
    ) == {(1, 2, None): 1, (10, 20, 30): 1}


def test_type_conflict_error_includes_column_name(spark, landing):
    write_landing(
        spark.sql("SELECT 'a' AS post_text, 1 AS follower_count"), landing, files=1
    )
    write_landing(
        spark.sql("SELECT 'b' AS post_text, 1L AS follower_count"), landing, files=1
    )
    with pytest.raises(catalog.SchemaConflictError, match="column follower_count"):
        catalog.read_with_merged_schema(spark, landing)


def test_export_sql_uses_separate_directories_and_binds_parameters(
    spark, table, delivery, tmp_path
):
    write_delivery(make_delivery_df(spark, "GRIPE", "ASMA"), delivery)
    catalog.publish(spark, table, delivery)
    statement = f"SELECT hashtag FROM {table} WHERE hashtag = :hashtag"
    normal_path, injection_path = (
        catalog.export_sql(
            spark, statement, {"hashtag": hashtag}, str(tmp_path / "results")
        )
        for hashtag in ("GRIPE", "' OR '' = '")
    )
    assert to_multiset(spark.read.parquet(normal_path)) == {("GRIPE",): 1}
    assert spark.read.parquet(injection_path).isEmpty()
