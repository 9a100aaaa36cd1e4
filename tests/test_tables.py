"""Test tables, changelogs and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from spreadwatch.schemas import PRICE_KEY, PRICES, RAW_TICKS, TableSpec
from spreadwatch.sources import files, scratch
from spreadwatch.sources.changelog import Changelog
from spreadwatch.sources.lake import Lake
from tests.support.compare import values
from tests.support.rows import at, make_dataframe, raw_row, ticker_row

MONDAY = "2024-01-01 12:00"
TUESDAY = "2024-01-02 05:00"


def read_close_prices(table, **filters) -> list:
    return values(table.read(**filters), "close_price")


def test_unwritten_table_is_empty_with_expected_schema(spark, tmp_path):
    df = Lake(spark, str(tmp_path / "nowhere")).prices.read()
    assert df.dtypes == list(PRICES.columns.items())
    assert df.isEmpty()


def test_insert_new_appends_new_keys_without_modifying_seed_file(spark, lake_of):
    lake = lake_of(prices=[ticker_row(MONDAY, 1)])
    seed_file = Path(lake.root, "prices.parquet")
    original_bytes = seed_file.read_bytes()
    incoming_df = make_dataframe(
        spark, PRICES, [ticker_row(MONDAY, 2), ticker_row(TUESDAY, 3)]
    )

    assert lake.prices.insert_new(incoming_df, PRICE_KEY) == 1
    assert lake.prices.insert_new(incoming_df, PRICE_KEY) == 0
    assert read_close_prices(lake.prices) == [1, 3]
    assert values(lake.prices.read_written(), "close_price") == [3]
    assert seed_file.read_bytes() == original_bytes


def test_filtered_read_prunes_date_partitions(spark, lake_of):
    table = lake_of().prices
    table.append(
        make_dataframe(
            spark,
            PRICES,
            [ticker_row(MONDAY, 1), ticker_row("04:00", 2), ticker_row(TUESDAY, 3)],
        )
    )

    assert read_close_prices(table, since=at(TUESDAY)) == [3]
    assert read_close_prices(table, days=[date(2024, 1, 1)]) == [1]
    assert read_close_prices(table, days=[]) == []
    for path in Path(table.path).glob("*/event_date=2024-01-01/*.parquet"):
        path.write_text("spoiled on purpose")
    assert read_close_prices(table, since=at("04:00")) == [2, 3]


def test_rewrite_replaces_only_affected_partitions_without_deleting_files(
    spark, lake_of
):
    lake = lake_of(prices=[ticker_row(MONDAY, 1), ticker_row(TUESDAY, 2)])
    table = lake.prices
    table.append(
        make_dataframe(spark, PRICES, [ticker_row(MONDAY, 3), ticker_row(TUESDAY, 4)])
    )
    original_files = set(Path(lake.root).rglob("*.parquet"))
    snapshot_df = table.read()

    table.rewrite(make_dataframe(spark, PRICES, [ticker_row(TUESDAY, 5)]))
    table.append(make_dataframe(spark, PRICES, [ticker_row(TUESDAY, 6)]))

    assert read_close_prices(table) == [1, 3, 5, 6]
    assert values(snapshot_df, "close_price") == [1, 2, 3, 4]
    assert original_files < set(Path(lake.root).rglob("*.parquet"))


def test_uncommitted_rewrite_is_not_visible_to_readers(spark, lake_of):
    table = lake_of(prices=[ticker_row(MONDAY, 1)]).prices
    table.rewrite(make_dataframe(spark, PRICES, [ticker_row(MONDAY, 2)]))
    Path(table.path, "000000-rewritten", "_SUCCESS").unlink()
    assert read_close_prices(table) == [1]

    table.rewrite(make_dataframe(spark, PRICES, [ticker_row(MONDAY, 3)]))
    assert read_close_prices(table) == [3]


def test_child_lake_reads_parent_without_modifying_it(spark, lake_of, tmp_path):
    parent = lake_of(prices=[ticker_row(MONDAY, 1)])
    parent.prices.append(make_dataframe(spark, PRICES, [ticker_row(TUESDAY, 2)]))
    child = Lake(spark, str(tmp_path), parent)
    child.prices.rewrite(make_dataframe(spark, PRICES, [ticker_row(MONDAY, 3)]))

    assert read_close_prices(child.prices) == [2, 3]
    assert read_close_prices(parent.prices) == [1, 2]


def test_row_with_null_timestamp_is_retained(spark, lake_of):
    table = lake_of().raw
    table.append(
        make_dataframe(
            spark, RAW_TICKS, [raw_row(1, "other", MONDAY, {}, ingested_at=None)]
        )
    )
    assert values(table.read(), "id", "ingested_at") == [(1, None)]


def test_changelog_returns_latest_version_before_and_after_compaction(spark, lake_of):
    spec = TableSpec("scores", {"name": "string", "score": "int"}, key=("name",))
    changelog = Changelog(lake_of(), spec)
    for batch_id, rows in ((0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 2)])):
        changelog.upsert(spark.createDataFrame(rows, spec.ddl), batch_id)
    assert values(changelog.read(), "name", "score") == [("a", 2), ("b", 1)]

    assert changelog.compact() == 2
    changelog.upsert(spark.createDataFrame([("b", 3)], spec.ddl), 2)
    assert values(changelog.read(), "name", "score") == [("a", 2), ("b", 3)]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_folder_is_under_configured_checkpoint_directory():
    session = make_stub_session("yarn", "hdfs:///shared/")
    first_path, second_path = (
        scratch.scratch_folder(session, "step") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/step-") and first_path != second_path


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(make_stub_session("yarn", None), "step")


def test_temporary_folder_is_deleted_without_affecting_siblings(spark):
    sibling_dir = scratch.scratch_folder(spark, "test")
    files.make_folder(spark, sibling_dir)
    with scratch.temporary_folder(spark, "test") as temp_dir:
        files.make_folder(spark, f"{temp_dir}/inner")
    assert files.exists(spark, sibling_dir) and not files.exists(spark, temp_dir)


def test_materialized_rows_are_computed_once(spark):
    df = scratch.materialize(
        spark.range(3).select(current_timestamp().alias("now")), "test"
    )
    assert df.select("now").collect() == df.select("now").collect()
