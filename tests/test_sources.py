"""Tests for export readers, the versioned store and CSV I/O."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from larder.sources import store as store_module
from larder.sources.delimited import read_csv, write_csv
from larder.sources.exports import (
    ADDRESSES,
    GAZETTEER,
    Exports,
    SchemaError,
    read_export,
)
from larder.sources.store import Store, Table, partition_by_day, partition_by_hash
from tests.compare import assert_same_rows
from tests.samples import EDGE_CASE_STRINGS, make_address, place, table, write_file
from tests.scale import measured_traffic

PRICES = Table("prices", {"product": "string", "price": "double"}, key=("product",))
NOTES = Table("notes", {"note": "string"})


def write_prices(store: Store, *prices: tuple) -> None:
    update = store.update()
    update.write(PRICES, table(store.spark, PRICES.schema, prices))
    update.commit()


def test_invalid_export_reports_all_schema_errors(spark, tmp_path):
    pq.write_table(pa.table({"customer_id": [1.5]}), tmp_path / "part.parquet")
    with pytest.raises(
        SchemaError,
        match="customer_id is double, expected bigint; location_id is missing",
    ):
        read_export(spark, ADDRESSES, str(tmp_path))


def test_read_export_widens_types_and_ignores_extra_columns(spark, tmp_path):
    columns = {
        "extra": ["x"],
        "location_id": pa.array([2], pa.int16()),
        "customer_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "part.parquet")
    df = read_export(spark, ADDRESSES, str(tmp_path))
    assert df.dtypes == list(ADDRESSES.columns.items())
    assert_same_rows(df.collect(), [(1, 2)])


def test_missing_arrival_time_defaults_to_file_modification_time(spark, tmp_path):
    path = tmp_path / "part.parquet"
    write_file(path, GAZETTEER, [place(1)])
    pq.write_table(pq.read_table(path).drop_columns("arrived_at"), path)
    mtime = datetime(2024, 5, 6, 7, tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    assert read_export(spark, GAZETTEER, str(path)).first().arrived_at == datetime(
        2024, 5, 6, 7
    )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def compute_fingerprint() -> str:
        return Exports(spark, {ADDRESSES: str(folder)}).fingerprint([ADDRESSES])

    folder = tmp_path / "100% of the addresses"
    write_file(folder / "0.parquet", ADDRESSES, [make_address(1, 2)])
    initial_fingerprint = compute_fingerprint()
    os.utime(folder, (0, 0))
    assert compute_fingerprint() == initial_fingerprint
    write_file(folder / "0.parquet", ADDRESSES, [make_address(1, 3)])
    assert compute_fingerprint() != initial_fingerprint


def test_update_is_invisible_until_commit_and_preserves_earlier_versions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    write_prices(store, ("milk", 1.0), ("eggs", 2.0))
    update = store.update("raise")
    update.write(PRICES, table(spark, PRICES.schema, [("milk", None)]))
    assert_same_rows(
        Store(spark, store.path)[PRICES].collect(), [("milk", 1.0), ("eggs", 2.0)]
    )
    update.commit()
    assert_same_rows(
        Store(spark, store.path)[PRICES].collect(), [("milk", None), ("eggs", 2.0)]
    )
    assert_same_rows(
        Store(spark, store.path, version=1)[PRICES].collect(),
        [("milk", 1.0), ("eggs", 2.0)],
    )


def test_retry_keeps_completed_tables_and_rewrites_failed_table(spark, tmp_path):
    first_attempt = Store(spark, str(tmp_path)).update("load")
    first_attempt.write(NOTES, table(spark, NOTES.schema, [("first attempt",)]))
    failing_df = spark.range(0, 4, numPartitions=4).select(
        col("id").cast("string").alias("product"),
        when(col("id") == 3, raise_error("disk full")).otherwise(1.0).alias("price"),
    )
    with pytest.raises(Exception, match="disk full"):
        first_attempt.write(PRICES, failing_df)

    store = Store(spark, str(tmp_path))
    second_attempt = store.update("load")
    second_attempt.write(NOTES, table(spark, NOTES.schema, [("second attempt",)]))
    second_attempt.write(PRICES, table(spark, PRICES.schema, [("milk", 1.0)]))
    second_attempt.commit()
    assert_same_rows(store[NOTES].collect(), [("first attempt",)])
    assert_same_rows(store[PRICES].collect(), [("milk", 1.0)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_update, second_update = (
        Store(spark, str(tmp_path)).update(name) for name in ("one", "other")
    )
    first_update.commit({"writer": "one"})
    with pytest.raises(FileExistsError):
        second_update.commit({"writer": "other"})
    assert Store(spark, str(tmp_path)).mark("writer") == "one"


def test_compaction_limits_number_of_data_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    expected = {f"product {n}": 0.0 for n in range(20)}
    write_prices(store, *expected.items())
    for step in range(1, 7):
        changes = {"product 0": float(step), f"product {18 + step}": -float(step)}
        write_prices(store, *changes.items())
        expected |= changes
    assert_same_rows(store[PRICES].collect(), expected.items())
    assert len({os.path.dirname(path) for path in store[PRICES].inputFiles()}) <= 3


@pytest.mark.parametrize("part", [partition_by_day("day"), partition_by_hash("id")])
def test_small_batch_reads_only_affected_partitions(spark, tmp_path, part):
    sales = Table(
        "sales", {"id": "bigint", "day": "date", "amount": "int"}, ("id", "day"), part
    )
    history_df = spark.range(0, 1_000_000, numPartitions=2).selectExpr(
        "id", "date_from_unix_date(id % 700) AS day"
    )
    batch_df = history_df.filter("id = 77")
    store = Store(spark, str(tmp_path))
    for amount, df in enumerate([history_df, batch_df]):
        update = store.update()
        update.write(sales, df.withColumn("amount", lit(amount)))
        update.commit()
    pruned_df = store.around(sales, batch_df)
    with measured_traffic(spark) as metrics:
        assert [row.amount for row in pruned_df.collect() if row.id == 77] == [1]
    assert sum(metrics.read) < 100_000


def test_expire_invalidates_old_versions_and_returns_only_unreferenced_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 1)
    store = Store(spark, str(tmp_path))
    for price in (1.0, 2.0, 3.0, 4.0):
        write_prices(store, ("milk", price))
    unreferenced = store.expire(keep=2)
    retained = [Store(spark, store.path, version) for version in (3, 4)]
    with pytest.raises(LookupError, match="expired"):
        Store(spark, store.path, version=2)
    live_files = [
        path
        for snapshot in retained
        for path in snapshot[PRICES].inputFiles()
        + snapshot.changes(PRICES).inputFiles()
    ]
    assert len(unreferenced) == 3 and not any(
        folder in path for folder in unreferenced for path in live_files
    )
    assert (
        store.expire(keep=3) == unreferenced
        and retained[0][PRICES].first().price == 3.0
    )


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    schema = "text string, number double, day date, last string"
    rows = [
        (text, 0.1 + 0.2, date(2024, 2, 29), text)
        for text in [None, *EDGE_CASE_STRINGS]
    ]
    rows += [
        (None, number, None, None)
        for number in (None, math.nan, math.inf, -math.inf, 5e-324)
    ]
    rows += [
        ("", None, day, "")
        for day in (date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31))
    ]
    assert write_csv(table(spark, schema, rows), f"{tmp_path}/rows") == len(rows)
    assert_same_rows(read_csv(spark, schema, f"{tmp_path}/rows").collect(), rows)
