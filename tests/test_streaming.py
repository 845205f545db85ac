"""Test that streaming jobs restart without data loss or duplicates and handle out-of-order rows."""

from __future__ import annotations

import re
from contextlib import closing
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from larder.graph.model import CUSTOMER, LOCATED_AT
from larder.queries.catalog import catalog
from larder.sources.exports import ADDRESSES, FACTS, Exports
from larder.sources.files import hadoop_path
from larder.sources.store import Store, StoreTransaction
from larder.streaming.backfill import BatchConfig, backfill
from larder.streaming.counts import DAILY_COUNTS, daily_edges_job
from larder.streaming.graph import customers_job, homes_job
from larder.streaming.networks import NETWORKS, networks_job
from larder.streaming.runner import read_stream
from tests.compare import assert_same_rows
from tests.samples import make_address, make_fact, make_resale, table, write_file


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a facts file, runs a job on all pending input, and returns its store."""

    def write_and_process(job_factory, *rows: dict) -> Store:
        store = Store(spark, f"{tmp_path}/store")
        write_file(tmp_path / "facts" / f"{store.version}.parquet", FACTS, rows)
        return job_factory(read_stream(spark, FACTS, f"{tmp_path}/facts")).catch_up(
            store
        )

    return write_and_process


def test_micro_batch_emits_only_changed_customers(deliver):
    deliver(customers_job, make_fact(1, hour=5, customer_name="Ada"), make_resale(1, 2))
    store = deliver(
        customers_job,
        make_fact(1, hour=4, customer_name="Older"),
        make_fact(2, customer_name="Bo"),
    )
    assert_same_rows(
        store.changes(CUSTOMER).select("customer_id", "customer_name").collect(),
        [(2, "Bo")],
    )
    assert_same_rows(
        store[CUSTOMER].select("customer_id", "customer_name").collect(),
        [(1, "Ada"), (2, "Bo")],
    )


def test_address_is_buffered_until_customer_arrives(spark, tmp_path, deliver):
    def build_job(facts_df):
        addresses_df = read_stream(spark, ADDRESSES, f"{tmp_path}/addresses")
        return homes_job(
            addresses_df, facts_df, table(spark, "location_id bigint", [(10,)])
        )

    write_file(
        tmp_path / "addresses" / "0.parquet",
        ADDRESSES,
        [make_address(1, 10), make_address(2, 10), make_address(2, 99)],
    )
    assert_same_rows(deliver(build_job, make_fact(1))[LOCATED_AT].collect(), [(1, 10)])
    assert_same_rows(
        deliver(build_job, make_resale(1, 2))[LOCATED_AT].collect(), [(1, 10), (2, 10)]
    )


def test_duplicate_address_adds_no_edge_when_batch_timestamp_decreases(
    spark, tmp_path, deliver, monkeypatch
):
    def build_job(facts_df):
        addresses_df = read_stream(spark, ADDRESSES, f"{tmp_path}/addresses")
        return homes_job(
            addresses_df, facts_df, table(spark, "location_id bigint", [(10,)])
        )

    write_file(tmp_path / "addresses" / "0.parquet", ADDRESSES, [make_address(1, 10)])
    store = deliver(build_job, make_fact(1))
    write_file(
        tmp_path / "addresses" / "1.parquet",
        ADDRESSES,
        [make_address(1, 10), make_address(2, 10)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(StoreTransaction, "commit")
        deliver(build_job, make_fact(1), make_fact(2))

    # Spark replays the uncommitted micro-batch from the start, using the timestamp in its offset log.
    offset_file = tmp_path / "store" / "streams" / "homes" / "offsets" / "1"
    backdated_log, replacement_count = re.subn(
        r'"batchTimestampMs":\d+', '"batchTimestampMs":1000', offset_file.read_text()
    )
    fs, path = hadoop_path(spark, str(offset_file))
    with closing(fs.create(path, True)) as output_stream:
        output_stream.write(backdated_log.encode())
    monkeypatch.setattr(
        Store, "update", lambda self, name: StoreTransaction(self, f"{name}-again")
    )
    build_job(read_stream(spark, FACTS, f"{tmp_path}/facts")).catch_up(store)
    assert replacement_count == 1 and sorted(store[LOCATED_AT].collect()) == [
        (1, 10),
        (2, 10),
    ]


def test_row_with_earlier_arrival_time_removes_edge_from_late_count(deliver):
    store = deliver(daily_edges_job, make_fact(1, arrived_at=datetime(2024, 1, 9)))
    assert store[DAILY_COUNTS].first()[2:] == (1, 1, 1)
    store = deliver(
        daily_edges_job, make_fact(1, arrived_at=datetime(2024, 1, 8, 23, 59))
    )
    assert store[DAILY_COUNTS].first()[2:] == (1, 2, 0)


def test_resale_merging_networks_relabels_members_outside_its_batch(deliver):
    deliver(
        networks_job,
        make_resale(1, 2),
        make_resale(5, 6),
        make_resale(6, 7),
        make_resale(9, 9),
    )
    store = deliver(networks_job, make_resale(6, 2))
    assert dict(store[NETWORKS].collect()) == {1: 1, 2: 1, 5: 1, 6: 1, 7: 1, 9: 9}


@pytest.mark.parametrize(
    ("batching", "batches"),
    [(BatchConfig(), 3), (BatchConfig(max_files=4, min_batches=1), 2)],
)
def test_backfill_streams_multi_file_export_in_place(
    spark, tmp_path, batching, batches
):
    for customer_id in range(6):
        write_file(
            tmp_path / "facts" / f"{customer_id}.parquet",
            FACTS,
            [make_fact(customer_id)],
        )
    exports = Exports(spark, {FACTS: f"{tmp_path}/facts"})
    store = backfill(
        customers_job, exports, [FACTS], Store(spark, f"{tmp_path}/store"), batching
    )
    assert (store.version, store[CUSTOMER].count()) == (batches, 6)
    assert not (tmp_path / "store" / "landing").exists()
