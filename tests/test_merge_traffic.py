"""Test that upserts into a store and subsequent reads shuffle only the affected rows."""

from __future__ import annotations

from larder.graph.load import load_graph
from larder.graph.model import PURCHASED
from larder.operators.upsert import with_stored_row
from larder.plans import sieve
from larder.plans.scratch import materialize
from larder.sources.exports import FACTS, Exports
from larder.sources.store import Store, Table
from larder.streaming.counts import BASKET_LINES, PAIR_COUNTS, bought_together_job
from tests.compare import assert_same_rows
from tests.samples import make_fact, table, write_exports
from tests.scale import measured_traffic

STOCK = Table("stock", {"id": "bigint", "amount": "bigint"}, key=("id",))


def commit(store: Store, target: Table, df) -> None:
    update = store.update()
    update.write(target, df)
    update.commit()


def test_read_does_not_shuffle_unchanged_rows(spark, as_if_large, tmp_path):
    store = Store(spark, str(tmp_path))
    commit(store, STOCK, spark.range(5_000).selectExpr("id", "1L AS amount"))
    commit(store, STOCK, spark.range(200).selectExpr("id", "2L AS amount"))
    with measured_traffic(spark) as metrics:
        rows = store[STOCK].collect()
    assert_same_rows(rows, [(key, 2 if key < 200 else 1) for key in range(5_000)])
    assert sum(metrics.shuffled) < 1_000


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    keys = [(None,), (7,), *((key,) for key in range(300))]
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        table(spark, "id int", keys), spark.range(50), ["id"], 50
    )
    assert_same_rows(candidates_df.union(unmatched_df).collect(), keys)
    assert unmatched_df.count() > 0 and unmatched_df.filter("id < 50").isEmpty()


def test_large_batch_shuffles_only_existing_keys(spark, as_if_large):
    stored_df = materialize(spark.range(20_000).selectExpr("id", "-id AS amount"))
    incoming_df = materialize(
        table(
            spark,
            "id bigint",
            [(None,), (19_999,), *((key,) for key in range(19_900, 25_000))],
        )
    )
    with measured_traffic(spark) as metrics:
        rows = (
            with_stored_row(incoming_df.coalesce(1), stored_df, ["id"])
            .select("id", "stored.amount")
            .collect()
        )
    assert_same_rows(rows, incoming_df.join(stored_df, "id", "left").collect())
    assert sum(metrics.shuffled) < 5_000


def test_batch_does_not_shuffle_unaffected_baskets_with_same_date(
    spark, as_if_large, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    basket_line_exprs = [
        "id AS customer_id",
        "'milk' AS product_id",
        "DATE'2024-01-01' AS purchase_date",
    ]
    commit(store, BASKET_LINES, spark.range(5_000).selectExpr(*basket_line_exprs))
    folder = write_exports(
        tmp_path, pricing_facts=[make_fact(customer, "tea") for customer in range(20)]
    )
    job = bought_together_job(Exports.in_folder(spark, folder)[FACTS])
    update = store.update()
    with measured_traffic(spark) as metrics:
        job.stage(update, job.stream)
    assert_same_rows(
        update[PAIR_COUNTS].drop("last_purchase_date").collect(), [("milk", "tea", 20)]
    )
    assert sum(metrics.shuffled) < 1_000


def test_incremental_load_does_not_shuffle_stored_graph(spark, as_if_large, tmp_path):
    initial_facts = [make_fact(i, quantity=1.0) for i in range(5_000)]
    next_facts = [make_fact(i, quantity=2.0) for i in range(4_950, 5_050)]
    folder = write_exports(
        tmp_path, pricing_facts=initial_facts, pricing_facts_next=next_facts
    )
    store = load_graph(
        Exports.in_folder(spark, folder), Store(spark, f"{tmp_path}/store"), [PURCHASED]
    )
    with measured_traffic(spark) as metrics:
        load_graph(Exports.in_folder(spark, folder, "_next"), store, [PURCHASED])
        assert dict(store[PURCHASED].groupBy("quantity").count().collect()) == {
            1.0: 4_950,
            2.0: 100,
        }
    assert sum(metrics.shuffled) < 1_000
