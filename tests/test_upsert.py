"""The current-orders table: folder order, re-merging and resuming do not change it."""

from helpers import assert_same_rows, rows
from orderlens.operators.normalize import normalize_orders
from orderlens.operators.order_state import merge_order_fields
from orderlens.plans.upsert import CurrentOrdersTable, folder_predicate, upsert_day_folders
from orderlens.sources import tables


def test_upsert_order_and_idempotence(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    orders = normalize_orders(tables.order_events(spark, base), keep_folder=True)
    folders = sorted((r.year, r.month, r.day) for r in orders.select("year", "month", "day").distinct().collect())
    expected = rows(merge_order_fields(orders).select(
        "orderId", "eventType", "userId", "total", "itemCount", "createdAt", "lastStoredAt"
    ))

    table = CurrentOrdersTable(spark, f"{scratch}/reversed")
    for chunk in [folders[i:i + 20] for i in range(0, len(folders), 20)][::-1]:
        table.merge(orders, chunk)
    table.merge(orders, folders[:10])
    assert_same_rows(rows(table.current()), expected)

    # A commit holds only the orders of its own folders, until the table is compacted.
    last = spark.read.parquet(f"{scratch}/reversed/state/version={table.latest_version()}")
    assert last.count() == orders.where(folder_predicate(folders[:10])).where("orderId IS NOT NULL").select("orderId").distinct().count()
    table.compact()
    assert len(CurrentOrdersTable(spark, f"{scratch}/reversed").live_versions()) == 1
    assert_same_rows(rows(CurrentOrdersTable(spark, f"{scratch}/reversed").current()), expected)
    assert CurrentOrdersTable(spark, f"{scratch}/reversed").merged_folders() == set(folders)

    # Stop after part of the folders, then resume: only the rest is merged.
    path = f"{scratch}/resumed"
    upsert_day_folders(spark, path, orders.where("month = 1"), folders_per_commit=2, compact_after=2)
    done = CurrentOrdersTable(spark, path).latest_version()
    assert_same_rows(rows(upsert_day_folders(spark, path, orders, folders_per_commit=30)), expected)
    assert CurrentOrdersTable(spark, path).latest_version() > done
    before = CurrentOrdersTable(spark, path).latest_version()
    upsert_day_folders(spark, path, orders, folders_per_commit=30)
    assert CurrentOrdersTable(spark, path).latest_version() == before


def test_upsert_of_an_empty_history(spark, data_dir, scratch):
    orders = normalize_orders(tables.order_events(spark, f"{data_dir}/sf0.001"), keep_folder=True).limit(0)
    empty = upsert_day_folders(spark, f"{scratch}/empty", orders)
    assert empty.columns == ["orderId", "eventType", "userId", "total", "itemCount", "createdAt", "lastStoredAt"]
    assert empty.isEmpty()
