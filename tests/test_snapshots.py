"""Monthly snapshots, on few orders made up for these tests."""

from datetime import datetime

from shopseg.operators import rfms
from shopseg.sources import ShopTables
from shopseg.sources.tables import SCHEMAS


def _tables(spark) -> ShopTables:
    bought = [("o1", "c1", datetime(2017, 1, 5)), ("o2", "c2", datetime(2017, 2, 1)), ("o3", "c3", datetime(2017, 3, 9)), ("o4", "gone", datetime(2017, 1, 7))]
    orders = [(o, c, "delivered", at, None, None, None, at) for o, c, at in bought]
    customers = [("c1", "p1", "1", "a", "x"), ("c2", "p1", "2", "b", "y"), ("c3", "p2", "3", "c", "z")]
    rows = {"shop_orders": orders, "shop_customers": customers}
    return ShopTables(*[spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()])


def test_snapshots_move_each_order_once(spark):
    found = rfms.monthly_rfms_snapshots(_tables(spark))
    got = {(r.snapshot_month.month, r.customer_unique_id): (r.recency, r.frequency) for r in found.collect()}
    assert got == {
        (2, "p1"): (0, 2), (3, "p1"): (0, 2), (4, "p1"): (36, 2), (4, "p2"): (0, 1),
        (2, None): (25, 0), (3, None): (25, 0), (4, None): (61, 0),
    }
    # No shuffle after an order has been repeated for its months.
    persons = rfms.monthly_rfms_snapshots(_tables(spark), unknown=False)
    assert persons.count() == 4
    plan = persons._jdf.queryExecution().executedPlan().toString()
    shuffles = [x.split("hashpartitioning(")[1] for x in plan.splitlines() if "hashpartitioning(" in x]
    assert any(x.startswith("customer_unique_id") for x in shuffles)
    assert not any("snapshot_month" in x and "customer_unique_id" in x for x in shuffles)
