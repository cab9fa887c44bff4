"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from shiprisk.plans import  warehouse, warehouse_sql
from tests.oracle import check


@pytest.mark.parametrize("name,keys", [("seller_history_features", ["order_id"]),
                                       ("category_history_features", ["order_id"]),
                                       ("basket_summary", ["order_id"])])
def test_odd_tables(spark, name, keys):
    from tests.conftest import data_root
    odd = f"{data_root()}/odd"
    check(getattr(warehouse, name)(spark, odd), odd, getattr(warehouse_sql, name.upper() + "_SQL"), keys)
