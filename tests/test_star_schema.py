"""Keys of the star schema."""

from pyspark.sql import functions as F

from conftest import data_dir
from millrace.plans.layers import model, new_warehouse
from millrace.plans.star_schema import DIMENSIONS, write_star_schema


def test_every_key_finds_exactly_one_member(spark):
    m, warehouse = model(spark, data_dir("odd")), new_warehouse(spark)
    write_star_schema(m, warehouse)
    sales = warehouse.read("gold", "fct_sales")
    assert sales.count() == m.fct_order_items.count()
    for table, key in DIMENSIONS.items():
        members = warehouse.read("gold", table)
        assert members.count() == members.select(key).distinct().count()
        assert members.where(F.col(key) == "unknown").count() == 1
        assert sales.join(members, key, "left_anti").count() == 0
        assert sales.where(F.col(key) == "unknown").count() > 0
