"""Looking up keys reads only the parts of a table that hold them."""

import pytest
from pyspark.sql import functions as F

from tremorcast.operators import keyed_store


@pytest.fixture()
def long_key_lists(spark):
    setting = "spark.sql.parquet.pushdown.inFilterThreshold"
    before = {name: spark.conf.get(name) for name in (setting, "spark.sql.adaptive.enabled")}
    spark.conf.set(setting, "10000")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _rows_read(frame):
    frame._jdf.collectToPython()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_many_keys_read_few_row_groups(spark, scratch_dir, long_key_lists):
    rows = spark.range(200_000).select(F.format_string("K%08d", "id").alias("rowkey"), F.rand(1).alias("value"))
    path = f"{scratch_dir}/store"
    writer = keyed_store.sorted_by_key(rows).write.options(**keyed_store.write_options(row_group_bytes=20_000))
    writer.option("parquet.page.size.row.check.min", "100").option("parquet.block.size.row.check.min", "100").parquet(path)
    table = spark.read.parquet(path)
    wanted = [f"K{i:08d}" for i in [*range(5000, 5600), 70_000, 199_999]]
    keys = spark.createDataFrame([(k,) for k in [*wanted, *wanted, "absent", None]], "name string")
    found = keyed_store.rows_of_keys(table, keys)
    assert sorted(r["rowkey"] for r in found.collect()) == wanted
    assert _rows_read(found) < 200_000 / 4
    joined = keyed_store.rows_of_keys(table, keys, max_keys=10)
    assert joined.columns == table.columns and sorted(joined.collect()) == sorted(found.collect())
    assert keyed_store.rows_of_keys(table, keys.limit(0)).count() == 0
