"""The star built without broadcasts, with low thresholds for splitting hot keys, equals the reference rows."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir
from tierhouse.operators import left_lookup
from tierhouse.plans import gold, quality
from tierhouse.plans.reference_sql import reference_sql

SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def shuffled(spark):
    before = {k: spark.conf.get(k, None) for k in SHUFFLED}
    for k, v in SHUFFLED.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name, job", [
    ("gold_fact_sales", gold.gold_fact_sales),
    ("gold_dim_customers", gold.gold_dim_customers),
    ("chk_orphan_sales_product", quality.chk_orphan_sales_product),
    ("chk_fact_connectivity", quality.chk_fact_connectivity),
])
def test_without_broadcast(spark, shuffled, name, job):
    folder = data_dir("odd")
    cols, expected = rows_of_duck(duck(folder), reference_sql()[name])
    got = rows_of_spark(job(spark, folder))
    assert got == expected, diff(got, expected)


def test_hot_key_is_split(spark, shuffled):
    big = spark.range(60_000).selectExpr("if(id % 2 = 0, 1, id) AS k", "uuid() AS v").repartition(16)
    small = spark.range(2000).selectExpr("id AS sk", "id AS name")
    joined = left_lookup(big, small, "k", "sk")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
