"""Hot keys: results stay whole and exact when one key holds a large share of the rows.

The rows are made up for the tests.
"""

from pyspark.sql import functions as F

from tenant_exports.plans import payroll


def test_attribute_widening_with_a_candidate_holding_many_values(spark):
    cand = spark.createDataFrame([(1, "t"), (2, "t")], "id long, tenant string")
    eav = spark.range(0, 500).select(F.lit(1).cast("long").alias("entity_id"), F.lit("t").alias("tenant"),
                                     F.lit(5).alias("field_id"), F.col("id").cast("string").alias("field_value"))
    eav = eav.unionByName(spark.createDataFrame([(1, "t", 16, "a"), (1, "t", 16, "b"), (2, "t", 6, "x")],
                                                "entity_id long, tenant string, field_id int, field_value string"))
    out = payroll.candidate_payroll_attributes(cand, eav)
    counts = {r.candidate_id: r["count"] for r in out.groupBy("candidate_id").count().collect()}
    assert counts == {1: 1000, 2: 1}
    assert out.where("candidate_id = 1").select("ni_number").distinct().count() == 500
