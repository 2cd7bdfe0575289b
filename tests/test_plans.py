"""Plan checks: relational queries stay inside the JVM and read only the columns they need."""

from tessera.plans import sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_relational_queries(spark, small_root):
    for fn in (sales.category_monthly_units, sales.top_shops_by_units, sales.monthly_panel_completion):
        plan = _plan(fn(spark, small_root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(sales.shop_monthly_units_raw(spark, small_root))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert sorted(schema.split(",")) == ["date_block_num:int", "item_cnt_day:double", "shop_id:bigint"]
