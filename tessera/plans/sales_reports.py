"""Reports on the sales tables: revenue, merged shops, id ranges and the season.

Each report reduces the daily records to counts per key first, so joins with the
catalogue and the shop list see a few rows per key however often one is sold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profile import bootstrap_mean_ci
from tessera.plans.sales import CLEAN_SALES_SQL, clean_sales, validate_daily_sales
from tessera.session import checkpoint, new_run_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

PANELS = 10


def _one_value(spark: SparkSession, root: str, table: str, key: str, value: str) -> DataFrame:
    """A table's value for each key; a key listed twice has one, so joins never multiply records."""
    return read_table(spark, root, table).groupBy(key).agg(F.min(value).alias(value))


def sales_revenue_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units, revenue and records per year, shop and category, with subtotals and names, as a written table.

    Level 3 has a row for each year, shop and category, level 2 for each year and
    shop, level 1 for each year, and level 0 one for everything.
    """
    out = out or new_run_dir(spark, "sales_revenue")
    clean, quarantined = validate_daily_sales(read_table(spark, root, "daily_sales"))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    per_item = clean.groupBy(F.year("sale_date").alias("year"), "shop_id", "item_id").agg(
        F.sum("item_cnt_day").alias("units"), F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"),
        F.count(F.lit(1)).alias("records"))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", "records")]
    by = ["year", "shop_id", "item_category_id"]
    per_category = per_item.join(_one_value(spark, root, "catalog_items", "item_id", "item_category_id"), "item_id", "left").groupBy(*by).agg(*sums)
    levels = per_category.rollup(*by).agg((3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), *sums)
    named = (levels.join(_one_value(spark, root, "shop_list", "shop_id", "shop_name"), "shop_id", "left")
             .join(_one_value(spark, root, "item_groups", "item_category_id", "item_category_name"), "item_category_id", "left"))
    return write_table(named.select("level", "year", "shop_id", "shop_name", "item_category_id", "item_category_name",
                                    "units", "revenue", "records"), f"{out}/report")


SALES_REVENUE_REPORT_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
r AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, c.shop_id, i.item_category_id, item_cnt_day, item_price
      FROM clean c LEFT JOIN catalog_items i ON c.item_id = i.item_id),
g AS (SELECT CAST(3 - bit_count(grouping(year, shop_id, item_category_id)) AS INTEGER) AS level, year, shop_id, item_category_id,
             sum(item_cnt_day) AS units, sum(item_price * item_cnt_day) AS revenue, count(*) AS records
      FROM r GROUP BY ROLLUP (year, shop_id, item_category_id))
SELECT level, year, g.shop_id, shop_name, g.item_category_id, item_category_name, units, revenue, records
FROM g LEFT JOIN shop_list s ON g.shop_id = s.shop_id LEFT JOIN item_groups c ON g.item_category_id = c.item_category_id
"""


def shop_name_key(name: Column | str) -> Column:
    """A shop name's letters (with accents) and digits in lower case; null if it has none."""
    kept = F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")
    return F.when(kept.rlike(r"[\p{L}\p{Nd}]"), kept)


def merged_shop_monthly_units(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units per real shop and month: shops listed twice under similar names count as the one with the smallest id.

    The map from every shop_id, listed or only sold under, to its merged_id is
    written beside the result.
    """
    out = out or new_run_dir(spark, "merged_shops")
    monthly = checkpoint(clean_sales(spark, root).groupBy("shop_id", "date_block_num").agg(
        F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("records")))
    listed = read_table(spark, root, "shop_list").where("shop_id is not null").groupBy("shop_id").agg(F.min(shop_name_key("shop_name")).alias("_key"))
    first = listed.where("_key is not null").groupBy("_key").agg(F.min("shop_id").alias("_first"))
    merged = listed.join(first, "_key", "left").select("shop_id", F.coalesce("_first", "shop_id").alias("merged_id"), F.lit(True).alias("listed"))
    others = monthly.select("shop_id").distinct().join(listed, "shop_id", "left_anti").select(
        "shop_id", F.col("shop_id").alias("merged_id"), F.lit(False).alias("listed"))
    shops = write_table(merged.unionByName(others), f"{out}/shops")
    ids = shops.groupBy("merged_id").agg(F.count(F.when(F.col("listed"), 1)).alias("ids"))
    totals = monthly.join(shops, "shop_id").groupBy("merged_id", "date_block_num").agg(
        F.sum("units").alias("units"), F.sum("records").alias("records"))
    return totals.join(ids, "merged_id").select(F.col("merged_id").alias("shop_id"), "date_block_num", "ids", "units", "records")


MERGED_SHOP_MONTHLY_UNITS_SQL = rf"""
WITH clean AS ({CLEAN_SALES_SQL}),
k AS (SELECT shop_id, regexp_replace(lower(shop_name), '[^\p{{L}}\p{{M}}\p{{Nd}}]', '', 'g') AS name FROM shop_list),
m AS (SELECT shop_id, CASE WHEN regexp_matches(name, '[\p{{L}}\p{{Nd}}]') THEN min(shop_id) OVER (PARTITION BY name) ELSE shop_id END AS merged FROM k),
t AS (SELECT coalesce(m.merged, c.shop_id) AS shop_id, date_block_num, sum(item_cnt_day) AS units, count(*) AS records
      FROM clean c LEFT JOIN m ON c.shop_id = m.shop_id GROUP BY 1, 2)
SELECT shop_id, date_block_num, (SELECT count(*) FROM m WHERE merged = t.shop_id) AS ids, units, records FROM t
"""


def sales_id_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Ids, records and units of shops and of item categories in ten equal, left-closed id ranges each."""
    sold = checkpoint(clean_sales(spark, root).groupBy("shop_id", "item_id").agg(
        F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("records")))
    items = _one_value(spark, root, "catalog_items", "item_id", "item_category_id")
    parts = {"shop": sold.withColumn("id", F.col("shop_id")), "category": sold.join(items, "item_id").withColumn("id", F.col("item_category_id"))}
    per_id = reduce(DataFrame.unionByName, [
        p.where("id >= 0").groupBy("id").agg(F.sum("units").alias("units"), F.sum("records").alias("records")).withColumn("kind", F.lit(kind))
        for kind, p in parts.items()])
    widths = per_id.groupBy("kind").agg(F.greatest(F.ceil(F.max("id") / PANELS), F.lit(1)).cast("long").alias("w"))
    panels = spark.range(PANELS).select(F.col("id").cast("int").alias("panel"), F.explode(F.array(*map(F.lit, parts))).alias("kind"))
    panels = panels.join(F.broadcast(widths), "kind", "left").withColumn("w", F.coalesce("w", F.lit(1).cast("long")))
    placed = per_id.join(F.broadcast(widths), "kind").withColumn("panel", F.least(F.floor(F.col("id") / F.col("w")), F.lit(PANELS - 1)).cast("int"))
    found = placed.groupBy("kind", "panel").agg(F.count(F.lit(1)).alias("ids"), F.sum("records").alias("records"), F.sum("units").alias("units"))
    lo = F.col("panel") * F.col("w")
    return panels.join(found, ["kind", "panel"], "left").fillna(0, ["ids", "records", "units"]).select(
        "kind", "panel", lo.alias("lo"), (lo + F.col("w")).alias("hi"), "ids", "records", "units")


SALES_ID_RANGES_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
x AS (SELECT 'shop' AS kind, shop_id AS id, item_cnt_day FROM clean WHERE shop_id >= 0
      UNION ALL SELECT 'category', item_category_id, item_cnt_day FROM clean JOIN catalog_items USING (item_id) WHERE item_category_id >= 0),
w AS (SELECT kind, greatest(CAST(ceil(max(id) / 10.0) AS BIGINT), 1) AS w FROM x GROUP BY kind),
p AS (SELECT k.kind, CAST(r.panel AS INTEGER) AS panel, coalesce(w.w, 1) AS w
      FROM (SELECT unnest(['shop', 'category']) AS kind) k CROSS JOIN (SELECT unnest(range(10)) AS panel) r LEFT JOIN w ON k.kind = w.kind)
SELECT p.kind, panel, panel * w AS lo, panel * w + w AS hi, count(DISTINCT id) AS ids, count(id) AS records, coalesce(sum(item_cnt_day), 0) AS units
FROM p LEFT JOIN x ON p.kind = x.kind AND p.panel = least(x.id // p.w, 9) GROUP BY ALL
"""


def category_month_mean_units(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per sale record for each item category and calendar month, with a 95% bootstrap interval."""
    counts = clean_sales(spark, root).groupBy("item_id", F.month("sale_date").alias("month"), "item_cnt_day").agg(F.count(F.lit(1)).alias("records"))
    items = _one_value(spark, root, "catalog_items", "item_id", "item_category_id")
    found = bootstrap_mean_ci(counts.join(items, "item_id"), "item_cnt_day", ["item_category_id", "month"], rows="records")
    return found.withColumnRenamed("rate", "mean_units")
