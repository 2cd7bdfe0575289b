"""Monthly shop x item sales: ingestion, merged monthly totals, panel and forecast.

The daily sales table is the largest input.  It is scanned, dealt by shop, item
and month, and reduced to monthly totals.  Later steps see one shop-item pair or
one forecast request at a time, so a hot shop or item is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import block_first_day, block_month, block_year, date_block, parse_date
from tessera.operators.panel import carry_forward, complete_panel, dense_codes
from tessera.operators.relational import join_per_key, key_audit, nearest_period, restrict_to_keys
from tessera.operators.ridge import fit_ridge_with_groups
from tessera.session import checkpoint, new_run_dir
from tessera.sources.monthly_store import KEY, MonthlySalesStore, monthly_totals
from tessera.sources.sinks import write_predictions, write_table
from tessera.sources.tables import read_table
from tessera.sources.validation import finite, split_valid

RAW_COLUMNS = ["date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]
CLEAN_COLUMNS = ["sale_date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]
LAST_BLOCK = 33
ANCHORS = [6, 18, 30]
WINDOW_STEPS = 4
WINDOW_MONTHS = [7, 8, 9, 10]

# Clean daily records in DuckDB SQL: the same validation as validate_daily_sales.
CLEAN_SALES_SQL = """
WITH parsed AS (
  SELECT *, coalesce(try_strptime(trim(date), '%d.%m.%Y'), try_strptime(trim(date), '%Y-%m-%d'))::DATE AS sale_date
  FROM daily_sales
)
SELECT DISTINCT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM parsed
WHERE sale_date IS NOT NULL
  AND date_block_num = 12 * (year(sale_date) - 2013) + month(sale_date) - 1
  AND shop_id IS NOT NULL AND item_id IS NOT NULL
  AND item_price IS NOT NULL AND NOT isnan(item_price) AND item_price > 0
  AND item_cnt_day IS NOT NULL AND NOT isnan(item_cnt_day)
"""


def split_daily_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with parsed dates, quarantined raw rows with a reason).

    Dates are trimmed and parsed as dd.MM.yyyy or yyyy-MM-dd to a real day;
    the month number must agree with the day; keys, a positive price and a
    count must be present (negative counts are returns).
    """
    # As the only element of a generated list, the date is parsed once for each row, not again in every check.
    parsed = raw.select("*", F.explode(F.array(parse_date("date", "dd.MM.yyyy", "yyyy-MM-dd"))).alias("sale_date"))
    checks = [
        ("unparseable date", F.col("sale_date").isNotNull()),
        ("month number disagrees with date", F.col("date_block_num") == date_block("sale_date")),
        ("missing shop", F.col("shop_id").isNotNull()),
        ("missing item", F.col("item_id").isNotNull()),
        ("missing price", finite(F.col("item_price"))),
        ("price not positive", F.col("item_price") > 0),
        ("missing count", finite(F.col("item_cnt_day"))),
    ]
    valid, quarantined = split_valid(parsed, checks)
    return valid.select(*CLEAN_COLUMNS), quarantined.select(*RAW_COLUMNS, "reason")


def validate_daily_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``split_daily_sales``, valid rows equal in all six parsed columns as one record."""
    valid, quarantined = split_daily_sales(raw)
    return valid.dropDuplicates(CLEAN_COLUMNS), quarantined


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """The clean records of the daily sales, dealt by shop, item and month.

    Dealt before anything is compared, each task deduplicates only its own share, and monthly totals need no
    further shuffle.  Otherwise each task would first look for repeats among all rows of its part of the file.
    """
    return validate_daily_sales(read_table(spark, root, "daily_sales").repartition(*KEY))[0]


INGEST_DAILY_SALES_SQL = CLEAN_SALES_SQL


def ingest_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate raw daily sales, write the quarantine and the clean table partitioned by month."""
    out = out or new_run_dir(spark, "daily_sales")
    clean, quarantined = validate_daily_sales(read_table(spark, root, "daily_sales"))
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    # Cluster output by month; adaptive execution splits a large month over several tasks
    # and merges small ones, so each month gets a few right-sized files.
    spread = clean.hint("rebalance", "date_block_num")
    return write_table(spread, f"{out}/clean", partition_by=["date_block_num"]).select(*CLEAN_COLUMNS)


def shop_monthly_units_raw(spark: SparkSession, root: str) -> DataFrame:
    """Units and rows per shop and month on the raw rows (repeats counted, month as given)."""
    raw = read_table(spark, root, "daily_sales")
    return raw.groupBy("shop_id", "date_block_num").agg(
        F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("records"))


SHOP_MONTHLY_UNITS_RAW_SQL = """
SELECT shop_id, date_block_num, sum(item_cnt_day) AS units, count(*) AS records
FROM daily_sales GROUP BY shop_id, date_block_num
"""


def top_shops_by_units(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n shops with most units over all clean records (ties: smaller shop id first)."""
    per_shop = clean_sales(spark, root).groupBy("shop_id").agg(F.sum("item_cnt_day").alias("units"))
    top = per_shop.orderBy(F.desc("units"), F.asc("shop_id")).limit(n)
    w = Window.orderBy(F.desc("units"), F.asc("shop_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "shop_id", "units")


TOP_SHOPS_BY_UNITS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
per_shop AS (SELECT shop_id, sum(item_cnt_day) AS units FROM clean GROUP BY shop_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, shop_id) AS INTEGER) AS rank, shop_id, units
FROM per_shop ORDER BY units DESC, shop_id LIMIT 10
"""


def block_month_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month, year and first day of every month number present in the clean sales."""
    blocks = clean_sales(spark, root).select("date_block_num").distinct()
    return blocks.select("date_block_num", block_month("date_block_num").alias("month"),
                         block_year("date_block_num").alias("year"),
                         block_first_day("date_block_num").alias("first_day"))


BLOCK_MONTH_CALENDAR_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT DISTINCT date_block_num, CAST(date_block_num % 12 + 1 AS INTEGER) AS month,
       CAST(2013 + date_block_num // 12 AS INTEGER) AS year,
       make_date(2013 + date_block_num // 12, date_block_num % 12 + 1, 1) AS first_day
FROM clean
"""


def category_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and records per item category and month (records of unknown items left out)."""
    items = read_table(spark, root, "catalog_items").select("item_id", "item_category_id")
    # Reduce to one row per item and month before the join, so the join (and a hot item)
    # sees at most one row per item-month instead of every record.
    per_item = clean_sales(spark, root).groupBy("item_id", "date_block_num").agg(
        F.sum("item_cnt_day").alias("_units"), F.count(F.lit(1)).alias("_records"))
    agg = per_item.join(items, "item_id").groupBy("item_category_id", "date_block_num").agg(
        F.sum("_units").alias("units"), F.sum("_records").alias("records"))
    return agg.select("item_category_id", "date_block_num", block_month("date_block_num").alias("month"),
                      block_year("date_block_num").alias("year"), "units", "records")


CATEGORY_MONTHLY_UNITS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT i.item_category_id, c.date_block_num, CAST(c.date_block_num % 12 + 1 AS INTEGER) AS month,
       CAST(2013 + c.date_block_num // 12 AS INTEGER) AS year, sum(item_cnt_day) AS units, count(*) AS records
FROM clean c JOIN catalog_items i USING (item_id)
GROUP BY i.item_category_id, c.date_block_num
"""


def restrict_sales_to_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw sale rows whose shop and whose item (independently) occur among the requests."""
    raw = read_table(spark, root, "daily_sales")
    req = read_table(spark, root, "forecast_requests")
    return restrict_to_keys(raw, req, ["shop_id", "item_id"]).select(*RAW_COLUMNS)


RESTRICT_SALES_TO_REQUESTS_SQL = """
SELECT * FROM daily_sales
WHERE shop_id IN (SELECT shop_id FROM forecast_requests WHERE shop_id IS NOT NULL)
  AND item_id IN (SELECT item_id FROM forecast_requests WHERE item_id IS NOT NULL)
"""


def approx_distinct_items_per_shop_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per shop and month (relative standard deviation rsd)."""
    return clean_sales(spark, root).groupBy("shop_id", "date_block_num").agg(
        F.approx_count_distinct("item_id", rsd).alias("items"))


PRICE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_price_quantiles_by_category(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles per category; rank error at most n/accuracy."""
    items = read_table(spark, root, "catalog_items").select("item_id", "item_category_id")
    joined = clean_sales(spark, root).join(items, "item_id")
    qs = joined.groupBy("item_category_id").agg(
        F.percentile_approx("item_price", PRICE_QUANTILES, accuracy).alias("_p"))
    return qs.select("item_category_id", F.posexplode("_p").alias("_i", "price")).select(
        "item_category_id", F.element_at(F.array(*[F.lit(q) for q in PRICE_QUANTILES]), F.col("_i") + 1).alias("q"),
        "price")


def upsert_monthly_sales(spark: SparkSession, root: str, batches: int = 3, path: str | None = None) -> DataFrame:
    """Merge the clean records into a persistent monthly table in several batches.

    Each load has the records of some consecutive months, and a hundredth of
    the records arrive one load late.  The loads are merged in reverse order
    and the first one is merged a second time, which leaves the table unchanged.
    """
    store = MonthlySalesStore(spark, path or new_run_dir(spark, "monthly_sales"))
    # Validate once; every load below reads the materialised rows.  Equal rows are in the same load, where the merge counts them once.
    valid = checkpoint(split_daily_sales(read_table(spark, root, "daily_sales"))[0])
    on_time = F.floor(F.col("date_block_num") * batches / (LAST_BLOCK + 1))
    late = (F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.lit(100)) == 0).cast("int")
    load = F.least(on_time + late, F.lit(batches - 1))
    for b in [*reversed(range(batches)), batches - 1]:
        store.merge(valid.filter(load == b))
    return store.totals()


UPSERT_MONTHLY_SALES_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS item_cnt_month,
       avg(item_price) AS price_mean, count(*) AS n_records
FROM clean GROUP BY shop_id, item_id, date_block_num
"""


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per shop, item and month (the merged table's contents, computed in one pass)."""
    return monthly_totals(clean_sales(spark, root))


def standardizer(totals: DataFrame) -> DataFrame:
    """One row: population mean and deviation of monthly price and units."""
    return totals.agg(F.avg("price_mean").alias("mu_p"), F.stddev_pop("price_mean").alias("sd_p"),
                      F.avg("item_cnt_month").alias("mu_c"), F.stddev_pop("item_cnt_month").alias("sd_c"))


def _zscore(x, mu, sd):
    return F.when(F.col(sd) != 0, (x - F.col(mu)) / F.col(sd))


def monthly_count_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Standardized monthly price and units with the units restored from their z values."""
    from tessera.operators.aggregate import attach_scalar

    totals = monthly_sales(spark, root)
    st = checkpoint(standardizer(totals))
    joined = attach_scalar(totals, st)
    z_units = _zscore(F.col("item_cnt_month"), "mu_c", "sd_c")
    return joined.select("shop_id", "item_id", "date_block_num",
                         _zscore(F.col("price_mean"), "mu_p", "sd_p").alias("z_price"),
                         z_units.alias("z_units"),
                         (z_units * F.col("sd_c") + F.col("mu_c")).alias("units_back"))


def monthly_panel_completion(spark: SparkSession, root: str) -> DataFrame:
    """Zero-sale months from each pair's first month with sales through the last month."""
    totals = monthly_sales(spark, root)
    return complete_panel(totals, ["shop_id", "item_id"], "date_block_num", LAST_BLOCK,
                          fill_zero=["item_cnt_month"], keep=["price_mean"])


MONTHLY_PANEL_COMPLETION_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
t AS (SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS item_cnt_month, avg(item_price) AS price_mean
      FROM clean GROUP BY ALL),
f AS (SELECT shop_id, item_id, min(date_block_num) AS first FROM t GROUP BY ALL),
g AS (SELECT shop_id, item_id, CAST(unnest(range(first, 34)) AS INTEGER) AS date_block_num FROM f)
SELECT g.shop_id, g.item_id, g.date_block_num, coalesce(t.item_cnt_month, 0) AS item_cnt_month, t.price_mean,
       t.date_block_num IS NOT NULL AS observed
FROM g LEFT JOIN t USING (shop_id, item_id, date_block_num)
"""


def price_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Each panel month's price: the pair's latest observed monthly mean price at or before it."""
    panel = monthly_panel_completion(spark, root)
    return carry_forward(panel, ["shop_id", "item_id"], "date_block_num", "price_mean", "price_filled").select(
        "shop_id", "item_id", "date_block_num", "price_filled")


def _requested_totals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests, monthly totals and the totals of requested pairs.

    The monthly totals are far smaller than the daily records and are read by
    several joins and the standardizer, so they are materialised once.
    """
    req = read_table(spark, root, "forecast_requests")
    totals = checkpoint(monthly_sales(spark, root))
    pairs = req.select("shop_id", "item_id").distinct()
    return req, totals, totals.join(pairs, ["shop_id", "item_id"], "left_semi")


def nearest_prices(req: DataFrame, req_totals: DataFrame, anchors) -> DataFrame:
    near = nearest_period(req_totals, ["shop_id", "item_id"], "date_block_num", anchors, ["price_mean"])
    anchor_arr = F.array(*[F.lit(int(a)) for a in anchors])
    grid = req.select("ID", "shop_id", "item_id", F.explode(anchor_arr).alias("anchor"))
    return grid.join(near, ["shop_id", "item_id", "anchor"], "left").select(
        "ID", F.col("anchor").cast("int").alias("anchor"), F.col("date_block_num").alias("nearest_block"),
        F.col("price_mean").alias("price"))


def nearest_month_price(spark: SparkSession, root: str) -> DataFrame:
    """Per request and anchor month (6, 18, 30, 34): the pair's mean price in its nearest month with sales."""
    req, sales = read_table(spark, root, "forecast_requests"), read_table(spark, root, "daily_sales")
    # Only requested pairs have a part in the result.  Joined on the pair, their records need no further
    # shuffle to be deduplicated and totalled.
    requested = sales.join(req.select("shop_id", "item_id").distinct(), ["shop_id", "item_id"], "left_semi")
    return nearest_prices(req, monthly_totals(validate_daily_sales(requested)[0]), [6, 18, 30, 34])


NEAREST_MONTH_PRICE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
t AS (SELECT shop_id, item_id, date_block_num, avg(item_price) AS price FROM clean GROUP BY ALL),
a AS (SELECT r.ID, r.shop_id, r.item_id, x.anchor FROM forecast_requests r,
      (SELECT unnest([6, 18, 30, 34]) AS anchor) x),
c AS (SELECT a.ID, a.anchor, t.date_block_num, t.price,
             row_number() OVER (PARTITION BY a.ID, a.anchor ORDER BY abs(t.date_block_num - a.anchor), t.date_block_num) AS rn
      FROM a JOIN t ON a.shop_id = t.shop_id AND a.item_id = t.item_id)
SELECT a.ID, CAST(a.anchor AS INTEGER) AS anchor, c.date_block_num AS nearest_block, c.price
FROM a LEFT JOIN c ON a.ID = c.ID AND a.anchor = c.anchor AND c.rn = 1
"""


def sales_histories(totals: DataFrame) -> DataFrame:
    """One row per shop and item: its units and mean price by month, as a map."""
    month = F.struct("date_block_num", F.struct(F.col("item_cnt_month").alias("units"), F.col("price_mean").alias("price")))
    return totals.groupBy("shop_id", "item_id").agg(F.map_from_entries(F.collect_list(month)).alias("months"))


def request_windows(req: DataFrame, histories: DataFrame, anchors=ANCHORS, target_anchors=(6, 18)) -> DataFrame:
    """One row per request and anchor: ``steps``, an array with the units and price of each month, and the next month's units as target.

    Requests meet the history of their pair once; all else comes from that row.
    """
    anchor, months = F.col("anchor"), F.col("months")
    rows = req.select("ID", "shop_id", "item_id").join(histories, ["shop_id", "item_id"], "left").select(
        "*", F.explode(F.array(*[F.lit(int(a)) for a in anchors])).alias("anchor"))
    # The nearest month with sales; the earlier one wins ties.
    nearest = F.array_min(F.transform(F.map_keys(months), lambda m: F.struct(F.abs(m - anchor).alias("distance"), m.alias("month"))))["month"]
    rows = rows.withColumns({"_price": F.try_element_at(months, nearest)["price"],
                             **{f"_{k}": F.try_element_at(months, anchor + k) for k in range(WINDOW_STEPS + 1)}})
    units = lambda k: F.coalesce(F.col(f"_{k}.units"), F.lit(0.0))
    price = lambda k: F.coalesce(*(F.col(f"_{i}.price") for i in range(k, -1, -1)), "_price")
    return rows.select(
        "ID", "shop_id", "item_id", "anchor", F.array(*(F.struct(units(k).alias("units"), price(k).alias("price")) for k in range(WINDOW_STEPS))).alias("steps"),
        F.when(anchor.isin(*[int(a) for a in target_anchors]), units(WINDOW_STEPS)).alias("target"))


def sequence_windows(req: DataFrame, histories: DataFrame) -> DataFrame:
    """Four-month histories per request and anchor, one row per month, with the next month's units as target."""
    block = (F.col("anchor") + F.col("step")).cast("int")
    return request_windows(req, histories).select("ID", "anchor", "target", F.posexplode("steps").alias("step", "_s")).select(
        "ID", "anchor", "step", block.alias("date_block_num"), block_month(block).alias("month"), block_year(block).alias("year"),
        "_s.units", "_s.price", "target")


def sales_sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of four months for anchors 6, 18 and 30 per forecast request."""
    req, _, req_totals = _requested_totals(spark, root)
    return sequence_windows(req, sales_histories(req_totals))


def label_codes(req: DataFrame) -> DataFrame:
    """Dense codes for requested shops and items (ascending) and the window months 7-10."""
    spark = req.sparkSession
    months = spark.createDataFrame([(m, i) for i, m in enumerate(WINDOW_MONTHS)], "value bigint, code int").select(
        F.lit("month").alias("kind"), "value", "code")
    return dense_codes(req, "shop", "shop_id").unionByName(dense_codes(req, "item", "item_id")).unionByName(months)


def shop_item_label_encoding(spark: SparkSession, root: str) -> DataFrame:
    return label_codes(read_table(spark, root, "forecast_requests"))


SHOP_ITEM_LABEL_ENCODING_SQL = """
SELECT 'shop' AS kind, shop_id AS value, CAST(dense_rank() OVER (ORDER BY shop_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT shop_id FROM forecast_requests)
UNION ALL
SELECT 'item', item_id, CAST(dense_rank() OVER (ORDER BY item_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT item_id FROM forecast_requests)
UNION ALL
SELECT 'month', m, CAST(m - 7 AS INTEGER) FROM (SELECT unnest([7, 8, 9, 10]) AS m)
"""


def sequence_vectors(windows: DataFrame, req: DataFrame, codes: DataFrame, st: DataFrame) -> DataFrame:
    """Sparse entries (idx, value) per (ID, anchor, step) from windows, codes and the standardizer."""
    from tessera.operators.aggregate import attach_scalar

    sizes = codes.groupBy().agg(F.count(F.when(F.col("kind") == "shop", 1)).alias("S"),
                                F.count(F.when(F.col("kind") == "item", 1)).alias("I"))
    shop_c = codes.filter(F.col("kind") == "shop").select(F.col("value").alias("shop_id"), F.col("code").alias("_sc"))
    item_c = codes.filter(F.col("kind") == "item").select(F.col("value").alias("item_id"), F.col("code").alias("_ic"))
    month_c = codes.filter(F.col("kind") == "month").select(F.col("value").cast("int").alias("month"),
                                                            F.col("code").alias("_mc"))
    w = (windows.join(req.select("ID", "shop_id", "item_id"), "ID")
         .join(shop_c, "shop_id").join(item_c, "item_id").join(F.broadcast(month_c), "month", "left"))
    w = attach_scalar(attach_scalar(w, sizes), st)
    base = F.col("S") + F.col("I")
    entries = F.array(
        F.struct(F.col("_sc").alias("idx"), F.lit(1.0).alias("value")),
        F.struct((F.col("S") + F.col("_ic")).alias("idx"), F.lit(1.0).alias("value")),
        F.struct((base + F.col("_mc")).alias("idx"), F.when(F.col("_mc").isNotNull(), F.lit(1.0)).alias("value")),
        F.struct((base + 5).alias("idx"), _zscore(F.col("price"), "mu_p", "sd_p").alias("value")),
        F.struct((base + 6).alias("idx"), _zscore(F.col("units"), "mu_c", "sd_c").alias("value")),
    )
    return (w.select("ID", "anchor", "step", F.explode(entries).alias("_e"))
            .select("ID", "anchor", "step", F.col("_e.idx").cast("int").alias("idx"), F.col("_e.value").alias("value"))
            .filter(F.col("value").isNotNull()))


def _vector_inputs(spark: SparkSession, root: str):
    req, totals, req_totals = _requested_totals(spark, root)
    codes = checkpoint(label_codes(req))
    st = checkpoint(standardizer(totals))
    return req, sales_histories(req_totals), codes, st


def sales_sequence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One-hot shop, item and month plus standardized price and units per window step."""
    req, histories, codes, st = _vector_inputs(spark, root)
    return sequence_vectors(sequence_windows(req, histories), req, codes, st)


def window_features(histories: DataFrame, req: DataFrame, codes: DataFrame, st: DataFrame, anchors=ANCHORS) -> DataFrame:
    """One sparse feature vector per (ID, anchor): the entries of ``sequence_vectors`` of all four steps side by side.

    A step takes as many places as there are shops and items, and seven more:
    four months, one that stays empty, price and units.  Adds the target and, as
    label, its standardized value.
    """
    from tessera.operators.aggregate import attach_scalar

    steps = range(WINDOW_STEPS)
    months = {a: [(a + k) % 12 + 1 for k in steps] for a in anchors}
    month = lambda k: F.element_at(F.create_map(*(F.lit(v) for a, m in months.items() for v in (
        a, float(WINDOW_MONTHS.index(m[k]) if m[k] in WINDOW_MONTHS else len(WINDOW_MONTHS))))), F.col("anchor"))
    scaled = lambda k, c, mu, sd: F.coalesce(_zscore(F.col("steps")[k][c], mu, sd), F.lit(0.0))
    wide = attach_scalar(request_windows(req, histories, anchors), st).select(
        "ID", "shop_id", "item_id", "anchor", "mu_c", "sd_c", "target", F.col("steps")[WINDOW_STEPS - 1]["units"].alias("last_units"),
        *(c.alias(f"{name}{k}") for k in steps for name, c in (
            ("month", month(k)), ("price", scaled(k, "price", "mu_p", "sd_p")), ("units", scaled(k, "units", "mu_c", "sd_c")))))
    code = lambda kind: codes.filter(F.col("kind") == kind).select(F.col("value").alias(f"{kind}_id"), F.col("code").cast("double").alias(kind))
    wide = join_per_key(join_per_key(wide, code("shop"), ["shop_id"]), code("item"), ["item_id"])
    wide = wide.withColumns({"label": _zscore(F.col("target"), "mu_c", "sd_c"), "empty": F.lit(0.0)})

    # The highest category of each column stands for none and gets no place.
    coded = ["shop", "item", *(f"month{k}" for k in steps)]
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).cast("double").alias(kind)
    none = codes.agg(count("shop"), count("item"), *(F.lit(float(len(WINDOW_MONTHS))).alias(f"month{k}") for k in steps))
    one_hot = OneHotEncoder(inputCols=coded, outputCols=[f"{c}_v" for c in coded]).fit(none)
    parts = [c for k in steps for c in ("shop_v", "item_v", f"month{k}_v", "empty", f"price{k}", f"units{k}")]
    return VectorAssembler(inputCols=parts, outputCol="features").transform(one_hot.transform(wide)).select(
        "ID", "anchor", "item", "features", "label", "target", "last_units", "mu_c", "sd_c")


def fit_forecaster(train: DataFrame, codes: DataFrame):
    """Ridge regression of the label on the window vectors of ``window_features``."""
    return fit_ridge_with_groups(
        train.filter(F.col("label").isNotNull()), "item", codes.filter(F.col("kind") == "shop").count(), WINDOW_STEPS, len(WINDOW_MONTHS) + 3)


def predicted_units(model, feats: DataFrame) -> DataFrame:
    out = model.transform(feats)
    return out.withColumn("pred_units",
                          F.greatest(F.col("prediction") * F.col("sd_c") + F.col("mu_c"), F.lit(0.0)))


def sequence_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a ridge-penalised linear model on the window vectors of anchors 6 and 18, report rmse per anchor."""
    req, histories, codes, st = _vector_inputs(spark, root)
    feats = checkpoint(window_features(histories, req, codes, st, anchors=(6, 18)))
    model = fit_forecaster(feats, codes)
    scored = predicted_units(model, feats)
    return scored.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("pred_units") - F.col("target"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("last_units") - F.col("target"), 2))).alias("baseline_rmse"))


def sales_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys that point nowhere, and keys never used, for each relation between the sales tables."""
    shops, groups, items, requests = (read_table(spark, root, t) for t in ("shop_list", "item_groups", "catalog_items", "forecast_requests"))
    sold = checkpoint(read_table(spark, root, "daily_sales").groupBy("shop_id", "item_id").agg(F.count(F.lit(1)).alias("records")))
    audits = {
        "sales_shop": key_audit(sold, shops, ["shop_id"], "records"),
        "sales_item": key_audit(sold, items, ["item_id"], "records"),
        "item_category": key_audit(items, groups, ["item_category_id"]),
        "request_shop": key_audit(requests, shops, ["shop_id"]),
        "request_item": key_audit(requests, items, ["item_id"]),
        "request_history": key_audit(requests, sold, ["shop_id", "item_id"]),
    }
    return reduce(DataFrame.unionByName, [a.select(F.lit(name).alias("relation"), "*") for name, a in audits.items()])


SALES_KEY_AUDIT_SQL = """
WITH s(relation, a, b) AS (
  SELECT 'sales_shop', shop_id, 0 FROM daily_sales UNION ALL SELECT 'sales_item', item_id, 0 FROM daily_sales
  UNION ALL SELECT 'item_category', item_category_id, 0 FROM catalog_items
  UNION ALL SELECT 'request_shop', shop_id, 0 FROM forecast_requests UNION ALL SELECT 'request_item', item_id, 0 FROM forecast_requests
  UNION ALL SELECT 'request_history', shop_id, item_id FROM forecast_requests),
t(relation, a, b) AS (
  SELECT 'sales_shop', shop_id, 0 FROM shop_list UNION SELECT 'sales_item', item_id, 0 FROM catalog_items
  UNION SELECT 'item_category', item_category_id, 0 FROM item_groups
  UNION SELECT 'request_shop', shop_id, 0 FROM shop_list UNION SELECT 'request_item', item_id, 0 FROM catalog_items
  UNION SELECT 'request_history', shop_id, item_id FROM daily_sales),
orphans AS (SELECT * FROM s ANTI JOIN t USING (relation, a, b)),
unused AS (SELECT * FROM t ANTI JOIN s USING (relation, a, b)),
r AS (SELECT unnest(['sales_shop', 'sales_item', 'item_category', 'request_shop', 'request_item', 'request_history']) AS relation)
SELECT relation, (SELECT count(*) FROM s WHERE s.relation = r.relation) AS rows,
       (SELECT count(*) FROM orphans o WHERE o.relation = r.relation) AS orphan_rows,
       (SELECT count(DISTINCT (a, b)) FROM orphans o WHERE o.relation = r.relation AND a IS NOT NULL AND b IS NOT NULL) AS orphan_keys,
       (SELECT count(*) FROM unused u WHERE u.relation = r.relation AND a IS NOT NULL AND b IS NOT NULL) AS unused_keys
FROM r
"""


def next_month_forecast(clean: DataFrame, req: DataFrame) -> DataFrame:
    """Units of the month after the last for every request (ID, item_cnt_month), at least 0.

    The model learns from the windows of earlier months of the requested shops
    and items; a request without any prediction gets 0.
    """
    # A month's total has the keys of its records, so the far fewer totals are restricted, not the records.
    totals = checkpoint(restrict_to_keys(monthly_totals(clean), req, ["shop_id", "item_id"]))
    pairs = req.select("shop_id", "item_id").distinct()
    histories = sales_histories(totals.join(pairs, ["shop_id", "item_id"], "left_semi"))
    codes = checkpoint(label_codes(req))
    feats = checkpoint(window_features(histories, req, codes, checkpoint(standardizer(totals))))
    model = fit_forecaster(feats.filter(F.col("anchor").isin(6, 18)), codes)
    preds = predicted_units(model, feats.filter(F.col("anchor") == 30)).select("ID", F.col("pred_units").alias("item_cnt_month"))
    return req.select("ID").join(preds, "ID", "left").select("ID", F.coalesce(F.col("item_cnt_month"), F.lit(0.0)).alias("item_cnt_month"))


def monthly_sales_submission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end: raw sales to a written forecast of next month's units for every request.

    Invalid records and an audit of the keys between all five sales tables are
    written beside the forecast, so a gap in the catalogue or shop list shows up.
    """
    out = out or new_run_dir(spark, "sales_submission")
    validate_daily_sales(read_table(spark, root, "daily_sales"))[1].write.mode("errorifexists").parquet(f"{out}/quarantine")
    sales_key_audit(spark, root).write.mode("errorifexists").parquet(f"{out}/key_audit")
    forecast = next_month_forecast(clean_sales(spark, root), read_table(spark, root, "forecast_requests"))
    return write_predictions(forecast, ["ID", "item_cnt_month"], f"{out}/submission")


def plan_by_category(forecast: DataFrame, req: DataFrame, clean: DataFrame, items: DataFrame, groups: DataFrame, shops: DataFrame) -> DataFrame:
    """Forecast units per shop and item category, beside last month's and those a year before the forecast.

    Each requested pair of shop and item counts once, with the forecast of its
    smallest ID.  Only sales of these pairs count.
    """
    pairs = req.join(forecast, "ID").groupBy("shop_id", "item_id").agg(F.min_by("item_cnt_month", "ID").alias("units"))
    months = {"last_month": LAST_BLOCK, "year_ago": LAST_BLOCK - 11}
    recent = clean.filter(F.col("date_block_num").isin(*months.values())).groupBy("shop_id", "item_id").agg(
        *(F.sum(F.when(F.col("date_block_num") == m, F.col("item_cnt_day"))).alias(name) for name, m in months.items()))
    known = pairs.join(recent, ["shop_id", "item_id"], "left").join(items.select("item_id", "item_category_id"), "item_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    plan = known.groupBy("shop_id", "item_category_id").agg(
        F.count(F.lit(1)).alias("pairs"), total("units").alias("forecast_units"), *(total(name).alias(f"{name}_units") for name in months))
    return plan.join(shops, "shop_id", "left").join(groups, "item_category_id", "left").select(
        "shop_id", "shop_name", "item_category_id", "item_category_name", "pairs", "forecast_units", "last_month_units", "year_ago_units")


def next_month_sales_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End to end: raw sales to a written plan of next month's units per shop and item category."""
    out = out or new_run_dir(spark, "sales_plan")
    validate_daily_sales(read_table(spark, root, "daily_sales"))[1].write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean = checkpoint(clean_sales(spark, root))
    req, items, groups, shops = (read_table(spark, root, t) for t in ("forecast_requests", "catalog_items", "item_groups", "shop_list"))
    plan_by_category(next_month_forecast(clean, req), req, clean, items, groups, shops).write.mode("errorifexists").parquet(f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")


__all__ = [
    "ingest_daily_sales", "shop_monthly_units_raw", "top_shops_by_units", "block_month_calendar",
    "category_monthly_units", "restrict_sales_to_requests", "approx_distinct_items_per_shop_month",
    "approx_price_quantiles_by_category", "upsert_monthly_sales", "monthly_count_standardize",
    "monthly_panel_completion", "price_carry_forward", "nearest_month_price", "sales_sequence_windows",
    "shop_item_label_encoding", "sales_sequence_vectors", "sequence_forecast_model", "monthly_sales_submission",
    "sales_key_audit", "next_month_sales_plan",
]


_MONTHLY_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT shop_id, item_id, date_block_num, sum(item_cnt_day) AS item_cnt_month, avg(item_price) AS price_mean
FROM clean GROUP BY ALL
"""

PRICE_CARRY_FORWARD_SQL = f"""
WITH p AS ({MONTHLY_PANEL_COMPLETION_SQL})
SELECT shop_id, item_id, date_block_num,
       last_value(price_mean IGNORE NULLS) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_filled
FROM p
"""

MONTHLY_COUNT_STANDARDIZE_SQL = f"""
WITH t AS ({_MONTHLY_SQL}),
s AS (SELECT avg(price_mean) AS mu_p, stddev_pop(price_mean) AS sd_p, avg(item_cnt_month) AS mu_c,
             stddev_pop(item_cnt_month) AS sd_c FROM t)
SELECT shop_id, item_id, date_block_num, (price_mean - mu_p) / nullif(sd_p, 0) AS z_price,
       (item_cnt_month - mu_c) / nullif(sd_c, 0) AS z_units,
       (item_cnt_month - mu_c) / nullif(sd_c, 0) * sd_c + mu_c AS units_back
FROM t, s
"""

SALES_SEQUENCE_WINDOWS_SQL = f"""
WITH t AS ({_MONTHLY_SQL}),
rt AS (SELECT t.* FROM t WHERE (shop_id, item_id) IN (SELECT (shop_id, item_id) FROM forecast_requests)),
a AS (SELECT r.ID, r.shop_id, r.item_id, x.anchor, s.step, x.anchor + s.step AS date_block_num
      FROM forecast_requests r, (SELECT unnest([6, 18, 30]) AS anchor) x, (SELECT unnest([0, 1, 2, 3]) AS step) s),
near AS (SELECT r.ID, x.anchor, rt.price_mean AS seed,
                row_number() OVER (PARTITION BY r.ID, x.anchor ORDER BY abs(rt.date_block_num - x.anchor), rt.date_block_num) AS rn
         FROM forecast_requests r, (SELECT unnest([6, 18, 30]) AS anchor) x, rt
         WHERE rt.shop_id = r.shop_id AND rt.item_id = r.item_id),
j AS (SELECT a.*, rt.item_cnt_month, rt.price_mean, n.seed, tg.item_cnt_month AS tgt
      FROM a LEFT JOIN rt ON rt.shop_id = a.shop_id AND rt.item_id = a.item_id AND rt.date_block_num = a.date_block_num
             LEFT JOIN near n ON n.ID = a.ID AND n.anchor = a.anchor AND n.rn = 1
             LEFT JOIN rt tg ON tg.shop_id = a.shop_id AND tg.item_id = a.item_id AND tg.date_block_num = a.anchor + 4)
SELECT ID, CAST(anchor AS INTEGER) AS anchor, CAST(step AS INTEGER) AS step, CAST(date_block_num AS INTEGER) AS date_block_num,
       CAST(date_block_num % 12 + 1 AS INTEGER) AS month, CAST(2013 + date_block_num // 12 AS INTEGER) AS year,
       coalesce(item_cnt_month, 0) AS units,
       coalesce(last_value(price_mean IGNORE NULLS) OVER (PARTITION BY ID, anchor ORDER BY step
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), seed) AS price,
       CASE WHEN anchor IN (6, 18) THEN coalesce(tgt, 0) END AS target
FROM j
"""
