import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.plans.sales import clean_sales, validate_daily_sales
from tessera.session import shared_dir
from tessera.sources.monthly_store import MonthlySalesStore, monthly_totals
from tessera.sources.tables import read_table
from tessera.streaming.jobs import stream_gate_retention, stream_monthly_shop_units, stream_station_daily_rentals


def _rows(df):
    return sorted(tuple(r) for r in df.select("shop_id", "item_id", "date_block_num", "item_cnt_month",
                                              F.round("price_mean", 6), "n_records").collect())


def test_merge_is_idempotent_and_order_free(spark, small_root):
    clean = clean_sales(spark, small_root)
    want = _rows(monthly_totals(clean))
    part = F.pmod(F.xxhash64(*clean.columns), F.lit(3))
    store = MonthlySalesStore(spark, f"{shared_dir(spark)}/test-store-{uuid.uuid4().hex}")
    for b in (2, 0, 1, 0):
        store.merge(clean.filter(part == b))
    assert _rows(store.totals()) == want
    store.merge(clean.filter(part == 1))
    assert _rows(store.totals()) == want


def test_merge_writes_only_the_parts_it_touches(spark, small_root, tmp_path):
    clean = clean_sales(spark, small_root)
    store = MonthlySalesStore(spark, str(tmp_path), buckets=4)
    assert store.totals().count() == 0 and store.merge(clean.limit(0)) == []
    assert len(store.merge(clean)) == clean.select("date_block_num").distinct().count() * 4
    files = set(store.totals().inputFiles())
    assert store.merge(clean) == [] and set(store.totals().inputFiles()) == files
    late = clean.where("date_block_num = 2").limit(1).withColumn("item_cnt_day", F.lit(1234.0))
    # The bucket count of an existing store holds, whatever is asked for.
    written = MonthlySalesStore(spark, str(tmp_path), buckets=9).merge(late)
    assert [m for m, _ in written] == [2]
    changed = files ^ set(store.totals().inputFiles())
    assert changed and all(f"date_block_num=2/bucket={written[0][1]}/" in f for f in changed)
    assert _rows(store.totals()) == _rows(monthly_totals(clean.unionByName(late)))


def test_merge_compares_records_in_one_shuffle(spark, small_root, tmp_path, monkeypatch):
    clean = clean_sales(spark, small_root)
    store, written, write = MonthlySalesStore(spark, str(tmp_path)), [], MonthlySalesStore._write
    store.merge(clean.where("shop_id % 2 = 0"))
    monkeypatch.setattr(MonthlySalesStore, "_write", lambda self, rows, path, mode: written.append(rows) or write(self, rows, path, mode))
    store.merge(clean.unionByName(clean))  # holds every record twice, and half of them are stored
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and _rows(store.totals()) == _rows(monthly_totals(clean))


def test_merge_heals_totals_that_were_never_written(spark, small_root, tmp_path, monkeypatch):
    clean = clean_sales(spark, small_root)
    store = MonthlySalesStore(spark, str(tmp_path))
    with monkeypatch.context() as lost:
        lost.setattr(store, "_refresh", lambda parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(clean)
    assert store.totals().count() == 0
    store.merge(clean)
    assert _rows(store.totals()) == _rows(monthly_totals(clean))


def test_stream_stopped_midway_ends_in_the_same_totals(spark, small_root, tmp_path, monkeypatch):
    read_table(spark, small_root, "daily_sales").repartition(4).write.parquet(f"{tmp_path}/tables/daily_sales.parquet")
    merge, calls = MonthlySalesStore.merge, []

    def stops_once(store, batch):
        calls.append(merge(store, batch) if len(calls) != 1 else None)
        if len(calls) == 2:
            merge(store, batch.limit(50))  # part of the batch is stored, then the job ends
            raise RuntimeError("stopped")

    monkeypatch.setattr(MonthlySalesStore, "merge", stops_once)
    run = lambda: stream_monthly_shop_units(spark, f"{tmp_path}/tables", f"{tmp_path}/stream", files_per_batch=1)
    with pytest.raises(Exception, match="stopped"):
        run()
    found = sorted(tuple(r) for r in run().collect())
    clean = clean_sales(spark, small_root).groupBy("shop_id", "date_block_num").agg(F.sum("item_cnt_day"), F.count("*"))
    assert found == sorted(tuple(r) for r in clean.collect()) and len(calls) == 5


def test_stream_resumes_to_same_result(spark, small_root):
    path = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex}"
    first = sorted(tuple(r) for r in stream_gate_retention(spark, small_root, path).collect())
    again = sorted(tuple(r) for r in stream_gate_retention(spark, small_root, path).collect())
    assert first == again
    assert os.path.basename(path).startswith("test-stream-")


def test_stream_counts_invalid_rows(spark, odd_root, tmp_path):
    stream_monthly_shop_units(spark, odd_root, str(tmp_path)).count()
    invalid = validate_daily_sales(read_table(spark, odd_root, "daily_sales"))[1]
    counted = spark.read.parquet(f"{tmp_path}/invalid_counts").groupBy("reason").sum("records").collect()
    assert counted and dict(map(tuple, counted)) == dict(map(tuple, invalid.groupBy("reason").count().collect()))


@pytest.mark.parametrize("job, table", [(stream_gate_retention, "player_tests"), (stream_station_daily_rentals, "hourly_rentals"), (stream_monthly_shop_units, "daily_sales")])
def test_files_that_have_arrived_make_one_batch(spark, small_root, tmp_path, job, table):
    rows = read_table(spark, small_root, table).repartition(40)
    rows.write.parquet(f"{tmp_path}/tables/{table}.parquet")
    found = job(spark, f"{tmp_path}/tables", f"{tmp_path}/stream")
    assert [f for f in os.listdir(f"{tmp_path}/stream/checkpoint/commits") if f.isdigit()] == ["0"]
    whole = job(spark, small_root, f"{tmp_path}/whole")
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
