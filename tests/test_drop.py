"""Raw drops: the same ticks in every dialect read identically; statuses and close files."""

from __future__ import annotations

import datetime
import io

import pyarrow as pa
import pyarrow.parquet as pq
from tickgrid.plans.store import TableStore

# Made-up tick lines for the test: time, price, volume, side.
TICKS = [("09:30:00", "10.00", "100", "B"), ("09:31:05", "10.05", "--", "S"), ("14:57:30", "9.90", "300", " S")]
HEADER = "TranID,Time,Price,Volume,SaleOrderVolume,BuyOrderVolume,Type,SaleOrderID,SaleOrderPrice,BuyOrderID,BuyOrderPrice"


def _plain():
    lines = [HEADER] + [f"{i},{t},{p},{v},1,1,{s},1,1,1,1" for i, (t, p, v, s) in enumerate(TICKS)]
    return ("\n".join(lines) + "\n").encode()


def _gbk_remark():
    lines = [HEADER + ",备注"] + [f'{i},{t},{p},{v},1,1,{s},1,1,1,1,"大单,拆分"' for i, (t, p, v, s) in enumerate(TICKS)]
    return ("\n".join(lines) + "\n").encode("gbk")


def _bom_tabs_reordered():
    head = "﻿ time \t PRICE\tType\tVolume\tTranID\tExtra\r\n"
    body = "".join(f"{t}\t{p}\t{s}\t{v}\t{i}\tx\r\n" for i, (t, p, v, s) in enumerate(TICKS))
    return (head + body).encode("utf-8")


def _headerless7():
    return "".join(f"{i},{t},{p},{v},1,1,{s}\n" for i, (t, p, v, s) in enumerate(TICKS)).encode()


def _listing(spark, files):
    rows = [(p, datetime.datetime(2024, 1, 2), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def _parquet_bytes():
    table = pa.table({"stock_id": ["600000"], "trade_date": ["2024-01-05"], "Pre_Close": [9.8]})
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


def test_bad_clock_texts_do_not_stop_a_job(spark):
    from tickgrid.functions.clock import time_to_seconds

    df = spark.createDataFrame([("1d:30:01",), ("09:30:01",), ("dd:dd:dd",)], "t string")
    assert [r[0] for r in df.select(time_to_seconds("t")).collect()] == [-1, 34201, -1]


def test_date_forms_of_close_files(spark):
    from tickgrid.functions import parse_file_date

    forms = ["2024-1-2", "2024.01.02", "2024-01-02 00:00:00", "20240102", "01/02/2024", "2/1"]
    got = [str(r[0]) for r in spark.createDataFrame([(x,) for x in forms], "t string").select(parse_file_date("t")).collect()]
    assert got == ["2024-01-02"] * 5 + ["None"]
