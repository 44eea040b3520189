"""CSV files bound by their own headers, read at once and as a stream."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tidemark.sources import instruments

FILES = {
    "a.csv": "symbol,timestamp,price,volume\nA,2024-01-02T14:30:00.000001,10.5,3\nB,2024-01-02T14:30:01,,\n",
    "b.csv": "price,note,symbol,timestamp\n11.25,\"x, \"\"y\"\"\nz\",A,2024-01-02T14:31:00\n",
    "c.csv": "﻿volume,price,timestamp,symbol\r\n7,0.00015,2024-01-02T14:32:00,\"C\"\r\n",
    "d.csv": "",
    "e.csv": "timestamp,price,symbol\n",
}


def _time(minute, second=0, micro=0):
    return datetime(2024, 1, 2, 14, minute, second, micro)


WANT = {("A", _time(30, 0, 1), 10.5, 3.0), ("B", _time(30, 1), None, None), ("A", _time(31), 11.25, None), ("C", _time(32), 0.00015, 7.0)}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def _rows(df):
    return {(r.symbol, datetime.fromtimestamp(r.ts.timestamp(), timezone.utc).replace(tzinfo=None), r.price, r.volume) for r in df.collect()}


def test_instruments_from_files_in_two_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,type,price,sector,issuer,maturity\nA,Stock,1.5,Tech,,\n")
    (tmp_path / "b.csv").write_text("type,symbol,maturity,issuer,price,sector\nBond,B,2030-01-31,State,99,\n")
    got = {r.symbol: (r.type, r.price, r.issuer, str(r.maturity), r.valid) for r in instruments.read_instruments_csv(spark, str(tmp_path)).collect()}
    assert got == {"A": ("Stock", 1.5, None, "None", True), "B": ("Bond", 99.0, "State", "2030-01-31", True)}
