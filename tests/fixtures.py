"""Small hand-made workbooks written as Parquet sheets for tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SHEET_FIELDS = [
    ("invoice", pa.string()),
    ("stock_code", pa.string()),
    ("description", pa.string()),
    ("quantity", pa.int64()),
    ("invoice_date", pa.timestamp("us")),
    ("price", pa.float64()),
    ("customer_id", pa.int64()),
    ("country", pa.string()),
]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# (sheet, invoice, item, description, quantity, time, price, customer, country)
END_TO_END = [
    (1, "i1", "s1", "mug", 2, "2024-01-05 09:30", 5.0, 1, "UK"),
    (2, "i1", "s1", "mug", 2, "2024-01-05 09:30", 5.0, 1, "UK"),
    (1, "i2", "s2", None, 1, "2024-01-20 14:00", 20.0, 1, "UK"),
    (2, "i3", "s1", "mug", 3, "2024-03-03 10:00", 5.0, 1, "FR"),
    (1, "i4", "s1", "mug", 4, "2024-02-29 23:59", 5.0, 2, "DE"),
    (2, "i5", "s3", "gift", 1, "2024-05-06 08:00", 0.0, 2, "DE"),
    (2, "i6", "s1", "mug", -1, "2024-04-02 12:00", 5.0, 2, "DE"),
    (2, "i7", "s4", "This is a test product.", 1, "2024-04-03 12:00", 4.0, 1, "UK"),
    (2, "i8", "s1", "mug", 1, "2024-04-04 12:00", 5.0, None, "UK"),
    (2, "i9", "s5", "sofa", 1, "2024-04-05 12:00", 1000.0, 3, "UK"),
]


def write_workbook(folder: str, rows=END_TO_END) -> str:
    os.makedirs(folder, exist_ok=True)
    for sheet in (1, 2):
        part = [r[1:] for r in rows if r[0] == sheet]
        cols = list(zip(*part)) if part else [[] for _ in SHEET_FIELDS]
        arrays = []
        for (name, typ), values in zip(SHEET_FIELDS, cols):
            if name == "invoice_date":
                values = [ts(v) for v in values]
            arrays.append(pa.array(list(values), type=typ))
        table = pa.Table.from_arrays(arrays, names=[n for n, _ in SHEET_FIELDS])
        if sheet == 2:
            order = ["invoice", "stock_code", "description", "quantity", "price", "invoice_date", "customer_id", "country"]
            table = table.select(order)
        pq.write_table(table, os.path.join(folder, f"invoice_lines_s{sheet}.parquet"))
    return folder
