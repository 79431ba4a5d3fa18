"""Results must not depend on how rows are partitioned or ordered, even with a hot key."""

import datetime as dt

from pyspark.sql import functions as F

from docspark.operators.dedup import dedup_by_content
from docspark.plans.invoices import amount_due_by_buyer


def _files(spark):
    t = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(300):
        content = b"same terms and conditions" if i % 3 == 0 else f"invoice {i % 40}".encode()
        rows.append((f"file:/in/f{i:04d}.txt", t + dt.timedelta(minutes=i), len(content),
                     bytearray(content)))
    rows.append(("file:/in/empty.txt", t, 0, bytearray(b"")))
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, "
                                       "content binary")


def test_dedup_independent_of_partitioning(spark):
    files = _files(spark)
    base = sorted(map(tuple, dedup_by_content(files, keep_content=False).collect()))
    for parts in (1, 7, 32):
        shuffled = files.repartition(parts, F.rand(seed=parts)).orderBy(F.rand(seed=1))
        again = sorted(map(tuple, dedup_by_content(shuffled, keep_content=False).collect()))
        assert again == base
    hot = [r for r in base if r[4] == 100]
    assert len(hot) == 1 and hot[0][1] == "file:/in/f0000.txt"


def test_invoice_choice_independent_of_partitioning(spark):
    # made-up responses for the test: one invoice number sent by many documents
    rows = []
    for i in range(200):
        inv = "HOT-1" if i % 3 == 0 else f"INV-{i}"
        result = ('{"invoice": {"invoiceNumber": "%s", "amountDue": {"currency": "USD", '
                  '"value": %d.25}}, "seller": {"name": "S"}, "buyer": {"name": "B%d"}}'
                  % (inv, i, i % 5))
        rows.append((f"h{i:04d}", f"p/{i}", {"result": result, "error": None}))
    df = spark.createDataFrame(rows, "content_hash string, path string, "
                                     "info struct<result: string, error: string>")
    base = sorted(map(tuple, amount_due_by_buyer(df).collect()))
    for parts in (1, 5, 16):
        again = sorted(map(tuple, amount_due_by_buyer(
            df.repartition(parts, F.rand(seed=parts))).collect()))
        assert again == base
    hot_buyer = [r for r in base if r[0] == "B0"]
    assert hot_buyer and sum(r[2] for r in base) == 200 - 66
