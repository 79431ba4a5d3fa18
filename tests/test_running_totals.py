"""Amounts due kept by a stream equal those of a batch job, whatever arrives in which order."""

import json
import os
import random
import tempfile

from docspark.plans.invoices import amount_due_by_buyer
from docspark.sources.tables import run_to_completion
from docspark.streaming.running import amounts_due, run_amounts_due
from docspark.tables import RESPONSES_SCHEMA


def _response(document, seller, number, buyer, value, note=""):
    """A made-up extraction response; ``note`` comes first and so decides which result is smallest."""
    record = {"a": note, "invoice": {"invoiceNumber": number, "amountDue": {"currency": "EUR", "value": value}},
              "seller": {"name": seller}, "buyer": {"name": buyer}}
    return (document, None, 1, f"p/{document}", "t", (json.dumps(record), None))


class _Flow:
    def __init__(self, spark):
        self.spark, self.base = spark, tempfile.mkdtemp(prefix="amounts-due-")
        self.source = f"{self.base}/responses"
        os.makedirs(self.source)

    def add(self, *rows):
        self.spark.createDataFrame(rows, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(self.source)

    def run(self):
        stream = self.spark.readStream.schema(RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(self.source)
        run_to_completion(run_amounts_due(stream, f"{self.base}/choices", f"{self.base}/changes", f"{self.base}/ckpt"))
        return self.rows(amounts_due(self.spark, f"{self.base}/changes"))

    def batch(self):
        return self.rows(amount_due_by_buyer(self.spark.read.schema(RESPONSES_SCHEMA).parquet(self.source)))

    @staticmethod
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)


def test_later_responses_take_amounts_back(spark):
    flow = _Flow(spark)
    assert flow.run() == []
    flow.add(_response("d2", "S", "1", "Ann", 10, "m"), _response("d3", None, "1", "Ann", 5, "m"))
    assert [(b, n, float(v)) for b, _, n, v in flow.run()] == [("Ann", 2, 15.0)]
    flow.add(_response("d1", "S", "1", "Bob", 11, "m"))  # another file of the first invoice, first by hash
    assert [(b, n, float(v)) for b, _, n, v in flow.run()] == [("Ann", 1, 5.0), ("Bob", 1, 11.0)]
    flow.add(_response("d1", "S", "2", "Bob", 12, "b"))  # was another invoice after all
    assert [(b, n, float(v)) for b, _, n, v in flow.run()] == [("Ann", 2, 15.0), ("Bob", 1, 12.0)]
    flow.add(_response("d3", None, "1", None, None, "a"))  # owes nothing
    assert flow.run() == flow.batch()


def test_random_arrivals_and_a_repeated_batch(spark):
    flow, rng = _Flow(spark), random.Random(5)
    for _ in range(4):
        flow.add(*[_response(f"d{rng.randrange(12)}", rng.choice(["S", "T", None]), rng.choice(["1", "2", "3", None]),
                             rng.choice(["Ann", "Bob", None]), rng.choice([1.25, 7, None]), rng.choice("abcdef"))
                   for _ in range(9)], ("broken", None, 1, "p", "t", ("{", None)), ("failed", None, 1, "p", "t", None))
    found = flow.run()
    assert found and found == flow.batch()
    # As after a crash between writing a batch and recording it as done.
    commits = f"{flow.base}/ckpt/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert flow.run() == found
