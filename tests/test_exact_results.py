"""Hand-worked cases where rounding, size, order of arrival or spelling could change a result."""

import csv
import datetime as dt
import io
import random

import pytest

from povista.functions import cleaning as C
from povista.models.delay import data_fingerprint
from povista.operators import orders as O
from povista.operators import vendors as V
from povista.sources.feed import parse_feed
from povista.sources.storage import data_root


def order_rows(spark, sf001, rows):
    """Order lines with the given values and nulls elsewhere."""
    schema = spark.read.parquet(f"{sf001}/order_lines.parquet").schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def feed_fields(spark, lines):
    header = ",".join(f"c{i}" for i in range(len(next(csv.reader([lines[0]])))))
    rows = [("f", i + 1, text) for i, text in enumerate([header, *lines])]
    parsed = parse_feed(spark.createDataFrame(rows, "file_name string, line_no int, line_text string"))
    return parsed, {r.line_no: r.fields for r in parsed.lines.select("line_no", "fields").collect()}


def test_feed_lines_split_as_csv(spark):
    rng = random.Random(3)
    values = ["", "", "Bolt", "a,b", 'say "x"', " pad ", "1,000"]
    lines = []
    for _ in range(200):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([rng.choice(values) for _ in range(3)])
        lines.append(out.getvalue())
    lines += [",7,Bolt", ",,", "1,,2", '"' + "x" * 100_000 + '",1,2']
    parsed, fields = feed_fields(spark, lines)
    assert fields == {i + 2: row for i, row in enumerate(csv.reader(lines))}
    assert parsed.quarantine.count() == 0


def test_status_text_survives_the_orders_table(spark, sf001, tmp_path):
    lines = order_rows(spark, sf001, [{"line_id": i, "order_status": s} for i, s in enumerate(["007", "", None, "12"])])
    path = O.write_orders(O.enrich_orders(lines), str(tmp_path / "orders"))
    assert {r.line_id: r.order_status for r in spark.read.parquet(path).collect()} == {0: "007", 1: "", 2: None, 3: "12"}


def test_vendor_spellings_outside_the_pool_are_one_vendor(spark, sf001):
    offers = spark.read.parquet(f"{sf001}/vendor_offers.parquet")
    two = [r.asDict() | {"vendor_name": name, "product_name": f"p{i}", "offer_id": i} for i, (r, name) in enumerate(zip(offers.take(2), ["acme", "ACME"]))]
    mine = spark.createDataFrame([tuple(r[c] for c in offers.columns) for r in two], offers.schema)
    pool = spark.createDataFrame([(1, "Twin", "x"), (2, "TWIN", "x")], "vendor_id long, vendor_name string, home_state string")
    assert [r.products for r in V.vendor_profile(mine, pool).collect()] == [2]
    known = spark.createDataFrame([tuple((r | {"vendor_name": "twin"})[c] for c in offers.columns) for r in two], offers.schema)
    assert "unknown_vendor" not in {r.rule for r in V.validate_vendor_offers(known, pool).collect()}


def test_fingerprint_follows_labels_not_redelivery(spark, sf001):
    row = {"line_id": 1, "order_status": "COMPLETE", "late_delivery_risk": 1, "loaded_at": dt.datetime(2024, 1, 1)}
    base, again = order_rows(spark, sf001, [row]), order_rows(spark, sf001, [row, {**row, "loaded_at": dt.datetime(2024, 1, 9)}])
    assert data_fingerprint(base) == data_fingerprint(again) != data_fingerprint(order_rows(spark, sf001, [{**row, "late_delivery_risk": 0}]))


@pytest.mark.parametrize("name", ["hdfs://host/data", "file:/data"])
def test_outputs_of_a_uri_do_not_depend_on_the_working_directory(spark, name, tmp_path, monkeypatch):
    here = data_root(spark, name)
    monkeypatch.chdir(tmp_path)
    assert data_root(spark, name) == here


def test_pending_filter_runs_before_any_shuffle(spark, sf001):
    plan = O.pending_lines(spark.read.parquet(f"{sf001}/order_lines.parquet")).select("line_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("Filter", plan.index("Exchange"))
    assert C.PENDING_STATUSES[0] in plan[plan.index("Exchange"):]
