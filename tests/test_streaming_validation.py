"""Streaming ingest across restarts, and the validation reasons on hand-built odd rows."""

import os
import tempfile

from planwright.operators.quality import classify_raw_cells
from planwright.streaming import read_ingested, start_cell_ingest
from tests import builders as B

ODD = [
    ("2025-01", "V", "P", "O", "R", "T&M Revenue", "10"),
    ("2025-01", "V", "P", "O", "R", "T&M Revenue", "10"),            # exact repeat
    ("~", "V", "P", "O", "R", "T&M Revenue", "3"),                    # placeholder period
    (None, "V", "P", "O", "R", "T&M Revenue", "3"),                   # NULL coordinate
    ("2025-02", "V", "P", "O", "R", "T&M Revenue", " 12.5 "),
    ("2025-02", "V", "P", "O", "R", "T&M Revenue", "12,50"),          # conflicting and unparsable
    ("2025-03", "V", "P", "O", "R", "T&M Revenue", None),
]


def test_ingest_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="planwright-stream-")
    landing, table, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))
    B.cells(spark, ODD[:4]).coalesce(1).write.mode("append").parquet(landing)
    start_cell_ingest(spark, landing, table, checkpoint).awaitTermination()
    B.cells(spark, ODD[4:]).coalesce(1).write.mode("append").parquet(landing)
    start_cell_ingest(spark, landing, table, checkpoint).awaitTermination()
    start_cell_ingest(spark, landing, table, checkpoint).awaitTermination()
    got = sorted((tuple(r) for r in read_ingested(spark, table).collect()), key=str)
    kept = [r for r in ODD if r[0] is not None and r[0] != "~"]
    assert [g[:7] for g in got] == sorted(kept, key=str)
    assert sorted(g[7] for g in got if g[7] is not None) == [10.0, 10.0, 12.5]


def test_validation_reasons(spark):
    dims = {
        "period": B.edges(spark, [("2025", "2025-01", "1.0"), ("2025", "2025-02", "1.0"), ("2025", "2025-03", "1.0")]),
        "version": B.edges(spark, [("", "V", "1.0")]),
        "project": B.edges(spark, [("", "P", "1.0")]),
        "org": B.edges(spark, [("", "O", "1.0")]),
        "resource": B.edges(spark, [("", "R", "1.0")]),
        "measure": B.edges(spark, [("", "T&M Revenue", "1.0")]),
    }
    rows = ODD + [("2025-01", "V", "P", "O", "R", "Unknown Label", "1"), ("2025-03", "V", "P", "O", "R", "T&M Revenue", "0")]
    out = classify_raw_cells(B.cells(spark, rows), dims).collect()
    reasons = sorted((r["period_code"] or "", r["value_text"] or "", r["reason"] or "") for r in out)
    assert reasons == sorted([
        ("2025-01", "10", ""), ("2025-01", "10", "repeated_row"), ("~", "3", "placeholder_period"),
        ("", "3", "null_coordinate"), ("2025-02", " 12.5 ", "conflicting_cell"), ("2025-02", "12,50", "bad_value"),
        ("2025-03", "", "bad_value"), ("2025-01", "1", "unknown_member"), ("2025-03", "0", "zero_value"),
    ])


def test_stored_total_drift(spark):
    from planwright.operators.conform import build_cube
    from planwright.operators.quality import stored_total_drift

    def cell(period, measure, value):
        return (period, "V", "P", "O", "R", measure, value)

    rows = [cell("2025-01", "T&M Revenue", "10"), cell("2025-01", "T&M Revenue", "12"),  # repeated month: largest
            cell("2025-03", "T&M Revenue", "20"), cell("2025", "T&M Revenue", "40"),
            cell("2025-02_YTD", "T&M Revenue", "12"), cell("2025-03_YTD", "T&M Revenue", "30"),
            cell("2025", "Day Rate Annual", "500"), cell("2024", "T&M Revenue", "7")]
    out = {r["period"]: (r["stored"], r["computed"], r["months"], r["drift"]) for r in
           stored_total_drift(build_cube(B.cells(spark, rows)), ("Day Rate Annual",)).collect()}
    assert out == {"2025": (40.0, 32.0, 2, 8.0), "2025-02_YTD": (12.0, 12.0, 1, 0.0),
                   "2025-03_YTD": (30.0, 32.0, 2, -2.0), "2024": (7.0, None, 0, None)}
