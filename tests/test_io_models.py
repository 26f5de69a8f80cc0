"""Sources, sinks and stored models: round trips, replacement, partition refresh and tests."""

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from planwright.plans import jobs
from planwright.session import tables_dir
from planwright.sources import materialize, read_dimension, read_dimension_csv, read_materialized, write_dimension_csv
from planwright.sources.tables import replace_partition
from tests.compare import rows_of_spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="planwright-test-")


def test_csv_round_trip_restores_empty_strings(spark, scratch):
    # names with accents, '&', commas and quotes, all made up for the test
    rows = [("", "Group", "1.0", "Unit Data & AI", None), ("Group", "Cécile, \"Q\"", "-1.0", "", "x")]
    df = spark.createDataFrame(rows, "parent_member string, child_member string, edge_weight string, name string, "
                                     "code string")
    path = os.path.join(scratch, "org")
    write_dimension_csv(df, path)
    back = read_dimension_csv(spark, path)
    assert back.columns == df.columns
    want = [tuple("" if v is None else v for v in r) for r in rows]
    assert sorted(rows_of_spark(back)) == sorted(want)


def test_materialize_replaces_in_full(spark, scratch):
    first = spark.range(10).withColumn("v", F.lit(1))
    materialize(first, scratch, "t")
    materialize(spark.range(3).withColumn("v", F.lit(2)), scratch, "t")
    back = read_materialized(spark, scratch, "t")
    assert back.count() == 3 and back.filter("v = 1").count() == 0


def test_refresh_without_rows_empties_the_version(spark, scratch):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "version string, n int")
    materialize(rows, scratch, "wide", partition_by=["version"])
    replace_partition(rows.filter("n > 5"), scratch, "wide", "version", "A")
    assert [tuple(r) for r in read_materialized(spark, scratch, "wide").select("version", "n").collect()] == [("B", 3)]
    replace_partition(rows.filter("n = 2"), scratch, "wide", "version", "A")
    stored = read_materialized(spark, scratch, "wide").select("version", "n").collect()
    assert sorted(tuple(r) for r in stored) == [("A", 2), ("B", 3)]


def test_built_tables_are_replaced_in_place(spark, small_dir):
    for _ in range(2):
        jobs.build_dim_org(spark, small_dir)
    raw = read_dimension(spark, small_dir, "org")
    stored = read_materialized(spark, tables_dir(spark), "build_dim_org")
    assert stored.count() == jobs.build_dim_org(spark, small_dir).count() <= raw.count()


def test_stored_models_have_one_lasting_place(spark, small_dir):
    def tables():
        root = tables_dir(spark).removeprefix("file:")
        return {os.path.relpath(folder, root) for folder, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files)}

    for job in (jobs.rebuild_all_models, jobs.export_extract_files, jobs.validate_raw_cells, jobs.fixed_price_production):
        rows = [tuple(r) for r in job(spark, small_dir).collect()]
        stored = tables()
        assert sorted(map(tuple, job(spark, small_dir).collect()), key=str) == sorted(rows, key=str)
        assert tables() == stored
    files = [(Path(folder, f), os.stat(Path(folder, f)).st_mtime_ns) for folder, _, names in os.walk(
        f"{tables_dir(spark).removeprefix('file:')}/build_wide_cube") for f in names if f.endswith(".parquet")]
    jobs.refresh_version_partition(spark, small_dir, "FC_2025_06").count()
    kept = [path for path, written in files if path.exists() and path.stat().st_mtime_ns == written]
    assert kept == [path for path, _ in files if "version=FC_2025_06/" not in str(path)]


def test_csv_keeps_edge_spaces(spark, scratch):
    rows = spark.createDataFrame([("Group ", " lead"), ("", 'a "b", c')], "parent_member string, name string")
    write_dimension_csv(rows, f"{scratch}/csv")
    back = read_dimension_csv(spark, f"{scratch}/csv", columns=rows.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_current_version_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        for report in (jobs.total_by_label, jobs.forecast_revision_report):
            plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "version_code" in line]
            assert pushed and all("FC_2025_06" in line.split("PushedFilters")[1] for line in pushed)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_level_gaps_weights_and_deep_chains(spark):
    from planwright.operators.extract import levels_to_edges

    deep = [f"l{i}" for i in range(15)]
    schema = ", ".join(f"{c} string" for c in deep) + ", w string"
    rows = [tuple(f"m{i}" for i in range(15)) + ("-1.0",), ("m0", None, "x") + (None,) * 12 + ("2.0",)]
    edges = {tuple(r) for r in levels_to_edges(spark.createDataFrame(rows, schema), deep, weight_column="w").collect()}
    chain = {("" if i == 0 else f"m{i - 1}", f"m{i}", "-1.0" if i == 14 else "1.0") for i in range(15)}
    assert edges == chain | {("m0", "x", "2.0")}


def test_table_census_counts(spark, small_dir):
    census = {(r["table_name"], r["column_name"]): r for r in jobs.table_census(spark, small_dir).collect()}
    raw = spark.read.parquet(os.path.join(small_dir, "project_members.parquet"))
    for i, f in enumerate(raw.schema.fields):
        r = census[("project_members", f.name)]
        assert r["position"] == i + 1 and r["data_type"] == f.dataType.simpleString()
        assert r["row_count"] == raw.count() and r["filled_count"] == raw.filter(F.col(f.name).isNotNull()).count()


def test_preview_is_first_rows_in_order(spark, small_dir):
    import json

    prev = [r for r in jobs.preview_tables(spark, small_dir).collect() if r["table_name"] == "title_rates"]
    raw = spark.read.parquet(os.path.join(small_dir, "title_rates.parquet")).collect()
    want = sorted((tuple(r) for r in raw))[:10]
    got = [tuple(json.loads(r["row_json"]).get(c) for c in ("job_title", "currency", "day_rate"))
           for r in sorted(prev, key=lambda r: r["row_number"])]
    assert got == want


def test_level_edges(spark):
    from planwright.operators.extract import levels_to_edges

    levels = spark.createDataFrame([("ALL", "A", "x", "lx"), ("ALL", "A", "y", "ly"), ("ALL", "B", None, "lb")],
                                   "l0 string, l1 string, l2 string, label string")
    out = {(r["parent_member"], r["child_member"], r["label"]) for r in
           levels_to_edges(levels, ["l0", "l1", "l2"], ["label"]).collect()}
    assert out == {("", "ALL", ""), ("ALL", "A", ""), ("A", "x", "lx"), ("A", "y", "ly"), ("ALL", "B", "lb")}
