"""The generated calendar and the version chain derived from codes agree with the exported dimensions."""

import os

from planwright.plans import jobs


def test_calendar_matches_exported_month_edges(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    gen = {(r["parent"], r["child"]): r for r in jobs.period_hierarchy(spark, folder).collect()}
    real = {(r["parent_member"], r["child_member"]): r for r in
            spark.read.parquet(os.path.join(folder, "period_members.parquet")).filter("length(child_member) = 7").collect()}
    assert set(gen) == set(real)
    differing = {k for k in gen if (gen[k]["working_days"], str(gen[k]["month_value"]), gen[k]["previous_month"],
                                    gen[k]["next_month"]) != (real[k]["working_days"], real[k]["month_value"],
                                                              real[k]["previous_month"], real[k]["next_month"])}
    # the export carries one edge whose working days are one short
    assert differing == {("2027Q2", "2027-05")}
    assert real[("2027Q2", "2027-05")]["working_days"] == gen[("2027Q2", "2027-05")]["working_days"] - 1


def test_version_chain_matches_exported_versions(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    derived = {r["version"]: r for r in jobs.version_chain(spark, folder).collect()}
    exported = {r["child_member"]: r for r in spark.read.parquet(os.path.join(folder, "version_members.parquet")).collect()}
    unknown = set(derived) - set(exported)
    for v, r in derived.items():
        if v in unknown:
            continue
        e = exported[v]
        assert (r["current_month"], r["kind"], r["previous_version"] or "") == (
            e["current_month"], e["version_type"], e["previous_version"])
        if (r["next_version"] or "") not in unknown:
            assert (r["next_version"] or "") == e["next_version"]
