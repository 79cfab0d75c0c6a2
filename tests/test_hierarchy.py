"""Management chains on a hand-built hierarchy with every kind of ending."""

from __future__ import annotations

from trainlytics.operators.hierarchy import management_chain


def brute_force(rows):
    managers = dict(rows)
    out = {}
    for e in managers:
        seen, cur, depth = {e}, e, 0
        while True:
            m = managers[cur]
            if m is None or m == cur:
                out[e] = (cur, depth, "ok")
                break
            if m not in managers:
                out[e] = (cur, depth, "broken")
                break
            if m in seen:
                out[e] = (None, None, "cycle")
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def test_chain_kinds(spark):
    # Made-up hierarchy for this test.
    rows = [
        ("CEO", None), ("VP", "CEO"), ("M1", "VP"), ("S1", "M1"),  # ok chain
        ("SELF", "SELF"), ("U1", "SELF"),  # self-managed top
        ("B1", "GHOST"), ("B2", "B1"),  # broken: manager not in the extract
        ("C1", "C2"), ("C2", "C3"), ("C3", "C1"), ("T1", "C1"),  # cycle and a tail into it
    ]
    # A long chain: L0 is the top, L100 is 100 links below.
    rows += [("L0", None)] + [(f"L{i}", f"L{i - 1}") for i in range(1, 101)]
    df = spark.createDataFrame(rows + [(None, "CEO")], "employee_id string, manager_id string")
    got = {r["employee_id"]: (r["top_manager_id"], r["depth"], r["status"]) for r in management_chain(df).collect()}
    assert got == brute_force(rows)
    assert got["S1"] == ("CEO", 3, "ok")
    assert got["B2"] == ("B1", 1, "broken")
    assert got["T1"] == (None, None, "cycle")
    assert got["L100"] == ("L0", 100, "ok")
