"""Totals below each manager against walking every chain, on a made-up organisation."""

from __future__ import annotations

import numpy as np

from tests.conftest import data_dir
from trainlytics import jobs
from trainlytics.operators.organisation import manager_org_coverage


def walk(managers, done):
    below = {}
    for person in managers:
        at, links, seen = person, 0, {person}
        while (at := managers.get(at)) is not None:
            links += 1
            if at in seen:
                break
            seen.add(at)
            below.setdefault(at, {})[person] = links
    return {
        m: (len(p), max(p.values()), sum(done.get(x, 0) > 0 for x in p), sum(done.get(x, 0) for x in p)) for m, p in below.items()
    }


def test_circles_trees_and_unknown_managers(spark):
    rng = np.random.default_rng(8)
    managers = {f"T{i}": f"T{rng.integers(0, i)}" if i else None for i in range(60)}
    managers |= {f"L{i}": f"L{i - 1}" if i else "GHOST" for i in range(40)}  # a long chain below an id that names nobody
    managers |= {"SELF": "SELF", "S1": "SELF", "ALONE": "ALONE"}
    managers |= {f"C{i}": f"C{(i * 3 + 3) % 21 if i % 7 else (i + 7) % 21}" for i in range(21)}  # circles with tails
    managers |= {f"R{i}": f"R{(i + 1) % 11}" for i in range(11)} | {"R_a": "R4", "R_b": "R_a", "R_c": "R_b", "R_d": "R9"}
    done = {m: int(rng.integers(0, 4)) for m in managers if rng.random() < 0.7}
    people = spark.createDataFrame([*managers.items(), (None, "T0")], "employee_id string, manager_id string")
    rows = [(e, f"skill{i}", int(i < n)) for e, n in done.items() for i in range(4)] + [(None, "skill0", 1)]
    coverage = spark.createDataFrame(rows, "employee_id string, skill string, skill_completed int")
    got = {r["manager_id"]: tuple(r)[1:] for r in manager_org_coverage(people, coverage).collect()}
    assert got == walk(managers, done)


def test_direct_teams_agree_with_the_team_report(spark):
    teams = {r["manager_id"]: r for r in jobs.manager_team_coverage(spark, data_dir("sf0.001")).collect()}
    for r in jobs.manager_org_coverage(spark, data_dir("sf0.001")).where("levels = 1").collect():
        team = teams[r["manager_id"]]
        assert (r["people"], r["completing_people"], r["skills_completed"]) == (
            team["direct_reports"], team["completing_reports"], team["team_skills_completed"],
        )
