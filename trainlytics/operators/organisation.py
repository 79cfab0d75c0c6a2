"""Totals over everyone below a manager, at any depth.

Each person has one manager, so the links form trees, and a group of people who manage each other in a circle is the root of
one. Totals of all subtrees come from doubling: when each node holds the total of its next ``n`` levels, adding the totals of those ``n``
levels below it covers ``2n``. An organisation of depth ``d`` takes about log2(d) rounds, each a few distributed joins. The members of
a circle then share the totals of its trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainlytics.operators.materialize import materialize

TOTALS = ("people", "completing_people", "skills_completed")


def _steps(links: DataFrame, *columns: str) -> DataFrame:
    """``links`` (id, up) as the right side of a join: where each id leads, with further columns."""
    return links.select(F.col("id").alias("at"), F.col("up").alias("next"), *[F.col(c).alias(f"next_{c}") for c in columns])


def circle_members(links: DataFrame) -> DataFrame:
    """The ids that reach themselves by following ``links`` (``id, up``).

    The set of ids reached after 1, 2, 4, ... links only shrinks. Once it stays the same, all its members lie on circles.
    """
    links = materialize(links.where(F.col("up").isNotNull()).select("id", "up"))
    before = None
    while True:
        reached = links.select(F.col("up").alias("id")).distinct()
        size = reached.count()
        if size in (0, before):
            return reached
        before = size
        links = materialize(links.join(_steps(links), F.col("up") == F.col("at")).select("id", F.col("next").alias("up")))


def circle_places(circle: DataFrame) -> DataFrame:
    """``id, first, links``: the least id of each member's circle, and how many links lead to it."""
    state = materialize(circle.select("id", "up", F.struct(F.col("id").alias("first"), F.lit(0).alias("links")).alias("least")))
    step = 1
    while True:
        ahead = F.struct(F.col("next_least.first").alias("first"), (F.col("next_least.links") + step).cast("int").alias("links"))
        moved = state.join(_steps(state, "least"), F.col("up") == F.col("at")).select(
            "id", F.col("next").alias("up"), F.least("least", ahead).alias("least"), (ahead["first"] < F.col("least.first")).alias("changed")
        )
        state = materialize(moved)
        if state.where("changed").isEmpty():
            return state.select("id", "least.*")
        step *= 2


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``id, up``, the totals) without circles: totals of each whole subtree, and its ``levels``."""
    state = materialize(nodes.select("id", "up", *TOTALS, F.lit(0).alias("levels")))
    step = 1
    while not state.where(F.col("up").isNotNull()).isEmpty():
        below = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("above")).agg(
            *[F.sum(c).alias(f"more_{c}") for c in TOTALS], (F.max("levels") + step).alias("deeper")
        )
        state = materialize(
            state.join(below, F.col("id") == F.col("above"), "left")
            .join(_steps(state), F.col("up") == F.col("at"), "left")
            .select(
                "id",
                F.col("next").alias("up"),
                *[(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c) for c in TOTALS],
                F.greatest("levels", "deeper").alias("levels"),
            )
        )
        step *= 2
    return state.drop("up")


def manager_org_coverage(employees: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per manager: people below at any depth, levels, and how far those people completed skills.

    An id that names no employee still counts as a manager. Nobody is below themselves; in a circle each member is below
    all others. ``levels`` is the largest number of links from anyone below.
    """
    progress = (
        coverage.where(F.col("employee_id").isNotNull())
        .groupBy(F.col("employee_id").alias("learner"))
        .agg(F.max("skill_completed").cast("bigint").alias("completing"), F.sum("skill_completed").cast("bigint").alias("skills"))
    )
    people = employees.where(F.col("employee_id").isNotNull())
    people = people.join(progress, people["employee_id"] == progress["learner"], "left").select(
        F.col("employee_id").alias("id"),
        F.col("manager_id").alias("up"),
        F.lit(1).cast("bigint").alias("people"),
        F.coalesce("completing", F.lit(0).cast("bigint")).alias("completing_people"),
        F.coalesce("skills", F.lit(0).cast("bigint")).alias("skills_completed"),
    )
    people = materialize(people)
    unknown = people.select(F.col("up").alias("id")).where(F.col("id").isNotNull()).distinct().join(people, "id", "left_anti")
    nodes = people.unionByName(
        unknown.select("id", F.lit(None).cast("string").alias("up"), *[F.lit(0).cast("bigint").alias(c) for c in TOTALS])
    )

    members = materialize(circle_members(people))
    cut = nodes.join(members.withColumn("member", F.lit(True)), "id", "left")
    totals = subtree_totals(cut.withColumn("up", F.when(F.col("member").isNull(), F.col("up"))))
    own = nodes.select("id", *[F.col(c).alias(f"own_{c}") for c in TOTALS])
    result = totals.join(own, "id")
    if not members.isEmpty():
        places = circle_places(people.select("id", "up").join(members, "id"))
        result = result.join(places, "id", "left")
        circle = Window.partitionBy("first")
        # Whoever is further from the first member meets this one on the way; the others pass the first member before.
        reach = F.col("levels") + F.col("links")
        behind = F.max(reach).over(circle.orderBy(F.desc("links"))) - F.col("links")
        around = F.max(reach).over(circle.orderBy("links").rowsBetween(Window.unboundedPreceding, -1)) + F.count("*").over(circle) - F.col("links")
        shared = result.where(F.col("first").isNotNull()).select(
            "id", *[F.sum(c).over(circle).alias(c) for c in TOTALS], F.greatest(behind, around).alias("levels"), *[f"own_{c}" for c in TOTALS]
        )
        result = result.where(F.col("first").isNull()).drop("first", "links").unionByName(shared)
    return result.where(F.col("people") > F.col("own_people")).select(
        F.col("id").alias("manager_id"),
        (F.col("people") - F.col("own_people")).alias("people"),
        F.col("levels").cast("int").alias("levels"),
        (F.col("completing_people") - F.col("own_completing_people")).alias("completing_people"),
        (F.col("skills_completed") - F.col("own_skills_completed")).alias("skills_completed"),
    )
