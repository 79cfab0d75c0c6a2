"""Management chains by pointer jumping.

Each employee starts pointing at its manager. In every round, each employee
whose chain is not yet resolved jumps to its pointer's pointer (doubling the
distance covered), or, when the pointer is resolved, inherits its top and adds
its depth. A chain of depth D therefore resolves in about log2(D) rounds, each
one distributed equi-join. If a round resolves nobody, every remaining
employee's walk can never end: it sits in, or leads into, a cycle. (If any chain
of depth d resolved, all depths below d exist along it, so an empty round
means no deeper chain exists.)

Each round's state is checkpointed to the shared folder so the plan stays
short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainlytics.operators.materialize import materialize

OK, BROKEN, CYCLE = "ok", "broken", "cycle"
MAX_ROUNDS = 64


def management_chain(employees: DataFrame) -> DataFrame:
    """Per employee: top manager, links followed, and chain status.

    A chain ends at an employee with no manager or managing themself ('ok'), or
    at a manager id naming no employee ('broken', the top being the last known
    employee). Employees whose walk revisits someone get 'cycle', with NULL top
    and depth. Ids compare exactly; NULL employee ids are left out.
    """
    people = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "manager_id")
    known = people.select(F.col("employee_id").alias("_known"))
    start = people.join(known, people["manager_id"] == known["_known"], "left")
    is_top = F.col("manager_id").isNull() | (F.col("manager_id") == F.col("employee_id"))
    is_broken = ~is_top & F.col("_known").isNull()
    state = materialize(
        start.select(
            "employee_id",
            F.when(is_top | is_broken, F.lit(None)).otherwise(F.col("manager_id")).alias("anc"),
            F.when(is_top | is_broken, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            (is_top | is_broken).alias("done"),
            F.when(is_top | is_broken, F.col("employee_id")).alias("top"),
            F.when(is_top, F.lit(OK)).when(is_broken, F.lit(BROKEN)).alias("status"),
        )
    )
    for _ in range(MAX_ROUNDS):
        pending = state.where(~F.col("done"))
        if pending.isEmpty():
            break
        target = state.select(
            F.col("employee_id").alias("t_id"),
            F.col("anc").alias("t_anc"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("top").alias("t_top"),
            F.col("status").alias("t_status"),
        )
        stepped = pending.join(target, pending["anc"] == target["t_id"], "inner").select(
            "employee_id",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_anc")).alias("anc"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
            F.when(F.col("t_done"), F.col("t_top")).alias("top"),
            F.when(F.col("t_done"), F.col("t_status")).alias("status"),
        )
        next_state = materialize(state.where(F.col("done")).unionByName(stepped))
        resolved_now = next_state.where(F.col("done")).count() - state.where(F.col("done")).count()
        state = next_state
        if resolved_now == 0:
            break
    return state.select(
        "employee_id",
        F.when(F.col("done"), F.col("top")).alias("top_manager_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("status")).otherwise(F.lit(CYCLE)).alias("status"),
    )
