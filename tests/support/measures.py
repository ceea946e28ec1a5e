"""Standalone helpers for computing edit distance, tracking Spark jobs and inspecting shuffles."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    previous_costs[j] + (source_char != target_char),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@contextmanager
def jobs_run(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def get_plan_shuffles(df) -> list[tuple[str, list[str]]]:
    """Return the partitioning and input columns of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    return [
        (partitioning, re.findall(r"(\w+)#", columns))
        for columns, partitioning in exchanges
    ]
