"""Helpers for capturing the physical plans that Spark executes for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_sql_executions(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore().executionsList()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of each action run in the block."""
    prior_executions = _get_sql_executions(spark)
    plans = []
    last_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    yield plans
    reversed_executions = _get_sql_executions(spark).reverseIterator()
    while (
        reversed_executions.hasNext()
        and (execution := reversed_executions.next()).executionId() > last_id
    ):
        plans.insert(0, execution.physicalPlanDescription())


def extract_final_plan(plan: str) -> str:
    """Extract the final operator trees, after adaptive query execution (AQE), from a formatted ``plan``."""
    trees = [section for section in plan.split("\n\n") if "+- " in section]
    return "\n".join(tree.partition("== Initial Plan ==")[0] for tree in trees)
