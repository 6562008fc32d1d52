"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import inspect
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.donorkeep.concurrentJobs"

_POOL_PROPERTY = "spark.scheduler.pool"


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run the steps on a thread pool and return their results in order, or raise the first failure."""
    thread_pool = ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_SETTING, "8")))
    try:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        thread_pool.shutdown(cancel_futures=True)


def in_pool(spark: SparkSession, name: str, step: Callable):
    """Run a step in a dedicated scheduler pool, named ``name`` and prefixed with the caller's pool, if any.

    Under fair scheduling, this keeps one step's short jobs from queueing behind another step's long jobs.
    """
    sc = spark.sparkContext
    parent_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(
        _POOL_PROPERTY, f"{parent_pool}.{name}" if parent_pool else name
    )
    try:
        return step()
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, parent_pool)


def run_dag(spark: SparkSession, steps: Mapping[str, Callable], **inputs) -> dict:
    """Run each step in its own scheduler pool once its dependencies are ready, and return the results by name.

    A step's parameter names declare its dependencies: ``inputs`` values or earlier steps. Steps downstream of a
    failure are skipped; the rest run to completion, and then the first failure is raised.
    """
    futures: dict[str, Future] = {}

    def run_step(name: str, deps: list[str]):
        args = [inputs[dep] if dep in inputs else futures[dep].result() for dep in deps]
        return in_pool(spark, name, partial(steps[name], *args))

    deps_by_step = {}
    for name, step in steps.items():
        deps = list(inspect.signature(step).parameters)
        if missing := set(deps) - inputs.keys() - deps_by_step.keys():
            raise ValueError(
                f"The step {name} needs {sorted(missing)}, which nothing before it supplies"
            )
        deps_by_step[name] = deps
    with ThreadPoolExecutor(len(steps)) as thread_pool:
        for name, deps in deps_by_step.items():
            futures[name] = thread_pool.submit(
                inheritable_thread_target(spark)(partial(run_step, name, deps))
            )
    return {name: future.result() for name, future in futures.items()}
