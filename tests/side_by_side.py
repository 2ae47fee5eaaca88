"""Run slow parametrized test cases concurrently, since Spark jobs on small data mostly wait."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from staylake.scratch import scratch_scope


def run_selected_cases(request, spark, param_name, run_case, **fixed_params):
    """Call ``run_case`` for each value of ``param_name`` in the requesting module's selected tests.

    Return completed futures keyed by value, so that each test gets its own result or exception.
    """

    def run_in_scratch_scope(value):
        with scratch_scope(spark):
            return run_case(value)

    items = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in items if param_name in item.fixturenames)
    values = [
        case[param_name] for case in cases if fixed_params.items() <= case.items()
    ]
    with ThreadPoolExecutor(5) as pool:
        return {value: pool.submit(run_in_scratch_scope, value) for value in values}
