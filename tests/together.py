"""Run parametrized test cases concurrently, since jobs on small data spend most time waiting."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor


def run_checks_concurrently(
    request, param_name: str, check: Callable
) -> dict[object, Future]:
    """Run `check` on the `param_name` value of each selected test that uses the calling fixture.

    Return one future per case. Each test calls `result()` on its own future, which re-raises any
    exception from that case.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params[param_name] for test in tests]
    with ThreadPoolExecutor(7) as pool:
        return {case: pool.submit(check, case) for case in cases}
