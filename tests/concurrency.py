"""Run independent test cases concurrently, since a single query on small tables leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 6

_FUTURE_KEY = pytest.StashKey[Future]()


def run_cases_concurrently[T](
    request: pytest.FixtureRequest, func: Callable[..., T]
) -> T:
    """Return the result of calling ``func`` with the current test case's parameters.

    The first call also runs the other selected cases of the same test or, when called from a fixture, of all tests
    that use the fixture. Each case then receives its own result or exception.
    """

    def should_run(item: pytest.Function) -> bool:
        related = (
            request.fixturename in item.fixturenames
            if request.fixturename
            else item.function is request.function
        )
        return related and not any(mark.args[0] for mark in item.iter_markers("skipif"))

    if _FUTURE_KEY not in request.node.stash:
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for item in filter(should_run, request.session.items):
                item.stash[_FUTURE_KEY] = pool.submit(func, **item.callspec.params)
    return request.node.stash[_FUTURE_KEY].result()
