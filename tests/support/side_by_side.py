"""Running the cases of a test module at the same time, since one small job leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def submit_test_cases(request, run: Callable) -> Iterator[dict[str, Future]]:
    """For a module fixture: `run` on the parameters of each selected test, by the test's id."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.nodeid: pool.submit(run, **item.callspec.params) for item in items}
    pool.shutdown(cancel_futures=True)
