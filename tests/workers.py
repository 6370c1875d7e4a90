"""Run test files in parallel worker processes, since a test on small tables uses only about one CPU core."""

import contextlib
import io
from collections import defaultdict
from multiprocessing import Queue, get_context
from queue import Empty

import pytest


def run_in_workers(session: pytest.Session, n_workers: int) -> None:
    """Distribute the selected tests across workers by file and report their results in the main session."""
    node_ids_by_file = defaultdict(list)
    for item in session.items:
        node_ids_by_file[str(item.path)].append(item.nodeid)
    context = get_context("spawn")
    files, reports = context.Queue(), context.Queue()
    for node_ids in [
        *sorted(node_ids_by_file.values(), key=len, reverse=True),
        *[None] * n_workers,
    ]:
        files.put(node_ids)
    arguments = [
        *node_ids_by_file,
        f"--rootdir={session.config.rootpath}",
        "--workers=1",
        "-p",
        "no:cacheprovider",
    ]
    arguments.append(f"--tb={session.config.option.tbstyle}")
    workers = [
        context.Process(target=_run_worker, args=(arguments, files, reports))
        for _ in range(n_workers)
    ]

    hook = session.config.hook
    pending_node_ids = {item.nodeid for item in session.items}
    for worker in workers:
        worker.start()
    try:
        while not session.shouldfail and (
            any(worker.is_alive() for worker in workers) or not reports.empty()
        ):
            with contextlib.suppress(Empty):
                report = hook.pytest_report_from_serializable(
                    config=session.config, data=reports.get(timeout=1)
                )
                hook.pytest_runtest_logreport(report=report)
                if report.when == "teardown":
                    pending_node_ids.discard(report.nodeid)
    finally:
        files.cancel_join_thread()
        for worker in workers:
            worker.terminate()
    if pending_node_ids and not session.shouldfail:
        session.shouldfail = (
            f"a worker died, and {len(pending_node_ids)} tests did not finish"
        )
    if session.shouldfail:
        raise session.Failed(session.shouldfail)


def _run_worker(arguments: list[str], files: Queue, reports: Queue) -> None:
    with contextlib.redirect_stdout(io.StringIO()):
        pytest.main(arguments, [_WorkerPlugin(files, reports)])


class _WorkerPlugin:
    """Pytest plugin that runs tests from the `files` queue and sends serialized results to the `reports` queue."""

    def __init__(self, files: Queue, reports: Queue):
        self._files = files
        self._reports = reports
        self._config = None

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        self._config, items_by_node_id = session.config, {
            item.nodeid: item for item in session.items
        }
        for node_ids in iter(self._files.get, None):
            session.items = [items_by_node_id[node_id] for node_id in node_ids]
            for item, next_item in zip(session.items, [*session.items[1:], None]):
                session.config.hook.pytest_runtest_protocol(
                    item=item, nextitem=next_item
                )
        return True

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        self._reports.put(
            self._config.hook.pytest_report_to_serializable(
                config=self._config, report=report
            )
        )
