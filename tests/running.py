"""Helpers for running a streaming job in the background and polling its output."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aqcast.settings import StreamSettings


@dataclass(frozen=True)
class BackgroundJob:
    """Handle to a job running in a background thread."""

    future: Future

    def wait_for(self, get_actual: Callable[[], object], expected: object) -> None:
        """Poll until `get_actual` returns `expected`; fail on timeout or if the job exits first."""
        deadline = time.monotonic() + 180
        while (actual := get_actual()) != expected:
            assert not self.future.done(), self.future.exception()
            assert time.monotonic() < deadline, actual
            time.sleep(0.5)

    def result(self) -> DataFrame:
        """Return the job's result once it has stopped."""
        return self.future.result()


@contextmanager
def running(
    job: Callable, spark: SparkSession, data: Path, out: Path
) -> Iterator[BackgroundJob]:
    """Run a job in the background with a processing-time trigger, and stop it on exit."""
    settings = StreamSettings(trigger_interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(data), str(out), settings)
        try:
            yield BackgroundJob(future)
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
