"""Calling an external inference service from Spark tasks.

A *client* is any object with ``infer(requests) -> responses``: ``requests`` is a list of
``{"uuid", "company", "title"}`` dicts, ``responses`` a list of ``{"uuid", "seniority"}``
dicts, and an exception means the whole call failed. A *client factory* is a picklable
zero-argument callable; each task builds one client from it for each call that it keeps in
flight, never one per row.

:func:`call_service` sends a DataFrame of requests through ``mapInPandas``:

* requests are packed into calls of at most ``batch_size``; a call never holds two
  requests with the same request id, so answers can be matched back by id. A call of one
  request takes the first response whatever its id (the protocol's original behaviour);
* a missing response or a failed call leaves the request unanswered; nothing is retried
  and the job carries on;
* ``max_calls_per_second`` and ``concurrency`` bound the load on the service for the
  whole job: with ``in_flight`` calls at a time in each task, the requests are spread over at most
  ``concurrency // in_flight`` tasks, and each starts at most ``max_calls_per_second // tasks``
  calls in any one-second window. Waiting for a slow service takes no core, so more calls in
  flight finish sooner on the same cores. Speculative execution must stay off for this stage, or a
  speculative copy could exceed the cap.

The answers are a side effect: materialise them once (see :func:`cachewise.operators.
materialize.materialize`) before more than one action reads them.
"""

from __future__ import annotations

import collections
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachewise.shipping import ensure_importable

ANSWER_SCHEMA = (
    "request_key string, request_id string, call_id bigint, call_size int, seniority int, "
    "answered boolean, error string, call_started_at timestamp, call_finished_at timestamp"
)


class ServiceClient(Protocol):
    def infer(self, requests: list[dict]) -> list[dict]: ...


class RecordedAnswers:
    """A client that answers from a table of recorded answers per exact title.

    ``levels`` maps a title to ``(seniority, responds)``. A listed title that responds
    gets its level (possibly 0), a listed title that does not respond gets no response,
    and an unlisted or null title gets 0. The request id is echoed. Useful for dry runs
    and for replaying a service's known answers.
    """

    def __init__(self, levels: dict[str, tuple[int, bool]]):
        self._levels = levels

    def infer(self, requests: list[dict]) -> list[dict]:
        out = []
        for r in requests:
            level, responds = self._levels.get(r["title"], (0, True)) if r["title"] is not None else (0, True)
            if responds:
                out.append({"uuid": r["uuid"], "seniority": int(level)})
        return out


class RecordedAnswersFactory:
    """Client factory that loads recorded answers from a Parquet table
    ``(title, seniority, responds)`` on shared storage, once per task."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self) -> RecordedAnswers:
        import pyarrow.parquet as pq

        t = pq.read_table(self.path, columns=["title", "seniority", "responds"]).to_pydict()
        return RecordedAnswers(
            {ti: (int(s), bool(r)) for ti, s, r in zip(t["title"], t["seniority"], t["responds"], strict=True)}
        )


class _CallPacer:
    """Sliding-window limiter: at most ``per_second`` call starts in any one second."""

    def __init__(self, per_second: int | None):
        self.per_second = per_second
        self.starts: collections.deque[float] = collections.deque()
        self.turn = threading.Lock()

    def wait(self) -> None:
        if not self.per_second:
            return
        with self.turn:
            if len(self.starts) >= self.per_second:
                gap = self.starts[0] + 1.0 - time.monotonic()
                if gap > 0:
                    time.sleep(gap + 0.001)
                self.starts.popleft()
            self.starts.append(time.monotonic())


def _pack_calls(request_ids: list, batch_size: int) -> list[list[int]]:
    """Group row positions into calls of at most ``batch_size`` with distinct ids.

    Requests sharing an id get different copy numbers (first, second, ... occurrence),
    and a call only holds requests of one copy number, so ids never repeat in a call.
    """
    seen: dict = {}
    layers: dict[int, list[int]] = {}
    for i, rid in enumerate(request_ids):
        copy_no = seen.get(rid, 0)
        seen[rid] = copy_no + 1
        layers.setdefault(copy_no, []).append(i)
    calls = []
    for copy_no in sorted(layers):
        rows = layers[copy_no]
        calls.extend(rows[start : start + batch_size] for start in range(0, len(rows), batch_size))
    return calls


_OUT_COLUMNS = [
    "request_key", "request_id", "call_id", "call_size", "seniority",
    "answered", "error", "call_started_at", "call_finished_at",
]


def _call_partitions(
    client_factory: Callable[[], ServiceClient],
    batch_size: int,
    per_task_rate: int | None,
    in_flight: int = 1,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        attempt = ctx.attemptNumber() if ctx is not None else 0
        slot = threading.local()
        pacer = _CallPacer(per_task_rate)
        n_calls = 0

        def ask(reqs: list[dict]) -> tuple:
            if not hasattr(slot, "client"):
                slot.client = client_factory()
            pacer.wait()
            started = pd.Timestamp.now(tz="UTC")
            try:
                responses, error = slot.client.infer(reqs) or [], None
            except Exception as exc:  # a failed call leaves its requests unanswered
                responses, error = [], f"{type(exc).__name__}: {exc}"
            return responses, error, started, pd.Timestamp.now(tz="UTC")

        pool = ThreadPoolExecutor(in_flight)
        each = pool.map if in_flight > 1 else map
        for batch in batches:
            if batch.empty:
                continue
            keys = batch["request_key"].tolist()
            ids = batch["request_id"].tolist()
            companies = batch["company"].tolist()
            titles = batch["title"].tolist()
            out = {c: [] for c in _OUT_COLUMNS}
            calls = _pack_calls(ids, batch_size)
            requests = ([{"uuid": ids[i], "company": companies[i], "title": titles[i]} for i in call] for call in calls)
            for call, (responses, error, started, finished) in zip(calls, each(ask, requests)):
                call_id = (part << 32) | (attempt << 24) | n_calls
                n_calls += 1
                if len(call) == 1:
                    by_id = {ids[call[0]]: responses[0]} if responses else {}
                else:
                    by_id = {}
                    for r in responses:
                        by_id.setdefault(r.get("uuid"), r)
                for i in call:
                    resp = by_id.get(ids[i])
                    level = None if resp is None or resp.get("seniority") is None else int(resp["seniority"])
                    out["request_key"].append(keys[i])
                    out["request_id"].append(ids[i])
                    out["call_id"].append(call_id)
                    out["call_size"].append(len(call))
                    out["seniority"].append(level)
                    out["answered"].append(resp is not None)
                    out["error"].append(error)
                    out["call_started_at"].append(started)
                    out["call_finished_at"].append(finished)
            yield pd.DataFrame(out).astype({"seniority": "Int32", "call_id": "int64", "call_size": "int32"})
        pool.shutdown()

    return run


def call_service(
    requests: DataFrame,
    client_factory: Callable[[], ServiceClient],
    *,
    request_key: str = "cache_key",
    batch_size: int = 1,
    max_calls_per_second: int | None = None,
    concurrency: int | None = None,
    in_flight: int = 1,
) -> DataFrame:
    """Send ``requests(request_key, request_id, company, title)`` to the service.

    One output row per request: ``request_key, request_id, call_id, call_size, seniority,
    answered, error, call_started_at, call_finished_at``. ``seniority`` is the level of the
    matched response (null when none) and ``answered`` is false exactly when there was no
    response. The rows are computed lazily: materialise them before reuse. ``concurrency`` is by default
    ``in_flight`` calls for each core, or for each shuffle partition if these are more.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ensure_importable(requests.sparkSession)
    reqs = requests.select(
        F.col(request_key).cast("string").alias("request_key"), "request_id", "company", "title"
    )
    # A set number of tasks: left to adaptive execution, requests are so small that all would
    # meet in one.
    session = requests.sparkSession
    if concurrency:
        in_flight = min(in_flight, concurrency)
        tasks = concurrency // in_flight
    else:
        tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), session.sparkContext.defaultParallelism)
    per_task = None
    if max_calls_per_second is not None:
        tasks = max(1, min(tasks, max_calls_per_second))
        per_task = max_calls_per_second // tasks
    reqs = reqs.repartition(tasks, "request_key")
    return reqs.mapInPandas(_call_partitions(client_factory, batch_size, per_task, in_flight), ANSWER_SCHEMA)
