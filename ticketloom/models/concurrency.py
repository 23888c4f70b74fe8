"""Concurrent calls to a remote language model, with a timeout on each call."""

import threading
import time
from collections.abc import Sequence
from concurrent.futures import FIRST_COMPLETED, Future, InvalidStateError, wait
from contextlib import suppress
from dataclasses import dataclass

from ticketloom.models.interfaces import Call, LanguageModel


@dataclass(frozen=True)
class ConcurrentModel:
    """Wrap a thread-safe `model` to run up to `concurrency` calls per task, each with a `deadline_seconds` timeout.

    The wrapper is itself a `LanguageModel`, so any job accepts it. A call that times out fails and frees its slot.
    Python cannot kill a thread, so that call keeps running and its result is discarded. Once a worker has
    `max_threads` live threads, the model is considered unavailable and new calls fail fast until some of them exit.
    """

    model: LanguageModel
    concurrency: int = 8
    deadline_seconds: float = 60.0
    max_threads: int = 1_000

    def __post_init__(self):
        if not 0 < self.concurrency < self.max_threads or self.deadline_seconds <= 0:
            raise ValueError(
                "concurrency must lie between 0 and max_threads, and deadline_seconds be positive."
            )

    def __call__(self, call: Call) -> str:
        return self.answer_all([call])[0].result()

    def answer_all(self, calls: Sequence[Call]) -> list[Future]:
        """Run the calls and return a completed future for each, in order, holding its result or exception."""
        futures, deadlines = [Future() for _ in calls], {}
        for call, future in zip(calls, futures):
            _await_calls(deadlines, leaving=self.concurrency - 1)
            if threading.active_count() >= self.max_threads:
                future.set_exception(TimeoutError("Too many earlier calls still hang."))
            else:
                deadlines[future] = time.monotonic() + self.deadline_seconds
                # Use a daemon thread: pool threads are joined at exit, so a hung call would block worker shutdown.
                threading.Thread(
                    target=self._answer, args=(call, future), daemon=True
                ).start()
        _await_calls(deadlines, leaving=0)
        return futures

    def _answer(self, call: Call, future: Future) -> None:
        with suppress(InvalidStateError):
            try:
                future.set_result(self.model(call))
            except BaseException as exc:
                future.set_exception(exc)


def _await_calls(deadlines: dict[Future, float], leaving: int) -> None:
    """Block until at most `leaving` calls are pending, removing completed and timed-out calls from `deadlines`."""
    while len(deadlines) > leaving:
        wait(deadlines, min(deadlines.values()) - time.monotonic(), FIRST_COMPLETED)
        for future, deadline in list(deadlines.items()):
            if future.done() or deadline <= time.monotonic():
                with suppress(InvalidStateError):
                    future.set_exception(
                        TimeoutError("The model gave no answer in time.")
                    )
                del deadlines[future]
