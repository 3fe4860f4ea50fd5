"""Retry a failed load without losing or duplicating rows."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from jsonquay.ledger import BaseLedger
from jsonquay.sinks.exactly_once import append_once
from jsonquay.sinks.table import Table

log = logging.getLogger(__name__)


class RetriesExhausted(RuntimeError):
    """Raised when all allowed load attempts have failed. The message includes the last error."""


def with_retries(
    operation: Callable[[], object], ledger: BaseLedger, load_id: str, max_retries: int
) -> int:
    """Call ``operation`` until it succeeds or retries are exhausted; return the attempt count.

    Each failure reason is recorded in the ledger. The retry count resets on every call.
    """
    for attempt in range(1, max(max_retries, 0) + 2):
        try:
            operation()
            return attempt
        except Exception as error:
            last_error, reason = error, f"{type(error).__name__}: {error}"
            log.warning(
                "attempt %d at %s failed: %s", attempt, load_id, reason.splitlines()[0]
            )
            ledger.extend(load_id + ".failure-{}", reason=reason)
    raise RetriesExhausted(
        f"{load_id} failed {attempt} times: {reason}"
    ) from last_error


def load_with_retries(
    read_rows: Callable[[], DataFrame],
    table: Table,
    state_dir: str,
    load_id: str,
    max_retries: int = 2,
) -> list[str]:
    """Append the rows exactly once, and return every failure reason ever recorded for the load.

    All progress is stored in ``state_dir``, so a new process with the same ``load_id`` resumes
    where a previous one crashed or exhausted its retries.
    """
    ledger = BaseLedger(table.spark, state_dir)

    def attempt_load() -> None:
        append_once(read_rows(), table, ledger, load_id)

    with_retries(attempt_load, ledger, load_id, max_retries)
    return [entry["reason"] for entry in ledger.series(load_id + ".failure-{}")]
