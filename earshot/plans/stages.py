"""Named job stages that log their duration and identify where a failure occurred."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a job fails in ``stage``. No later stage has run, and the call is safe to retry."""

    def __init__(self, stage: str):
        super().__init__(f"Stage '{stage}' failed")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the block's duration and wrap any exception it raises in `StageFailed`."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("Stage '%s' failed: %s", name, str(error).partition("\n")[0])
        raise StageFailed(name) from error
    log.info("Stage '%s' took %.1f s", name, time.monotonic() - start_time)
