"""Identity of one run: an id and a clock fixed for all its stages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from feedworks.session import new_run_id


@dataclass(frozen=True)
class Run:
    """Run id and run time stamped on every row one run writes."""

    run_id: str
    run_ts: datetime

    @staticmethod
    def start(run_id: str | None = None, run_ts: datetime | None = None) -> Run:
        ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
        return Run(run_id or new_run_id(), ts)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def short_error(failure: Exception) -> str:
    """The first line of an error, for a run's report."""
    return f"{type(failure).__name__}: {failure}".splitlines()[0][:500]
