"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Cut-off date of the jobs that take a folder only: birth dates after it count as future dates. It is
# fixed so that such a job gives the same result on any day.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def run_stamp(as_of: dt.date, run_ts: dt.datetime | None = None) -> dt.datetime:
    """The load timestamp of a run: `run_ts` when given, else midnight of `as_of`.

    One value per run, set on the driver and written as a literal, so every row of every table of the
    run carries the same stamp and a rerun with the same parameters writes the same rows.
    """
    return run_ts if run_ts is not None else dt.datetime.combine(as_of, dt.time())


def run_times(as_of: dt.date | None, run_ts: dt.datetime | None) -> tuple[dt.date, dt.datetime]:
    """Cut-off date and load timestamp of a live run: today and now where neither is given."""
    if as_of is None:
        run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
        return run_ts.date(), run_ts
    return as_of, run_stamp(as_of, run_ts)
