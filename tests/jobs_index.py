"""Query names mapped to the library jobs, for tests that run them by name."""

from frostmart.jobs.registry import JOBS

__all__ = ["JOBS"]
