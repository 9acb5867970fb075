"""Exceptions that abort a job before it publishes any output."""

from __future__ import annotations

from collections.abc import Mapping


class RunStopped(Exception):
    """Base class for expected pipeline failures. The CLI maps these to exit status 1."""


class MissingInput(RunStopped):
    """A layer that the job reads does not exist or holds no matching file."""


class IncompatibleTableError(RunStopped):
    """The merge target was written without a log, or with a different log."""


class DataValidationError(RunStopped):
    """The input exists but failed validation."""


class MalformedRawDataError(DataValidationError):
    """Raw files or records could not be parsed, and the job does not allow malformed input."""


class IngestConflictError(DataValidationError):
    """A load or file differs from the one already ingested under the same name."""


class ContractViolationError(DataValidationError):
    """Rows violate the data contract. ``violations`` maps each reported rule to its count."""

    def __init__(self, violations: Mapping[str, int], cases_path: str | None = None):
        self.violations = dict(violations)
        self.cases_path = cases_path
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in self.violations.items()
        )
        hint = f"; every failure case is listed in {cases_path}" if cases_path else ""
        super().__init__(f"data contract broken: {summary}{hint}")


class DiscardLimitExceededError(DataValidationError):
    """Cleaning dropped more rows than the limit allows. ``share_pct`` is None for empty input."""

    def __init__(self, share_pct: float | None, limit_pct: float):
        self.share_pct = share_pct
        self.limit_pct = limit_pct
        reason = (
            "there are no rows to clean"
            if share_pct is None
            else f"cleaning discarded {share_pct:.2f}% of the rows"
        )
        super().__init__(f"{reason} (limit: {limit_pct}%); investigate the raw data")


class SurrogateKeyCollisionError(DataValidationError):
    """Two members of a dimension hash to the same surrogate key."""
