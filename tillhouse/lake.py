"""Storage layout of the data lake zones."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Storage locations of a data lake. Each may be any path or URI that Spark can write to.

    Attributes:
        raw: JSON lines, partitioned by arrival hour as ``YYYY/MM/DD/HH``.
        curated: the Parquet sales table and, in a separate directory, stored query results.
        summaries: one small Parquet table per summary.
        errors: rejected records and lines, which no table reads as sales.
        state: job state persisted between runs, such as streaming checkpoints.
    """

    raw: str
    curated: str
    summaries: str
    errors: str
    state: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with each zone in a subdirectory of ``root`` named after it."""
        root = root.rstrip("/")
        return cls(
            raw=f"{root}/raw",
            curated=f"{root}/curated",
            summaries=f"{root}/summaries",
            errors=f"{root}/errors",
            state=f"{root}/state",
        )

    @property
    def sales(self) -> str:
        return f"{self.curated}/sales"

    @property
    def query_results(self) -> str:
        return f"{self.curated}/query-results"

    @property
    def regional_summary(self) -> str:
        return self.summary("daily_sales_summary")

    @property
    def dead_letters(self) -> str:
        return f"{self.errors}/dead_letters"

    @property
    def recovered_events(self) -> str:
        return f"{self.errors}/recovered_events"

    @property
    def rejected_lines(self) -> str:
        return f"{self.errors}/rejected_lines"

    @property
    def quarantine(self) -> str:
        return f"{self.errors}/quarantine"

    @property
    def raw_key_profiles(self) -> str:
        return f"{self.state}/raw_key_profiles"

    def summary(self, name: str) -> str:
        return f"{self.summaries}/{name}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.state}/checkpoints/{stream}"
