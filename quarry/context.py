"""Run context: the values fixed once per run and stamped on every published row."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_RUN_TIME = dt.datetime(2025, 11, 1, 2, 0, 0, tzinfo=dt.timezone.utc)


def folder_name(key: str) -> str:
    """A run key as part of a path."""
    return key.replace("|", "_").replace(":", "").replace("+", "")


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one run. The clock is a parameter, read once, never re-read mid-run."""

    run_time: dt.datetime = DEFAULT_RUN_TIME
    country: str | None = None
    dataset_id: str = "dataset"
    dataset_name: str = "Dataset"
    base_path: str = "/"
    catalog_file: str = "catalog.parquet"
    note: str = ""

    @property
    def utc_time(self) -> dt.datetime:
        t = self.run_time
        return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)

    @property
    def year(self) -> int:
        return self.utc_time.year

    @property
    def month(self) -> int:
        return self.utc_time.month

    @property
    def key(self) -> str:
        """Identifies a run, so a rerun with the same parameters can find what an earlier attempt logged."""
        return f"{self.dataset_id}|{self.country}|{self.utc_time.isoformat()}"

    @property
    def folder(self) -> str:
        """The run key as a folder name."""
        return folder_name(self.key)
