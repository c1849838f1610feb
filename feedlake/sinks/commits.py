"""Several tables that change together: a record names the folders that count.

Everything a run makes lies in new folders.  One small record then makes all of it visible
at once; until it is there, readers see what the record before names.  Records are numbered
and never change, so a run that started from an older one fails instead of undoing work.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from feedlake import files


class CommitLog:
    """Numbered records below ``folder``; each is a dict of what belongs together."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest record; 0 and nothing before the first."""
        found = [name for name in files.names(self.spark, self.folder) if name.endswith(".json")]
        if not found:
            return 0, {}
        return int(found[-1].removesuffix(".json")), json.loads(files.read_text(self.spark, f"{self.folder}/{found[-1]}"))

    def publish(self, after: int, state: dict) -> int:
        """Make ``state`` the record that follows ``after``."""
        files.create_text(self.spark, f"{self.folder}/{after + 1:09d}.json", json.dumps(state))
        return after + 1
