"""Where a study run writes its tables.

Outputs go to a shared folder: ``casestream.output.dir`` when set, otherwise a ``casestream``
folder under the cluster's ``spark.checkpoint.dir``. Every run gets its own sub-folder, so
concurrent runs never overwrite each other's intermediate tables.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's settings (no machine-local fallback)."""
    root = spark.conf.get("casestream.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or casestream.output.dir) on the session"
        )
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Paths of one run's tables."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> Workspace:
        return cls(posixpath.join(shared_root(spark), "casestream", f"{label}-{uuid.uuid4().hex[:12]}"))

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    @property
    def cohort(self) -> str:
        return self.path("cohort")

    @property
    def subject_log(self) -> str:
        return self.path("subject_log")

    @property
    def subjects(self) -> str:
        return self.path("subject_info")

    @property
    def windowed_events(self) -> str:
        return self.path("windowed_events")

    @property
    def sorted_events(self) -> str:
        return self.path("sorted_events")

    @property
    def streams(self) -> str:
        return self.path("event_streams")

    @property
    def cleaned_streams(self) -> str:
        return self.path("cleaned_event_streams")

    @property
    def profile(self) -> str:
        return self.path("measurement_profile")

    @property
    def template(self) -> str:
        return self.path("rules_template")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")
