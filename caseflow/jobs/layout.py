"""Input and output paths of a project."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ProjectLayout:
    """Directory layout under a project's ``root``, which may be on any file system that Spark can access."""

    root: str

    @property
    def raw_export(self) -> str:
        """Path to the hospital's semicolon-separated export files. Jobs never write here."""
        return f"{self.root}/data/raw"

    @property
    def event_log(self) -> str:
        """Path to the cleaned, sorted CSV log."""
        return f"{self.root}/data/event_log"

    @property
    def features(self) -> str:
        """Path to the Parquet feature table, with one row per encounter."""
        return f"{self.root}/data/encounter_features"

    @property
    def models(self) -> str:
        """Path to the versioned duration models."""
        return f"{self.root}/models"

    @property
    def reports(self) -> str:
        """Path to the reports directory, with one subdirectory per report."""
        return f"{self.root}/reports"

    def report(self, name: str) -> str:
        """Return the path to the named report."""
        return f"{self.reports}/{name}"
