"""A file-based model registry, keyed by name and version."""

import re
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from fleetglass.functions.dates import utc_now
from fleetglass.operators.regression import LinearModel
from fleetglass.sources import files
from fleetglass.sources.journal import Journal, Record


class RegisteredModel:
    """A named model in a registry directory, with immutable versions numbered from 1.

    Each version is a JSON file containing the feature names, model terms and any saved notes.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(f"a model's name must be a plain word, got {name!r}")
        self._path = files.join(folder, name)
        self._spark = spark

    @property
    def latest_version(self) -> int:
        """The latest version number, or 0 if no version has been saved."""
        return len(self._versions())

    def save(self, model: LinearModel, **notes: Any) -> int:
        """Save a new version and return its number."""
        versions = self._versions()
        versions.add(
            "model", {"model": asdict(model), "notes": notes, "saved_at": utc_now()}
        )
        return len(versions)

    def load(self, version: int | None = None) -> LinearModel:
        """Load a model version, defaulting to the latest."""
        return LinearModel(**self._record(version)["model"])

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the notes saved with a version, defaulting to the latest."""
        return self._record(version)["notes"]

    def _versions(self) -> Journal:
        return Journal(self._spark, self._path)

    def _record(self, version: int | None) -> Record:
        versions = self._versions()
        resolved_version = len(versions) if version is None else version
        if not 1 <= resolved_version <= len(versions):
            raise FileNotFoundError(f"{self._path} has no version {version or 'yet'}")
        return versions[resolved_version - 1]
