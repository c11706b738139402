"""Atomic commits to a folder using a manifest log.

Data is first written to uniquely named subfolders. It is committed once the next numbered manifest,
a small JSON file, references it. A job that fails midway leaves the previous state intact.
Each folder supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from treelab.sources.folders import create_text_file, exists, read_text


class Manifests:
    """A folder's log of manifests, with consecutive versions starting at 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._known = 0

    def count(self) -> int:
        """Count the manifests, using exponential search to avoid listing the folder."""
        step = 1
        while exists(self.spark, self._path(self._known + step - 1)):
            self._known, step = self._known + step, 2 * step
        while step := step // 2:
            self._known += step * exists(self.spark, self._path(self._known + step - 1))
        return self._known

    def read(self, version: int) -> dict:
        """Read the manifest with the given version."""
        return json.loads(read_text(self.spark, self._path(version)))

    def latest(self) -> dict | None:
        """Return the latest manifest, or None if the log is empty."""
        count = self.count()
        return self.read(count - 1) if count else None

    def new_name(self) -> str:
        """Generate a unique subfolder name for the next manifest to reference."""
        return f"{self.count():08d}-{uuid.uuid4().hex[:12]}"

    def add(self, manifest: dict) -> None:
        """Commit `manifest` after the last version this instance has seen.

        Raises `FileExistsError` if another writer committed first.
        """
        create_text_file(self.spark, self._path(self._known), json.dumps(manifest))
        self._known += 1

    def _path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:08d}.json"
