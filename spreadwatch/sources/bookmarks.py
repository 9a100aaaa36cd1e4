"""Small key-value state that a job persists between runs."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass

from spreadwatch.sources import files
from spreadwatch.sources.lake import Lake


@dataclass(frozen=True)
class Bookmark:
    """Job state that alternates between two files, so the prior version survives a torn write."""

    lake: Lake
    name: str

    def read(self) -> dict:
        """Return the most recently saved values, or an empty dict if there are none."""
        return self._newest()[1]

    def save(self, **values: object) -> None:
        """Save a new version that replaces all stored values."""
        version = self._newest()[0] + 1
        files.write_text(
            self.lake.spark, self._path(version), json.dumps([version, values])
        )

    def _path(self, version: int) -> str:
        return f"{self.lake.root}/bookmarks/{self.name}-{version % 2}.json"

    def _newest(self) -> list:
        versions = [[0, {}]]
        for path in map(self._path, range(2)):
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(files.read_text(self.lake.spark, path)))
        return max(versions, key=lambda entry: entry[0])
