"""Commit log that publishes directories atomically, so a job can be interrupted at any point.

Data is written to a new directory and becomes visible only once a commit record references it.
Uncommitted data from an interrupted job is never read. Each log supports one writer at a time.
"""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from chronocite.sources import files


@dataclass(frozen=True)
class Commit:
    """A completed write, with its label, data directory and metadata."""

    label: str
    folder: str
    notes: dict[str, Any]


class CommitLog:
    """An append-only, ordered log of the commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits so far, including those made by other processes."""
        while files.exists(self._spark, record_path := self._next_record()):
            entry = json.loads(files.read_marker(self._spark, record_path))
            data_dir = f"{self._root}/{entry['folder']}"
            self._known.append(Commit(entry["label"], data_dir, entry["notes"]))
        return list(self._known)

    def find(self, label: str) -> Commit | None:
        """Return the commit with ``label``, or ``None`` if there is none."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def new_folder(self) -> str:
        """Return a unique directory path for the next commit's data."""
        return f"{self._root}/data/{uuid.uuid4().hex}"

    def commit(self, label: str, data_dir: str, metadata: dict[str, Any]) -> Commit:
        """Publish ``data_dir``. Fails if another writer committed since the log was last read."""
        entry = {
            "label": label,
            "folder": data_dir.removeprefix(f"{self._root}/"),
            "notes": metadata,
        }
        files.write_marker(self._spark, self._next_record(), json.dumps(entry))
        self._known.append(Commit(label, data_dir, metadata))
        return self._known[-1]

    def _next_record(self) -> str:
        return f"{self._root}/commits/{len(self._known):08d}.json"
