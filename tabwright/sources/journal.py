"""Durable storage for small JSON documents: fitted models, reports and table manifests."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession

from tabwright.sources.files import (
    create_text_file,
    exists,
    join_path,
    list_names,
    read_text,
)

_ENTRY_NAME_PATTERN = re.compile(r"(\d+)\.json")


class Journal:
    """An append-only log of numbered JSON files, each written atomically. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, journal_dir: str) -> None:
        self._spark = spark
        self._folder = journal_dir
        self._last_seen: int | None = None

    def append(self, document: dict[str, Any]) -> None:
        """Append a document to the journal."""
        create_text_file(
            self._spark,
            self._file(self._last_number() + 1),
            json.dumps(document, indent=1),
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest document, or ``None`` if the journal is empty."""
        sequence_number = self._last_number()
        return self._read(sequence_number) if sequence_number else None

    def entries(self) -> list[dict[str, Any]]:
        """Return all documents, oldest first."""
        return [self._read(sequence_number) for sequence_number in self._numbers()]

    def _numbers(self) -> list[int]:
        matches = map(
            _ENTRY_NAME_PATTERN.fullmatch, list_names(self._spark, self._folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _last_number(self) -> int:
        """Return the last sequence number. Lists the directory only once so long-running streams do not slow down."""
        if self._last_seen is None:
            self._last_seen = max(self._numbers(), default=0)
        while exists(self._spark, self._file(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(read_text(self._spark, self._file(sequence_number)))

    def _file(self, sequence_number: int) -> str:
        return join_path(self._folder, f"{sequence_number:08d}.json")
