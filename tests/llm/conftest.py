"""Fixtures for the tokenizer folder and a small source corpus with edge cases."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(data_folder: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus of 1,000 documents plus labels and embeddings, with nulls and near-duplicates injected."""
    tables = {
        name: pq.read_table(data_folder / "sf0.01" / f"{name}.parquet")
        for name in TABLES
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}
    nullable_columns = {
        "documents": ("text", "lang"),
        "labels": ("quality", "toxic"),
        "embeddings": ("embedding",),
    }
    for name, columns in nullable_columns.items():
        for offset, column in enumerate(columns):
            for row in rows[name][offset::97]:
                row[column] = None
    rng = np.random.default_rng(0)
    for previous_row, row in zip(rows["embeddings"][1:60], rows["embeddings"][2:60]):
        row["embedding"] = (
            previous_row["embedding"] + rng.normal(0, rng.uniform(0, 0.15), 64)
        ).tolist()
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(corpus: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)
