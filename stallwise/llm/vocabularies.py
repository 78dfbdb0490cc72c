"""Tokenizer file readers. Files are read once on the driver and shipped with the job, so executors need no local copy."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark.sql import SparkSession

from stallwise.sources import files


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    return read_model(spark, path).decode()


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a file as bytes from local disk or, if the path has a URI scheme, from a Spark-supported file system."""
    return files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read merge ranks from a .tiktoken file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = (
        line.split()
        for line in read_vocabulary(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}
