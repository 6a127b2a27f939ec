"""Commit markers that prevent readers from seeing partial output from interrupted jobs.

Each attempt writes to its own folder and then creates an empty marker file with the same name. Nothing
is renamed, overwritten or deleted, so this works on object stores as well as on HDFS.
"""

import uuid

from pyspark.sql import SparkSession

from shardmill.sources.filesystem import create_empty_file, list_names


def generate_write_id(sequence_number: int) -> str:
    """Generate a unique write ID that sorts by ``sequence_number``."""
    return f"{sequence_number:010d}-{uuid.uuid4().hex[:12]}"


def write_number(name: str) -> int:
    """Extract the sequence number from an ID created by ``generate_write_id``."""
    return int(name.partition("-")[0])


class CommitMarkers:
    """A folder with one empty marker file per committed write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def complete(self) -> list[str]:
        """Return the IDs of committed writes, oldest first."""
        return list_names(self.spark, self.folder)

    def next_id(self) -> str:
        """Generate a write ID that sorts after all committed IDs, regardless of clock skew."""
        return generate_write_id(max(map(write_number, self.complete()), default=0) + 1)

    def add(self, name: str) -> None:
        """Mark a write as committed."""
        create_empty_file(self.spark, f"{self.folder}/{name}")
