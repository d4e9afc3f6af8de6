"""Staging area that makes table rewrites recoverable after an interruption at any point."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazeline.sources.counting import Counts, Metrics, write_with_metrics
from hazeline.sources.paths import SharedPath


class Manifest(NamedTuple):
    """Commit metadata for a completed staging write.

    `emptied` lists the partitions to truncate, as SQL literals. If it is `None`, the staged rows
    overwrite the whole table.
    """

    stage_id: str
    change: str | None
    emptied: list[str] | None


class Staging:
    """A table's staging area. Call `write` and `seal`, publish the data, then `mark_published`.

    The publish marker is stored outside the data directory, so an interrupted overwrite of that
    directory cannot make partially deleted data appear unpublished.
    """

    def __init__(self, staging_dir: SharedPath) -> None:
        self.rows_path = f"{staging_dir}/rows"
        self._manifest = staging_dir / "rows/_manifest"
        self._published = staging_dir / "published"

    def write(
        self, df: DataFrame, metrics: Metrics = (), partition_by: str | None = None
    ) -> Counts:
        """Overwrite the staged data, which also removes the previous manifest."""

        def write_parquet(observed_df: DataFrame) -> None:
            writer = observed_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.rows_path, "overwrite", partition_by)

        return write_with_metrics(df, write_parquet, metrics)

    def seal(self, change: str | None, emptied: list[str] | None) -> None:
        """Write the manifest to mark staging as complete. This is the rewrite's commit point."""
        self._manifest.write_note(Manifest(uuid.uuid4().hex, change, emptied)._asdict())

    def sealed(self) -> Manifest | None:
        """Return the staging manifest, or `None` if it is missing or partially written."""
        fields = self._manifest.read_note()
        return fields and Manifest(**fields)

    def unpublished(self) -> Manifest | None:
        """Return the manifest if the staged data is committed but not yet published."""
        manifest = self.sealed()
        return (
            manifest
            if manifest and manifest.stage_id != self._published.read_note()
            else None
        )

    def mark_published(self, manifest: Manifest) -> None:
        """Record that the staged data has been published to the table."""
        self._published.write_note(manifest.stage_id)

    def was_used(self) -> bool:
        """Return whether data has ever been published from this staging area."""
        return self._published.exists()
