"""Progress tracking for monthly runs, using empty marker files on shared storage.

    <month>/files-<digest>/<load_id>          maps the month's Bronze file names to the load they contain
    <month>/<load_id>/delivery-<digest>       records the source delivery of the load
    <month>/<load_id>/<stage>-<n>-<digest>    the stage's n-th entry: it completed with these inputs

A load id is the `_ingested_at` of the month's Bronze rows, in microseconds. Markers are looked up by
the load actually stored in Bronze, so a new load invalidates all older ones. Only a stage's latest
entry counts, so inputs that change and then revert are reprocessed both times.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from fareflow.sources.files import Folder


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load_in(self, month: str, files: Iterable[str]) -> int | None:
        """Return the latest load id recorded for exactly these Bronze files, or None."""
        return max(
            map(int, self._folder.names(f"{month}/files-{_digest(sorted(files))}")),
            default=None,
        )

    def note_files(self, month: str, load_id: int, files: Iterable[str]) -> None:
        self._folder.touch(f"{month}/files-{_digest(sorted(files))}/{load_id}")

    def has_delivery(self, month: str, load_id: int, delivery: object) -> bool:
        return self._folder.exists(f"{month}/{load_id}/delivery-{_digest(delivery)}")

    def note_delivery(self, month: str, load_id: int, delivery: object) -> None:
        self._folder.touch(f"{month}/{load_id}/delivery-{_digest(delivery)}")

    def entries(self, month: str, load_id: int, stage: str) -> list[str]:
        return sorted(
            name
            for name in self._folder.names(f"{month}/{load_id}")
            if name.startswith(f"{stage}-")
        )

    def is_current(self, month: str, load_id: int, stage: str, inputs: object) -> bool:
        """Check whether the stage's latest entry records completion with these inputs."""
        return any(
            entry.endswith(_digest(inputs))
            for entry in self.entries(month, load_id, stage)[-1:]
        )

    def note_stage(self, month: str, load_id: int, stage: str, inputs: object) -> None:
        sequence_number = len(self.entries(month, load_id, stage))
        self._folder.touch(
            f"{month}/{load_id}/{stage}-{sequence_number:06d}-{_digest(inputs)}"
        )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:24]
