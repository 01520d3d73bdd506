"""Atomic commits for the folders that Spark writes.

Overwriting a folder in place loses the old rows if the job fails midway, and cannot be done while
the folder is being read. So Spark always writes to a new subfolder of ``data/``, partitioned by
cluster, and a numbered manifest in ``versions/`` then lists the partition folders, or parts, that
make up the result. Readers use the highest-numbered manifest. Published parts are immutable.
"""

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrameWriter

from oilwake.filesystem import Folder

# Identifies the subfolders that this process writes, which are the only ones it will ever remove.
_RUN = uuid.uuid4().hex[:12]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; retry the write."""


@dataclass(frozen=True)
class Version:
    """A manifest of part paths, relative to their table. Version 0 precedes the first write."""

    number: int = 0
    parts: tuple[str, ...] = ()
    layout: dict = field(default_factory=dict)


def latest_version(folder: Folder) -> Version:
    manifest_files = [
        name for name in folder.names("versions") if name.endswith(".json")
    ]
    if not manifest_files:
        return Version()
    manifest = json.loads(folder.read_text(f"versions/{manifest_files[-1]}"))
    number = int(manifest_files[-1].removesuffix(".json"))
    return Version(number, tuple(manifest["parts"]), manifest["layout"])


def superseded_parts(folder: Folder) -> list[str]:
    """List the parts that the latest version does not reference, excluding in-progress writes."""
    latest = latest_version(folder)
    subfolders = (
        name for name in folder.names("data") if name[:10] <= f"{latest.number:010d}"
    )
    written_parts = {
        part for name in subfolders for part in _parts(folder, f"data/{name}")
    }
    return sorted(written_parts - set(latest.parts))


def written_by_this_run(part: str) -> bool:
    return f"-{_RUN}-" in part


class Draft:
    """A transaction for a folder's next version. Exiting without ``publish`` rolls back its writes.

    ``layout`` describes the parts, so that they can be read without external metadata.
    """

    def __init__(self, folder: Folder, layout: dict):
        self.base = latest_version(folder)
        self._name = f"{self.base.number + 1:010d}"
        self._folder = folder
        self._layout = layout
        self._unpublished: list[str] = []

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self._unpublished:
            self._folder.remove(name)

    def save(self, writer: DataFrameWriter) -> list[str]:
        """Write partitioned output to a new subfolder and return the paths of its parts."""
        subfolder = f"data/{self._name}-{_RUN}-{uuid.uuid4().hex[:12]}"
        self._unpublished.append(subfolder)
        writer.save(self._folder.join(subfolder))
        return _parts(self._folder, subfolder)

    def publish(self, parts: list[str]) -> None:
        """Commit ``parts`` as the folder's next version with a single rename."""
        pending_path = f"versions/{uuid.uuid4().hex}.pending"
        self._unpublished.append(pending_path)
        manifest = {"layout": self._layout, "parts": parts}
        self._folder.write_text(pending_path, json.dumps(manifest, indent=1))
        # A rename that raises may still have succeeded, so the parts must not be rolled back.
        written_paths, self._unpublished = self._unpublished, []
        if not self._folder.rename(pending_path, f"versions/{self._name}.json"):
            self._unpublished = written_paths
            raise ConcurrentWriteError(f"{self._folder.path} changed during this write")


def _parts(folder: Folder, subfolder: str) -> list[str]:
    return [f"{subfolder}/{name}" for name in folder.names(subfolder) if "=" in name]
