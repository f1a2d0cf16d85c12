"""Folder operations on any Hadoop-compatible file system, with overwrites that never expose partial data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from marketframe.session import new_scratch_path

STAGING_PREFIX = "_staged-"
REPLACED = "_replaced"


class Folder:
    """A file system path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, name: str) -> Iterator["Folder"]:
        """Yield a temporary folder under the shared scratch path and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, name))
        try:
            yield folder
        finally:
            folder._files.delete(folder._handle, True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.absolute().path.rpartition("/")[0])

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path, including the URI scheme."""
        return Folder(self.spark, self._files.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def modified(self) -> int:
        """Return the modification time (when an entry was last added or removed) in epoch milliseconds."""
        return self._files.getFileStatus(self._handle).getModificationTime()

    def glob(self, pattern: str) -> list["Folder"]:
        """List the paths under this folder that match ``pattern``."""
        statuses = self._files.globStatus((self / pattern)._handle) or []
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        self._files.mkdirs(target.parent._handle)
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def note(self, name: str) -> str:
        """Read a metadata file, which is hidden from table readers. Return an empty string if missing."""
        metadata_file = self / f".notes/{name}"
        if not metadata_file.exists():
            return ""
        stream = self._files.open(metadata_file._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        stream = self._files.create((self / f".notes/{name}")._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def replacement(self) -> Iterator["Folder"]:
        """Yield a staging folder that replaces this folder when the block succeeds.

        Readers see the old data until the swap, and keep seeing it if the block fails. The old folder
        is not deleted: it is moved to a sibling ``_replaced`` folder, from which it can be restored.
        """
        with self.staging(uuid.uuid4()) as staging_folder:
            yield staging_folder
        self._swap_in(staging_folder)

    @contextmanager
    def staging(self, attempt_id: uuid.UUID) -> Iterator["Folder"]:
        """Yield a staging folder for ``finish_replacement(attempt_id)`` to swap in later."""
        staging_folder = self._staged(attempt_id)
        if staging_folder.exists():
            raise FileExistsError(
                f"{staging_folder.path} belongs to an earlier attempt"
            )
        try:
            yield staging_folder
        except BaseException:
            self._files.delete(staging_folder._handle, True)
            raise

    def finish_replacement(self, attempt_id: uuid.UUID | None = None) -> bool:
        """Complete any swap interrupted between its two renames, then return whether the folder exists.

        ``attempt_id`` must identify a fully written attempt. It is swapped in even if neither rename ran.
        """
        if attempt_id and (staging_folder := self._staged(attempt_id)).exists():
            self._swap_in(staging_folder)
        if self.exists():
            return True
        for staging_folder in self.parent.glob(
            f"{STAGING_PREFIX}{self.name}-{'?' * 32}"
        ):
            if (
                self.parent
                / REPLACED
                / staging_folder.name.removeprefix(STAGING_PREFIX)
            ).exists():
                staging_folder.move_to(self)
                return True
        return False

    def finish_overwrite(self, partition_depth: int) -> None:
        """Complete a dynamic partition overwrite that was killed during its commit.

        Spark writes all new partitions to a hidden staging folder before it modifies any existing one.
        """
        for success_marker in self.glob(".spark-staging-*/_SUCCESS"):
            for partition in success_marker.parent.glob(
                "/".join(["*=*"] * partition_depth)
            ):
                target = self / "/".join(partition.path.split("/")[-partition_depth:])
                if target.exists() and target.modified() >= success_marker.modified():
                    self._set_aside(target)
                if not target.exists():
                    partition.move_to(target)

    def clear_for_writing(self) -> None:
        """Archive a killed write's temporary output, which Spark would commit with the next write."""
        for temp_folder in self.glob("{_temporary,.spark-staging-*}"):
            self._set_aside(temp_folder)

    def _staged(self, attempt_id: uuid.UUID) -> "Folder":
        return self.parent / f"{STAGING_PREFIX}{self.name}-{attempt_id.hex}"

    def _swap_in(self, staging_folder: "Folder") -> None:
        if self.exists():
            self.move_to(
                self.parent
                / REPLACED
                / staging_folder.name.removeprefix(STAGING_PREFIX)
            )
        staging_folder.move_to(self)

    def _set_aside(self, subfolder: "Folder") -> None:
        subfolder.move_to(
            self.parent / REPLACED / f"{self.name}-unfinished-{uuid.uuid4().hex}"
        )

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())
