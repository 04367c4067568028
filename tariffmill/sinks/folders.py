"""File system helpers for reading and writing individual files from Spark tasks.

Spark's writers choose their own file names and formats. When a specific name or format is needed,
each task writes to a unique name in a scratch directory and returns it. Only files from attempts
that Spark accepted are committed, so failed or duplicate attempts never appear under a final name.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Folder:
    """A directory on a shared disk, HDFS, S3 or GCS. ``location`` is a fully qualified URI."""

    location: str

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        file_system, path = self._locate(name)
        return file_system.open_output_stream(
            path, compression=None, buffer_size=CHUNK_BYTES
        )

    def chunks(self, name: str) -> Iterator[bytes]:
        """Yield a file's contents in chunks of at most ``CHUNK_BYTES``."""
        file_system, path = self._locate(name)
        with file_system.open_input_stream(path, compression=None) as file:
            while chunk := file.read(CHUNK_BYTES):
                yield chunk

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        file_system, path = self._locate(name)
        return file_system.get_file_info(path).type == FileType.File

    def parts(self, subfolder: str) -> list[str]:
        """List the Spark part files in a subfolder, sorted by name."""
        file_system, path = self._locate(subfolder)
        names = sorted(
            file.base_name for file in file_system.get_file_info(FileSelector(path))
        )
        return [f"{subfolder}/{name}" for name in names if name.startswith("part-")]

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file to a folder on the same file system, overwriting any existing file."""
        file_system, path = target._locate(new_name)
        file_system.create_dir(path.rpartition("/")[0])
        file_system.move(self._locate(name)[1], path)

    def hand_over(self, renames: DataFrame, target: "Folder") -> None:
        """Move files on the executors. The two columns of ``renames`` are the old and new names.

        A retried task skips files that it has already moved.
        """

        def move_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for old_name, new_name in zip(
                    *(column.to_pylist() for column in batch.columns)
                ):
                    if self.has(old_name) or not target.has(new_name):
                        self.move(old_name, target, new_name)
                yield batch

        moves = renames.toDF("old", "new")
        moves.mapInArrow(move_files, moves.schema).write.format("noop").mode(
            "append"
        ).save()

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        uri = f"{self.location}/{name}".rstrip("/").replace("s3a://", "s3://", 1)
        return FileSystem.from_uri(quote(uri, safe=":/@"))
