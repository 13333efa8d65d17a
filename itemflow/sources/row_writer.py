"""Row-level sinks for Structured Streaming's ``foreach``."""

import json
import uuid
from typing import Protocol
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from itemflow.filesystem import FileSystem
from itemflow.session import register_module_by_value

register_module_by_value(__name__)


class RowWriter(Protocol):
    """A ``foreach`` writer that Spark serializes to each task, where it opens its own connection."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        """Prepare to write one partition of a micro-batch; return False if it is already written."""

    def process(self, row: Row) -> None:
        """Write one row."""

    def close(self, error: Exception | None) -> None:
        """Commit the rows, or discard them if there was an ``error``."""


class JsonLinesWriter:
    """Atomically writes each partition of a micro-batch to its own JSON Lines file."""

    def __init__(self, folder_uri: str):
        self._folder_uri = folder_uri
        self._stream = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, output_dir = pyarrow.fs.FileSystem.from_uri(self._folder_uri)
        self._target = (
            f"{output_dir}/batch-{epoch_id:010d}-part-{partition_id:05d}.json"
        )
        if self._files.get_file_info(self._target).is_file:
            return False
        self._draft = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=2**20)
        return True

    def process(self, row: Row) -> None:
        self._stream.write(f"{json.dumps(row.asDict())}\n".encode())

    def close(self, error: Exception | None) -> None:
        stream, self._stream = self._stream, None
        if stream is None:
            return
        stream.close()
        if error is None:
            self._files.move(self._draft, self._target)
        else:
            self._files.delete_file(self._draft)


class JsonLinesTarget:
    """A shared directory that a single stream writes to through a ``JsonLinesWriter``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        fs = FileSystem(spark, folder)
        fs.make_folder(folder)
        self.spark = spark
        self.folder = fs.qualified(folder)
        self.schema = schema

    def writer(self) -> RowWriter:
        return JsonLinesWriter(
            quote(self.folder, safe=":/@").replace("s3a://", "s3://", 1)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).json(self.folder)
