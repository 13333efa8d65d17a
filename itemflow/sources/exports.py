"""JSON item exports that never expose partially written output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from itemflow.filesystem import FileSystem
from itemflow.operators.records import conform_to_schema
from itemflow.schemas import ITEM_SCHEMA

_MARKER_FILE = "_EXPORT"


class JsonExport:
    """JSON Lines files directly under ``path``, with one item per line and null fields included."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pattern = f"{self.path}/*.json"
        self._files = FileSystem(spark, path)

    def replace(self, items: DataFrame) -> "JsonExport":
        """Write ``items`` to a staging directory, then move it into place.

        Nothing is deleted: the previous export is archived in the hidden sibling directory
        ``.<name>.exports``. Raises ``FileExistsError`` if the target is non-empty and is not an export.
        """
        fs = self._files
        if fs.last_match(f"{self.path}/*") and not fs.exists(
            f"{self.path}/{_MARKER_FILE}"
        ):
            raise FileExistsError(f"{self.path} holds something other than an export")
        parent, _, name = fs.qualified(self.path).rpartition("/")
        staging_dir = f"{parent}/.{name}.exports/{uuid.uuid4().hex}"
        conform_to_schema(items, ITEM_SCHEMA).write.json(
            staging_dir, ignoreNullFields=False
        )
        fs.create_text(f"{staging_dir}/{_MARKER_FILE}", "")
        if fs.is_folder(self.path):
            fs.move(self.path, f"{staging_dir}.superseded")
        fs.move(staging_dir, self.path)
        return self

    def read(self) -> DataFrame:
        """Read the exported items."""
        return self.spark.read.schema(ITEM_SCHEMA).json(self.path)
