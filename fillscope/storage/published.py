"""Publish results to a fixed path for consumers that do not use the store API."""

import re
import uuid

from pyspark.sql import DataFrame

from fillscope.functions.frames import create_local_dataframe
from fillscope.paths import Location, OwnedFolder


class Draft:
    """Output written to a hidden staging directory inside ``folder``, ready to be published.

    Part files have fixed names (``part-00000.parquet`` and so on) and are overwritten on publish.
    No published file is deleted: surplus part files are replaced with empty ones, and other files
    are left untouched. If publishing is interrupted, publish again.
    """

    def __init__(self, rows: DataFrame, folder: str, file_format: str = "parquet"):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder, self._format = folder, file_format
        self._hidden = OwnedFolder(self._spark, f"{folder}/_draft-{uuid.uuid4().hex}")
        rows.write.save(self._hidden.path, file_format)

    def publish(self) -> DataFrame:
        """Replace the folder's data with the staged rows and return a DataFrame that reads it."""
        names = Location(self._spark, self._folder).names()
        existing_parts = {
            name for name in names if re.fullmatch(rf"part-\d+\.{self._format}", name)
        }
        target_parts = [
            f"part-{index:05d}.{self._format}" for index in range(len(self._parts()))
        ]
        self._move_to(target_parts)
        empty_df = create_local_dataframe(self._spark, [], self._schema.toDDL())
        for name in existing_parts.difference(target_parts):
            Draft(empty_df, self._folder, self._format)._move_to([name])
        return self._spark.read.load(self._folder, self._format, self._schema)

    def _parts(self) -> list[str]:
        return [name for name in self._hidden.names() if name.startswith("part-")]

    def _move_to(self, target_names: list[str]) -> None:
        for part, name in zip(self._parts(), target_names, strict=True):
            self._hidden.hand_over(part, f"{self._folder}/{name}")
        self._hidden.remove()
