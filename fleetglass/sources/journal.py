"""An append-only log stored as a directory of small, sequentially numbered JSON records."""

import json
from bisect import bisect_left
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetglass.session import create_small_dataframe
from fleetglass.sources import files

Record = dict[str, Any]

_KEY = "_key"


class Journal:
    """A commit log of a job's completed work. Each append is atomic and serves as the commit.

    Opening the journal and looking up a key do not list its records, so both stay cheap as history
    grows. An instance sees the records that existed when it was opened, plus its own appends. Only
    one writer at a time is supported: an append fails if another writer has appended first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        self._length = bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=self._is_free
        )

    def __len__(self) -> int:
        return self._length

    def __contains__(self, key: str) -> bool:
        # A pointer is written before its record, so it may dangle or point to another key's record.
        pointers = map(
            int, reversed(files.list_visible_names(self._spark, self._pointers(key)))
        )
        return any(
            index < len(self) and self._read(index)[_KEY] == key for index in pointers
        )

    def __getitem__(self, index: int) -> Record:
        record = self._read(range(len(self))[index])
        del record[_KEY]
        return record

    def add(self, key: str, record: Record) -> None:
        """Append a record, serializing dates and times as ISO 8601 strings."""
        payload = json.dumps(
            {_KEY: key, **record}, default=lambda value: value.isoformat()
        )
        files.touch(self._spark, files.join(self._pointers(key), str(len(self))))
        try:
            files.create_text(self._spark, self._file(len(self)), payload + "\n")
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has written to {self._path} meanwhile"
            ) from error
        self._length += 1

    def as_table(self, schema: StructType) -> DataFrame:
        """Return the records as a DataFrame."""
        if not self:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).json(self._path, mode="FAILFAST")

    def _file(self, index: int) -> str:
        return files.join(self._path, f"{index + 1:010d}.json")

    def _is_free(self, index: int) -> bool:
        return not files.exists(self._spark, self._file(index))

    def _read(self, index: int) -> Record:
        return json.loads(files.read_text(self._spark, self._file(index)))

    def _pointers(self, key: str) -> str:
        return files.join(self._path, "_keys", f"key-{quote(key, safe='')}")
