"""The manifest that an extract writes to the raw zone to distinguish its datasets from stale ones."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from starmart.sources import storage

MANIFEST_FILE = "_manifest.json"


class Manifest(NamedTuple):
    """The ``datasets`` written by the last completed extract, and the stale ones ``left_over`` from earlier runs.

    ``complete`` is false while a later extract is in progress, or if it failed.
    """

    datasets: Sequence[str] = ()
    left_over: Sequence[str] = ()
    complete: bool = False

    @classmethod
    def read(cls, spark: SparkSession, raw_folder: str) -> "Manifest | None":
        """Read the folder's manifest, or return None if the folder was not populated by an extract."""
        path = f"{raw_folder}/{MANIFEST_FILE}"
        return (
            cls(**json.loads(storage.read_text(spark, path)))
            if storage.exists(spark, path)
            else None
        )

    def write(self, spark: SparkSession, raw_folder: str) -> None:
        """Overwrite the folder's manifest."""
        storage.write_text(
            spark, f"{raw_folder}/{MANIFEST_FILE}", json.dumps(self._asdict(), indent=2)
        )
