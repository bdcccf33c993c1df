"""Load warehouse build settings from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from starmart.plans.build import WarehouseBuild, Zones
from starmart.sources.systems import Database, ExportFolder, SourceSystem


def load_build(spark: SparkSession, path: str | Path) -> WarehouseBuild:
    """Create a build from a TOML file with a ``[zones]`` table and one ``[sources.<name>]`` table per source."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    zones = Zones(**settings.pop("zones"))
    sources = [
        _parse_source(name, **options)
        for name, options in settings.pop("sources", {}).items()
    ]
    return WarehouseBuild(spark, zones, sources, **settings)


def _parse_source(
    name: str, properties: Mapping[str, object] | None = None, **options: Any
) -> SourceSystem:
    """Create a source, expanding ``$NAME`` env vars in connection properties to keep passwords out of the file."""
    if "url" not in options:
        return ExportFolder(name, **options)
    expanded = {
        key: os.path.expandvars(str(value)) for key, value in (properties or {}).items()
    }
    return Database(name, properties=expanded, **options)
