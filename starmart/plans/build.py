"""Entry point for the end-to-end warehouse build: extract, transform, load and validate."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.execution import map_concurrently
from starmart.plans.extract import (
    EXTRACTED,
    FAILED,
    extract_matched,
    extraction_report,
    reuse_if_unreachable,
)
from starmart.plans.load import load, find_unstaged_tables
from starmart.plans.transform import transform, was_interrupted
from starmart.plans.validate import validate
from starmart.sources.errors import summarize_error
from starmart.sources.manifest import Manifest
from starmart.sources.raw_zone import RawZone, ReadOptions, list_datasets
from starmart.sources.systems import SourceSystem

PHASES = ("extract", "transform", "load", "validate")

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when a build phase fails. Output from earlier phases is kept, so the build can resume at ``phase``."""

    def __init__(self, phase: str, reason: str):
        super().__init__(f"the {phase} phase failed: {reason}")
        self.phase = phase


@dataclass(frozen=True)
class Zones:
    """Paths of the raw, staging and warehouse zones."""

    raw: str
    staging: str
    warehouse: str

    @classmethod
    def under(cls, base_folder: str) -> "Zones":
        return cls(
            f"{base_folder}/raw", f"{base_folder}/staging", f"{base_folder}/warehouse"
        )


@dataclass(frozen=True)
class WarehouseBuild:
    """Configures and runs a warehouse build.

    See :class:`RawZone` for ``priority``, and :meth:`Star.build` for ``by_source`` and ``guess_dates``. An unreachable
    source is excluded from the warehouse, unless ``reuse_unreachable`` allows falling back to its last extract.
    """

    spark: SparkSession
    zones: Zones
    sources: Sequence[SourceSystem] = ()
    priority: Sequence[str] = ()
    by_source: bool = False
    guess_dates: bool = False
    reuse_unreachable: bool = False

    def run(self, start: str = PHASES[0], stop: str = PHASES[-1]) -> DataFrame:
        """Run the phases from ``start`` through ``stop`` and return the last phase's report.

        Each phase reads only the previous zone and overwrites its own, so a resumed build produces the same
        warehouse as an uninterrupted run. A failed phase aborts the run with a :class:`BuildError`.
        """
        phase_fns = dict(
            zip(
                PHASES,
                (self.extract, self.transform, self.load, self.validate),
                strict=True,
            )
        )
        selected_phases = PHASES[PHASES.index(start) : PHASES.index(stop) + 1]
        if not selected_phases:
            raise ValueError(f"the {stop} phase comes before the {start} phase")
        for phase in selected_phases:
            log.info("starting the %s phase", phase)
            start_time = time.monotonic()
            try:
                report_df = phase_fns[phase]()
            except Exception as error:
                raise BuildError(phase, summarize_error(error)) from error
            log.info(
                "finished the %s phase in %.1f seconds",
                phase,
                time.monotonic() - start_time,
            )
        return report_df

    def raw_zone(self) -> RawZone:
        """Return the raw zone limited to the last extract's datasets, or with all datasets if it has no manifest."""
        raw_zone = RawZone.at(
            self.spark,
            self.zones.raw,
            self.priority,
            ReadOptions(guess_dates=self.guess_dates),
        )
        manifest = Manifest.read(self.spark, self.zones.raw)
        return raw_zone if manifest is None else raw_zone.only(manifest.datasets)

    def extract(self) -> DataFrame:
        """Extract the source tables into the raw zone.

        Unreachable sources and missing tables are skipped. A failed copy raises, as it would corrupt the build.
        """
        existing_datasets = sorted(list_datasets(self.spark, self.zones.raw))
        previous_manifest = Manifest.read(self.spark, self.zones.raw) or Manifest(
            existing_datasets, complete=True
        )
        previous_manifest._replace(complete=False).write(self.spark, self.zones.raw)
        extract_source = partial(extract_matched, self.spark, raw_folder=self.zones.raw)
        results = [
            result
            for results in map_concurrently(self.spark, extract_source, self.sources)
            for result in results
        ]
        if failed_tables := [
            f"{result.wanted_name} of {result.source}"
            for result in results
            if result.status == FAILED
        ]:
            raise RuntimeError(f"could not copy {', '.join(failed_tables)}")
        if not any(result.status == EXTRACTED for result in results):
            previous_manifest.write(self.spark, self.zones.raw)
            raise RuntimeError("no source delivered a table")
        if self.reuse_unreachable and previous_manifest.complete:
            results = [
                reuse_if_unreachable(result, previous_manifest.datasets)
                for result in results
            ]
        current_datasets = sorted(
            result.dataset for result in results if result.dataset
        )
        if stale_datasets := [
            name for name in existing_datasets if name not in current_datasets
        ]:
            log.warning(
                "no longer using %s, which this extract did not renew",
                ", ".join(stale_datasets),
            )
        Manifest(current_datasets, stale_datasets, complete=True).write(
            self.spark, self.zones.raw
        )
        return extraction_report(self.spark, self.zones.raw, results)

    def transform(self) -> DataFrame:
        """Transform the raw datasets into staging tables.

        An empty raw zone is treated as a misconfigured path and raises, so that it cannot empty the warehouse.
        """
        raw_zone = self.raw_zone()
        if not raw_zone.names:
            raise FileNotFoundError(f"{self.zones.raw} holds no dataset")
        return transform(raw_zone, self.zones.staging, self.by_source, self.guess_dates)

    def load(self) -> DataFrame:
        """Load the warehouse. All four tables must be staged, to avoid mixing surrogate keys from different builds."""
        if was_interrupted(self.spark, self.zones.staging):
            raise RuntimeError(
                "the last transform did not finish; start again from that phase"
            )
        if missing_tables := find_unstaged_tables(self.spark, self.zones.staging):
            raise FileNotFoundError(
                f"not staged: {', '.join(table.staging_name for table in missing_tables)}"
            )
        return load(self.spark, self.zones.staging, self.zones.warehouse)

    def validate(self) -> DataFrame:
        """Validate the warehouse. Failed checks are reported rather than raised."""
        return validate(self.spark, self.zones.warehouse)
