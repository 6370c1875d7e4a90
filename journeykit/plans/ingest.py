"""Ingest the raw CSV log into a typed table, recover events from malformed lines, and export a compact log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.functions.clock import to_utc_time
from journeykit.operators.events import ID_COLUMNS, id_ranges, downcast_ids
from journeykit.operators.shapes import explode_records
from journeykit.plans.layout import LOG, QUARANTINE, SALVAGE
from journeykit.runtime import run_together
from journeykit.sources.raw_csv import (
    find_malformed_lines,
    select_valid_rows,
    parse_lines,
    read_lines,
    with_archived_names,
)
from journeykit.sources.salvage import salvage_lines, select_recovered_events
from journeykit.sources.scratch import checkpoint
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of valid, malformed and blank lines, which sum to the total number of input lines."""

    n_good: int
    n_bad: int
    n_blank: int


def ingest_log(
    workspace: Workspace, raw_path: str, strict: bool = False
) -> IngestReport:
    """Write valid lines from the raw files to the ``log`` table and malformed lines to ``quarantine``.

    With ``strict``, any malformed line fails the job. The quarantine table then shows the cause, and
    any existing ``log`` table is left unchanged.
    """
    lines = read_lines(workspace.spark, raw_path)
    observation = Observation()

    def write_quarantine() -> int:
        return workspace.write(
            QUARANTINE, with_archived_names(find_malformed_lines(lines), raw_path)
        )

    def write_log() -> int:
        return workspace.write(
            LOG,
            select_valid_rows(
                parse_lines(lines.observe(observation, F.count("*").alias("lines")))
            ),
        )

    if not strict:
        n_good, n_bad = run_together(
            workspace.spark, {LOG: write_log, QUARANTINE: write_quarantine}
        ).values()
    elif n_bad := write_quarantine():
        raise DataError(
            f"{n_bad} bad lines in {raw_path}; see {workspace.path(QUARANTINE)}"
        )
    else:
        n_good = write_log()
    report = IngestReport(n_good, n_bad, observation.get["lines"] - n_good - n_bad)
    logger.info("%s", report)
    return report


def salvage_quarantine(workspace: Workspace) -> int:
    """Write the recovery result of each ``quarantine`` record to ``salvage``, and return the number recovered.

    This neither rereads the raw files nor modifies the ``log`` table.
    """
    observation = Observation()
    n_recovered = F.count_if(F.col("fault").isNull()).alias("saved")
    n_records = workspace.write(
        SALVAGE,
        salvage_lines(workspace.read(QUARANTINE)).observe(observation, n_recovered),
    )
    logger.info("saved %d of %d damaged records", observation.get["saved"], n_records)
    return observation.get["saved"]


def read_repaired_log(workspace: Workspace) -> DataFrame:
    """Return the union of ``log`` and the events recovered by ``salvage_quarantine``."""
    log = workspace.read(LOG)
    return log.union(
        select_recovered_events(workspace.read(SALVAGE)).select(log.columns)
    )


def export_compact_log(
    workspace: Workspace, log: DataFrame, name: str = "compact_log"
) -> DataFrame:
    """Export a log as CSV with downcast ids and readable UTC times.

    Returns one row per id column: its range, its new type, and the row and non-null counts read back with that type.
    """
    ranges = checkpoint(id_ranges(log))
    workspace.write(
        name,
        downcast_ids(log, ranges)
        .withColumn("ts", to_utc_time("epoch_s"))
        .drop("epoch_s"),
        "csv",
    )
    counts = workspace.read(name).agg(
        F.count("*").alias("n_rows"),
        *(F.count(column).alias(column) for column in ID_COLUMNS),
    )
    per_column = explode_records(
        {"column_name": column, "n_rows": F.col("n_rows"), "n_values": F.col(column)}
        for column in ID_COLUMNS
    )
    return F.broadcast(ranges).join(counts.select(per_column), "column_name")
