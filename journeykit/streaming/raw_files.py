"""Streaming ingestion of raw CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from journeykit.plans.layout import LOG, QUARANTINE
from journeykit.sources.raw_csv import (
    find_malformed_lines,
    select_valid_rows,
    parse_lines,
    with_archived_names,
)
from journeykit.streaming.sinks import StreamOutput


def start_raw_ingest(
    lines: DataFrame, output: StreamOutput, archive: str | None = None
) -> list[StreamingQuery]:
    """Append each incoming file's valid lines to ``log`` and its malformed lines to ``quarantine``, exactly once.

    Lines from files extracted into the ``archive`` folder are quarantined under their original archived file names.
    """
    malformed = (
        with_archived_names(find_malformed_lines(lines), archive)
        if archive
        else find_malformed_lines(lines)
    )
    return [
        output.append(LOG, select_valid_rows(parse_lines(lines))),
        output.append(QUARANTINE, malformed),
    ]
