"""The parser job: all fetched station files to clean monthly records.

Reads every line, keeps the monthly data lines and decodes them (one narrow
stage), fails before writing anything when no line parses, then writes a
clean CSV per source file, the quarantined lines of each station's latest
fetch, and a per-file summary of record counts and year spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from stationclimate.operators import current, parsing
from stationclimate.sources.clean_csv import write_clean_csv


class NothingParsed(RuntimeError):
    """Raised when no line of any file is a monthly record."""


@dataclass
class ParseOutput:
    records: DataFrame
    summary: DataFrame
    rejected: DataFrame
    csv_path: str
    summary_path: str
    rejected_path: str


def parse_station_files(lines: DataFrame, out_root: str) -> ParseOutput:
    """Parse every file of ``lines``; write the CSV export, summary and quarantine.

    ``records`` has one row per distinct (source, line_no) that is a data line
    with at least five cells; repeated months within a file are all kept. The
    records are persisted once and every output is written from that copy.
    """
    records = parsing.parsed_records(lines, distinct=True).select(*parsing.DECODED_COLUMNS, "fetched_at")
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    if records.isEmpty():
        raise NothingParsed("no monthly record parsed from any station file; nothing written")
    root = out_root.rstrip("/")
    csv_path, summary_path, rejected_path = f"{root}/clean_csv", f"{root}/summary", f"{root}/rejected"
    write_clean_csv(records, csv_path, key="source")
    summary = parsing.parse_summary(records)
    summary.write.mode("overwrite").parquet(summary_path)
    rejected = parsing.rejected_lines(current.latest_fetch_lines(lines))
    rejected.write.mode("overwrite").parquet(rejected_path)
    return ParseOutput(
        records=records.select(*parsing.DECODED_COLUMNS),
        summary=summary,
        rejected=rejected,
        csv_path=csv_path,
        summary_path=summary_path,
        rejected_path=rejected_path,
    )
