"""Brute-force reference implementations of the snapshot and CSV import queries."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rentlake.schemas import LISTING_COLUMNS, LISTING_TYPES
from tests.support import read_rows


def import_snapshot_files(data_dir: str) -> Iterator[dict]:
    for snapshot in read_rows(data_dir, "snapshot_files"):
        path = snapshot["file_path"]
        *_, website, day, file_name = path.split("/")
        try:
            run_date, rows = (
                date.fromisoformat(day),
                pq.read_table(io.BytesIO(snapshot["file_bytes"])).to_pylist(),
            )
        except (ValueError, OSError):
            continue
        for row_no, row in enumerate(
            rows if file_name == f"{website}-{day}.parquet" else []
        ):
            values = {
                column: _cast_lossless(row.get(column), type_name)
                for column, type_name in LISTING_TYPES.items()
            }
            yield {
                "file_path": path,
                "row_no": row_no,
                "website": website,
                "run_date": run_date,
                **values,
            }


def snapshot_schema_drift(data_dir: str) -> Iterator[dict]:
    paths_by_column_type = defaultdict(list)
    for snapshot in read_rows(data_dir, "snapshot_files"):
        try:
            schema = pq.ParquetFile(io.BytesIO(snapshot["file_bytes"])).schema
            types = {column.name: column.physical_type.lower() for column in schema}
        except (pa.ArrowInvalid, OSError):
            types = dict.fromkeys(LISTING_COLUMNS, "unreadable")
        for column in LISTING_COLUMNS:
            paths_by_column_type[column, types.get(column, "absent")].append(
                snapshot["file_path"]
            )
    for (column, stored_type), paths in paths_by_column_type.items():
        yield {
            "column_name": column,
            "stored_type": stored_type,
            "files": len(paths),
            "first_path": min(paths),
        }


def import_csv_exports(data_dir: str) -> Iterator[dict]:
    for export in read_rows(data_dir, "csv_exports"):
        records = [
            fields
            for fields in csv.reader(io.StringIO(export["csv_text"], newline=""))
            if fields
        ]
        for record_no, fields in enumerate(records[1:], 1):
            values = [
                _parse_field(field, type_name)
                for field, type_name in zip(fields, LISTING_TYPES.values())
            ]
            has_bad_number = any(
                field and value is None for field, value in zip(fields, values)
            )
            reason = (
                "field_count"
                if len(fields) != len(LISTING_COLUMNS)
                else "bad_number" if has_bad_number else None
            )
            columns = (
                dict.fromkeys(LISTING_COLUMNS)
                if reason
                else dict(zip(LISTING_COLUMNS, values))
            )
            yield {
                "file_path": export["file_path"],
                "record_no": record_no,
                "reason": reason,
                **columns,
            }


def _parse_field(field: str, type_name: str):
    if type_name == "string":
        return field or None
    return (
        _cast_lossless(Decimal(field), type_name)
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field)
        else None
    )


def _cast_lossless(value, type_name: str):
    if value is None or type_name == "string":
        return value
    if type_name == "double":
        return float(value)
    return int(value) if abs(value) < 2**63 and value == int(value) else None
