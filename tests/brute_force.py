"""Row-by-row reference implementations for results SQL cannot express, using stdlib parsers and exhaustive search."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime
from itertools import groupby
from xml.etree import ElementTree

import pyarrow.parquet as pq

from trialmill.functions.text import MISSING_TOKENS
from trialmill.loading.export import IDENTITY_COLUMNS, STATUS_RECODES
from trialmill.model import (
    EXPORT_COLUMNS,
    MAX_LENGTHS,
    RECORD_COLUMNS,
    REQUIRED_COLUMNS,
    STATUSES,
    WAREHOUSE_COLUMN_MAPPING,
)

_DECLARED_PATH = re.compile(
    r"""\$(\.identification(\.(registryId|briefTitle|fullTitle|organization(\.(fullName|class))?))?
    |\.status(\.(overallStatus|startDate|completionDate))?|\.design(\.(studyType|phases(\[])?|enrollment))?
    |\.conditions(\[])?|\.interventions(\[](\.(type|name))?)?|\.locations(\[](\.(facility|country))?)?)?""",
    re.VERBOSE,
)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_csv_deliveries(folder: str) -> Iterator[tuple]:
    for file_id, header, records in _read_csv_files(folder, WAREHOUSE_COLUMN_MAPPING):
        for record_no, fields in enumerate(records, start=1):
            if len(set(header)) == len(header) >= len(fields):
                cells = {
                    name: cell
                    for name, cell in zip(header, fields)
                    if cell not in MISSING_TOKENS or (name, cell) == ("phase", "NA")
                }
                yield file_id, record_no, *map(cells.get, RECORD_COLUMNS)


def csv_header_audit(folder: str) -> Iterator[tuple]:
    for file_id, header, _ in _read_csv_files(folder, WAREHOUSE_COLUMN_MAPPING):
        missing_columns = sorted(set(RECORD_COLUMNS) - set(header))
        unknown_count = sum(name not in RECORD_COLUMNS for name in header)
        checks = {
            "no_header": not header,
            "name_clash": len(set(header)) < len(header),
            "required_absent": set(missing_columns) & set(REQUIRED_COLUMNS),
            "drift": missing_columns or unknown_count,
            "ok": True,
        }
        yield file_id, next(filter(checks.get, checks)), len(
            header
        ), unknown_count, ",".join(missing_columns) or None


def infer_csv_types(folder: str) -> Iterator[tuple]:
    file_counts = defaultdict(int)
    column_values = defaultdict(list)
    for _, header, records in _read_csv_files(folder, {}):
        for index, name in enumerate(header if len(set(header)) == len(header) else []):
            file_counts[name] += 1
            column_values[name] += [
                fields[index]
                for fields in records
                if index < len(fields) <= len(header)
            ]
    patterns = {
        "empty": "(?!)",
        "integer": r"[+-]?[0-9]{1,18}",
        "number": r"[+-]?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    for name, file_count in file_counts.items():
        non_null = [cell for cell in column_values[name] if cell not in MISSING_TOKENS]
        matching_types = [
            dtype
            for dtype, pattern in patterns.items()
            if all(re.fullmatch(pattern, cell) for cell in non_null)
        ]
        yield name, file_count, len(non_null), matching_types[0]


def load_typed_csv(folder: str) -> Iterator[tuple]:
    column_types = {name: dtype for name, _, _, dtype in infer_csv_types(folder)}
    parsers = {"integer": int, "number": float, "text": str}
    for file_id, header, records in _read_csv_files(folder, {}):
        for record_no, fields in enumerate(records, start=1):
            for name, cell in zip(
                header, fields if len(set(header)) == len(header) >= len(fields) else []
            ):
                if cell not in MISSING_TOKENS:
                    values = [
                        parse(cell) if dtype == column_types[name] else None
                        for dtype, parse in parsers.items()
                    ]
                    yield file_id, record_no, name, *values


def load_inbox_with_receipts(folder: str) -> Iterator[tuple]:
    missing_by_file = {row[0]: row[-1] for row in csv_header_audit(folder)}
    records_by_file = defaultdict(list)
    for file_id, _, *cells in load_csv_deliveries(folder):
        records_by_file[file_id].append(dict(zip(RECORD_COLUMNS, cells)))
    seen_keys, seen_conditions = set(), set()
    for _, file_id in sorted(
        (file["received_at"], file["file_id"])
        for file in read_table_rows(folder, "csv_files")
    ):
        unique_count, loaded_keys, conditions, missing_columns = (
            0,
            [],
            [],
            (missing_by_file[file_id] or "").split(","),
        )
        for cells in records_by_file[file_id]:
            key_parts = [
                "" if name in missing_columns else cells[name] or "nan"
                for name in IDENTITY_COLUMNS
            ]
            if (
                key := hashlib.md5("|".join(key_parts).encode()).hexdigest()[:16]
            ) in seen_keys:
                continue
            seen_keys.add(key)
            unique_count += 1
            has_valid_lengths = all(
                len((cells[name] or "").rstrip(" ")) <= max_length
                for name, max_length in MAX_LENGTHS.items()
            )
            if (
                has_valid_lengths
                and all(map(cells.get, REQUIRED_COLUMNS))
                and cells["overall_status"] in STATUSES
            ):
                loaded_keys.append(key)
                tokens = map(str.strip, re.split("[,|]", cells["conditions"] or ""))
                conditions += {token.lower() for token in tokens if len(token) >= 3}
        outcome_counts = (
            len(records_by_file[file_id]) - unique_count,
            unique_count - len(loaded_keys),
            len(loaded_keys),
        )
        new_conditions = set(conditions) - seen_conditions
        yield file_id, missing_by_file[file_id], *outcome_counts, len(conditions), len(
            new_conditions
        ), min(loaded_keys, default=None)
        seen_conditions |= new_conditions


def ingest_xml_files(folder: str) -> Iterator[tuple]:
    for file, trial_no, fields in _read_xml_trials(folder):
        yield file["file_id"], trial_no, *fields.values()


def loaded_xml_studies(folder: str) -> Iterator[tuple]:
    seen_keys = set()
    trials = sorted(
        _read_xml_trials(folder), key=lambda t: (t[0]["received_at"], t[0]["file_id"])
    )
    for file, trial_no, fields in trials:
        null_fields = {
            name: None
            for name, text in fields.items() - {("phases", "NA")}
            if text in MISSING_TOKENS
        }
        cells = {
            WAREHOUSE_COLUMN_MAPPING.get(name, name): text
            for name, text in (fields | null_fields).items()
        }
        key = hashlib.md5(
            "|".join(cells[name] or "nan" for name in IDENTITY_COLUMNS).encode()
        ).hexdigest()[:16]
        has_valid_lengths = all(
            len(cells[name] or "") <= max_length
            for name, max_length in MAX_LENGTHS.items()
        )
        is_valid = (
            has_valid_lengths
            and all(map(cells.get, REQUIRED_COLUMNS))
            and cells["overall_status"] in STATUSES
        )
        if is_valid and key not in seen_keys:
            cells["overall_status"] = STATUS_RECODES.get(
                cells["overall_status"], cells["overall_status"]
            )
            tokens = map(str.strip, re.split("[,|]", cells["conditions"] or ""))
            conditions = (
                " | ".join(
                    sorted({token.lower() for token in tokens if len(token) >= 3})
                )
                or None
            )
            attributes = map(
                cells.get,
                ["brief_title", "org_name", "overall_status", "study_type", "phase"],
            )
            yield key, file["file_id"], trial_no, *attributes, _parse_date(
                cells["start_date"]
            ), conditions
        seen_keys.add(key)


def archive_api_entries(folder: str) -> Iterator[tuple]:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(value, path: str) -> Iterator[tuple[str, str]]:
        yield path, json_types.get(type(value), "number")
        for name, member in value.items() if isinstance(value, dict) else ():
            yield from walk(member, f"{path}.{name}")
        for element in value if isinstance(value, list) else ():
            yield from walk(element, f"{path}[]")

    occurrences = defaultdict(list)
    for sort_key, entry in _read_api_entries(folder):
        for path_and_type in walk(entry, "$"):
            occurrences[path_and_type].append(sort_key)
    for (path, json_type), sort_keys in occurrences.items():
        yield path, json_type, len(sort_keys), len(set(sort_keys)), min(sort_keys)[
            0
        ], bool(_DECLARED_PATH.fullmatch(path))


def split_conditions_by_dictionary(folder: str) -> Iterator[tuple]:
    terms = {row["term"] for row in read_table_rows(folder, "condition_terms")}
    for row in read_table_rows(folder, "trials_raw"):
        if row["conditions"] not in (None, *MISSING_TOKENS):
            yield from (
                (row["src_row"], *condition)
                for condition in split_conditions_exhaustively(row["conditions"], terms)
            )


def split_conditions_exhaustively(
    cell: str, terms: set[str]
) -> set[tuple[str, bool, int]]:
    """Try every segmentation into dictionary terms and single tokens. Terms cannot span pipes or empty tokens."""

    def iter_segmentations(
        tokens: list[str], start: int
    ) -> Iterator[list[tuple[int, int, str]]]:
        for end in range(start + 1, len(tokens) + 1):
            if (
                text := ", ".join(token.lower() for token in tokens[start:end])
            ) in terms or end == start + 1:
                for rest in (
                    iter_segmentations(tokens, end) if end < len(tokens) else [[]]
                ):
                    yield [(start, end - start, text), *rest]

    def rank(segmentation: list[tuple[int, int, str]]) -> tuple:
        term_spans = [
            (start, -length) for start, length, text in segmentation if text in terms
        ]
        return sum(length for _, length in term_spans), len(term_spans), term_spans

    conditions = set()
    for is_non_empty, group in groupby(
        map(str.strip, cell.replace("|", ",,").split(",")), bool
    ):
        for start, length, text in (
            min(iter_segmentations(tokens := list(group), 0), key=rank)
            if is_non_empty
            else ()
        ):
            if text in terms or len(tokens[start]) >= 3:
                conditions.add((text, text in terms, length))
    return conditions


def consolidate_sources(folder: str) -> Iterator[tuple]:
    latest_records = defaultdict(dict)
    for source, _, fields, start_date in sorted(
        read_source_versions(folder), key=lambda version: version[1]
    ):
        registry_id, *values = map(_strip_or_none, fields)
        if registry_id:
            latest_records[registry_id][source] = *values, (
                _parse_date(_strip_or_none(start_date))
                if isinstance(start_date, str)
                else start_date
            )
    for registry_id, by_source in latest_records.items():
        sources = [
            source for source in ("api", "xml", "database") if source in by_source
        ]
        columns = [
            list(filter(None, column)) for column in zip(*map(by_source.get, sources))
        ]
        coalesced = [next(iter(column), None) for column in columns]
        yield registry_id, *coalesced, ",".join(sources), len(set(columns[2])) > 1


def _read_csv_files(
    folder: str, renames: dict[str, str]
) -> Iterator[tuple[int, list[str], list[list[str]]]]:
    for file in read_table_rows(folder, "csv_files"):
        rows = filter(
            None,
            csv.reader(io.StringIO(file["body"].removeprefix("\ufeff"), newline="")),
        )
        header = [
            re.sub("[^a-z0-9_]", "_", name.strip().lower()) for name in next(rows, [])
        ]
        yield file["file_id"], [renames.get(name, name) for name in header], list(rows)


def _read_xml_trials(folder: str) -> Iterator[tuple[dict, int, dict]]:
    for file in read_table_rows(folder, "xml_files"):
        try:
            root = ElementTree.fromstring(file["body"])
        except ElementTree.ParseError:
            continue
        for trial_no, trial in enumerate(
            root.findall("trial") if root.tag == "trials" else [], start=1
        ):
            fields = {"id": trial.get("id")} | {
                name: trial.findtext(name) for name in EXPORT_COLUMNS
            }
            conditions = [
                _strip_or_none(element.text)
                for element in trial.findall("conditions/condition")
            ]
            fields["conditions"] = "|".join(filter(None, conditions))
            yield file, trial_no, {
                name: _strip_or_none(text) for name, text in fields.items()
            }


def _read_api_entries(folder: str) -> Iterator[tuple[tuple, object]]:
    for response in read_table_rows(folder, "api_responses"):
        try:
            entries = _get_json_path(json.loads(response["body"] or ""), "studies")
        except ValueError:
            continue
        for position, entry in enumerate(
            entries if isinstance(entries, list) else [], start=1
        ):
            yield (response["fetched_at"], response["response_id"], position), entry


def read_source_versions(folder: str) -> Iterator[tuple]:
    """Yield each record's source, (timestamp, id, position) sort key, four string fields and start date."""
    for sort_key, entry in _read_api_entries(folder):
        paths = ["registryId", "briefTitle", "organization.fullName"]
        id_fields = [_get_json_path(entry, f"identification.{path}") for path in paths]
        yield "api", sort_key, [
            *id_fields,
            _get_json_path(entry, "status.overallStatus"),
        ], _get_json_path(entry, "status.startDate")
    for file, position, trial in _read_xml_trials(folder):
        fields = [
            trial[name]
            for name in (
                "id",
                "brief_title",
                "organization_full_name",
                "overall_status",
            )
        ]
        yield "xml", (file["received_at"], file["file_id"], position), fields, trial[
            "start_date"
        ]
    for record in read_table_rows(folder, "registry_trials"):
        fields = [
            record[name]
            for name in ("registry_id", "brief_title", "org_name", "overall_status")
        ]
        yield "database", (
            record["updated_at"] or datetime.min,
            record["record_id"],
            1,
        ), fields, record["start_date"]


def _get_json_path(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _strip_or_none(text: str | None) -> str | None:
    return (text or "").strip() or None


def _parse_date(text: str | None) -> date | None:
    match = re.fullmatch("([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?", text or "")
    try:
        parsed = match and date(*map(int, match.groups("1")))
    except ValueError:
        return None
    return (
        parsed if parsed and date(1677, 9, 22) <= parsed <= date(2262, 4, 11) else None
    )
