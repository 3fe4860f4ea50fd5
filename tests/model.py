"""What each JSON query should return, worked out row by row in plain Python."""

import bz2
import gzip
import json
import math
import re
import statistics
import zlib
from bisect import bisect
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby, pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from jsonquay.sources.snapshot import SCHEMAS

JSON_WHITESPACE = " \t\r\n"
INVALID, ABSENT = object(), object()


class JsonNumber(str):
    """A JSON number as it was spelled."""


def _reject_json_constant(word):
    raise ValueError(word)


DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_json_constant
)
_JSON_TYPES = {
    bool: "boolean",
    JsonNumber: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def parse(source):
    try:
        return DECODER.decode(source or "")
    except ValueError:
        return INVALID


def get_json_type(value):
    return "absent" if value is ABSENT else _JSON_TYPES.get(type(value), "null")


def to_compact_json(value):
    if get_json_type(value) == "number":
        mantissa, exponent = re.fullmatch(r"([^eE]*)(.*)", value).groups()
        return (
            mantissa.rstrip("0").rstrip(".") if "." in mantissa else mantissa
        ) + exponent
    if get_json_type(value) == "array":
        return "[" + ",".join(map(to_compact_json, value)) + "]"
    if get_json_type(value) == "object":
        members = (
            f"{to_compact_json(key)}:{to_compact_json(value[key])}"
            for key in sorted(value)
        )
        return "{" + ",".join(members) + "}"
    return json.dumps(value, ensure_ascii=False)


def text(value):
    if get_json_type(value) in ("null", "absent"):
        return None
    return value if get_json_type(value) == "string" else to_compact_json(value)


def get(value, name):
    return value.get(name, ABSENT) if get_json_type(value) == "object" else ABSENT


def extract_id_and_name(record):
    return text(get(record, "id")), text(get(record, "name"))


def number(value):
    return float(value) if get_json_type(value) == "number" else None


def boolean(value):
    return value if get_json_type(value) == "boolean" else None


def parse_timestamp(value):
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"
    if get_json_type(value) != "string" or not re.fullmatch(shape, value):
        return None
    try:
        return datetime.fromisoformat(value[:-1])
    except ValueError:
        return None


def records_in(*values):
    """The objects of these documents, or None if anything else is among them."""
    found = [
        item
        for value in values
        for item in (value if get_json_type(value) == "array" else [value])
    ]
    return found if all(get_json_type(item) == "object" for item in found) else None


def parse_concatenated_json(body):
    """The objects and arrays that make up the whole body, or None."""
    values = []
    while body := body.lstrip(JSON_WHITESPACE):
        try:
            value, end = DECODER.raw_decode(body)
        except ValueError:
            return None
        if get_json_type(value) not in ("array", "object"):
            return None
        values.append(value)
        body = body[end:]
    return values


def recover_truncated_array(body):
    """The complete elements of a cut-off array, found by trying to finish it."""
    if not body.lstrip(JSON_WHITESPACE).startswith("[") or parse(body) is not INVALID:
        return []
    tokens = [
        "",
        '"',
        'n"',
        '0000"',
        "0",
        "rue",
        "ue",
        "e",
        "alse",
        "lse",
        "se",
        "ull",
        "ll",
        "l",
    ]
    endings = [token + rest for token in tokens for rest in ("", "0", ":0", '"":0')]
    if all(parse(_close_open_brackets(body + ending)) is INVALID for ending in endings):
        return []
    ends = [match.end() for match in re.finditer("}", body)]
    prefixes = (parse(body[:end] + "]") for end in reversed(ends))
    return next((elements for elements in prefixes if elements is not INVALID), [])


def _close_open_brackets(source):
    owed = []
    for character in re.sub(r'"(\\.|[^"\\])*"', "", source):
        if character in "[{":
            owed.append("]" if character == "[" else "}")
        elif character in "]}" and owed:
            owed.pop()
    return source + "".join(reversed(owed))


def _group_by_key(items):
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return groups


def _walk(value, path=""):
    if get_json_type(value) == "object":
        steps = [
            (key.replace("~", "~0").replace("/", "~1"), item)
            for key, item in value.items()
        ]
    else:
        steps = (
            [("*", item) for item in value] if get_json_type(value) == "array" else []
        )
    for step, item in steps:
        yield f"{path}/{step}", item
        yield from _walk(item, f"{path}/{step}")


def _arrival_order_key(line):
    return line.landed_at, line.batch_id, line.line_no


class ReferenceModel:
    """One method per query, named after it, that returns or yields its rows."""

    def __init__(self, data_dir):
        for name in SCHEMAS:
            rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            setattr(self, name, [SimpleNamespace(**row) for row in rows])
        self.files = [
            file
            for file in self.raw_files
            if not any(
                segment.startswith(("_", ".")) for segment in file.file_path.split("/")
            )
        ]
        for file in self.files:
            file.records = records_in(parse(file.body))
        self.file_records = [
            (file, record) for file in self.files for record in file.records or ()
        ]
        for line in self.raw_lines:
            line.value = parse(line.line_text)
        self.once = list(
            {(line.batch_id, line.line_no): line for line in self.raw_lines}.values()
        )
        self.records = [
            line for line in self.raw_lines if get_json_type(line.value) == "object"
        ]
        self.records_once = [
            line for line in self.once if get_json_type(line.value) == "object"
        ]
        self.stored = [(row.id, row.name) for row in self.stored_rows]
        self.mirror = [(row.id, row.name) for row in self.mirror_rows]

    def json_to_table(self):
        return [extract_id_and_name(record) for _, record in self.file_records]

    def json_lines_to_table(self):
        return [extract_id_and_name(line.value) for line in self.records]

    def _jobs(self):
        for job in self.load_jobs:
            arguments = [
                job.job_name,
                job.source_path,
                job.target_path,
                job.results_path,
            ]
            if not all([*arguments, job.database_name, job.table_name]):
                yield job, "missing_argument", None
            elif job.environment not in ("prod", "non-prod"):
                yield job, "bad_environment", None
            else:
                source = job.source_path.removesuffix("/").split("/")
                read = [
                    f
                    for f in self.files
                    if f.file_path.split("/")[: len(source)] == source
                ]
                yield job, "loaded", read

    def run_configured_jobs(self):
        for job, status, files in self._jobs():
            rows = (
                None
                if files is None
                else sum(len(file.records or ()) for file in files)
            )
            yield job.job_id, status, rows

    def regression_run(self):
        def any_case(record, name):
            spellings = [key for key in record if key.isascii() and key.lower() == name]
            return text(record[max(spellings)]) if spellings else None

        sound = {
            job_id
            for job_id, status, _ in self.run_configured_jobs()
            if status == "loaded"
        }
        for job in self.load_jobs:
            if job.job_id not in sound or job.environment != "non-prod":
                continue
            folder, figures = job.source_path.removesuffix("/") + "/", [[0] * 6]
            for file in (
                file for file in self.files if f"{file.file_path}/".startswith(folder)
            ):
                old = Counter(map(extract_id_and_name, file.records or ()))
                records = records_in(*parse_concatenated_json(file.body) or ()) or ()
                new = Counter(
                    (any_case(own, "id"), any_case(own, "name")) for own in records
                )
                sizes = [rows.total() for rows in (old, new, old - new, new - old)]
                figures.append(
                    [*sizes, bool(new and not old), bool(old and new != old)]
                )
            totals = [sum(column) for column in zip(*figures)]
            promoted = totals[0] > 0 and totals[-1] == 0
            yield job.job_id, job.job_name, job.environment, *totals, promoted

    def incremental_ingest(self):
        for file, record in self.file_records:
            yield (
                1 if file.landed_at < datetime(2025, 3, 15, 2) else 2
            ), *extract_id_and_name(record)

    def retry_failed_load(self):
        return [
            (*key, n) for key, n in Counter(self.stored + self.json_to_table()).items()
        ]

    def publish_table(self):
        return self.mirror + self.json_to_table()

    def load_and_validate(self):
        loaded = len(self.file_records)
        agree = len(self.stored) == len(self.mirror)
        for name, rows in (("stored_rows", self.stored), ("mirror_rows", self.mirror)):
            yield name, len(rows), loaded, len(rows) + loaded, True, True, agree

    def scan_json_multiline(self):
        for file, record in self.file_records:
            tags = get(record, "tags")
            yield (
                file.file_path,
                *extract_id_and_name(record),
                text(get(record, "kind")),
                number(get(record, "amount")),
                boolean(get(record, "active")),
                list(map(text, tags)) if get_json_type(tags) == "array" else None,
            )

    def scan_json_recursive(self):
        for file in self.files:
            count = None if file.records is None else len(file.records)
            yield file.file_path, file.file_path.count("/"), len(
                file.body.encode()
            ), count

    def scan_json_lines(self):
        for line in self.records:
            at, amount, active = (
                get(line.value, n) for n in ("updated_at", "amount", "active")
            )
            yield line.batch_id, *extract_id_and_name(line.value), parse_timestamp(
                at
            ), number(amount), boolean(active)

    def infer_schema(self):
        types = {}
        found = (entry for _, record in self.file_records for entry in _walk(record))
        for path, values in _group_by_key(found).items():
            values = [value for value in values if value is not None]
            kinds = ",".join({get_json_type(value) for value in values})
            if kinds != "number":
                plain = {"boolean": "boolean", "object": "struct", "array": "array"}
                types[path] = plain.get(kinds, "string")
            elif not all(re.fullmatch(r"-?\d{1,38}", value) for value in values):
                types[path] = "double"
            else:
                fits = all(-(2**63) <= int(value) < 2**63 for value in values)
                types[path] = "bigint" if fits else "decimal"
        strings = tuple(
            f"{path}/" for path, data_type in types.items() if data_type == "string"
        )
        return [entry for entry in types.items() if not entry[0].startswith(strings)]

    def convert_all_fields(self):
        found = _group_by_key(
            entry for _, record in self.file_records for entry in _walk(record)
        )
        for path, data_type in self.infer_schema():
            values = [value for value in found[path] if value is not None]
            if not values or data_type in ("struct", "array"):
                continue
            if data_type == "string":
                yield path, "text", len(values), float(
                    len("".join(map(text, values)).encode())
                )
            else:
                yield path, get_json_type(values[0]), len(values), math.fsum(
                    map(abs, map(float, values))
                )

    def project_columns(self):
        for line in self.records:
            code = get(get(line.value, "site"), "code")
            center = get(line.value, "cost.center")
            yield *reversed(extract_id_and_name(line.value)), text(code), text(center)

    def resolve_types(self):
        for line in self.records:
            kinds = (get_json_type(get(line.value, name)) for name in ("id", "name"))
            yield line.batch_id, line.line_no, *extract_id_and_name(line.value), *kinds

    def stage_counts(self):
        return [(stage, len(self.file_records)) for stage in ("source", "selected")]

    def quarantine_bad_files(self):
        for file in self.files:
            reasons = {
                "empty": not file.body.strip(JSON_WHITESPACE),
                "wrong_shape": parse(file.body) is not INVALID,
                "several_values": parse_concatenated_json(file.body),
                "malformed": True,
            }
            if file.records is None:
                reason = next(filter(reasons.get, reasons))
                yield file.file_id, file.file_path, len(file.body.encode()), reason

    def quarantine_bad_lines(self):
        for line in self.once:
            reasons = {
                "malformed": line.value is INVALID,
                "not_object": get_json_type(line.value) != "object",
                "missing_id": extract_id_and_name(line.value)[0] is None,
                "missing_name": extract_id_and_name(line.value)[1] is None,
            }
            if line.line_text.strip(JSON_WHITESPACE) and any(reasons.values()):
                reason = next(filter(reasons.get, reasons))
                yield line.batch_id, line.line_no, reason, line.line_text

    def load_mixed_layouts(self):
        for file in self.files:
            for place, record in enumerate(
                records_in(*parse_concatenated_json(file.body) or ()) or (), 1
            ):
                yield file.file_id, place, *extract_id_and_name(record)

    def salvage_truncated_files(self):
        for file in self.files:
            for place, element in enumerate(recover_truncated_array(file.body), 1):
                if get_json_type(element) == "object":
                    yield file.file_id, place, *extract_id_and_name(element)

    def unwrap_encoded_records(self):
        for line in self.once:
            value, layers = line.value, 0
            while get_json_type(value) == "string":
                value, layers = parse(value), layers + 1
            if layers and get_json_type(value) == "object":
                yield line.batch_id, line.line_no, layers, *extract_id_and_name(value)

    def documents_to_json_lines(self):
        for file in self.files:
            for place, record in enumerate(file.records or (), 1):
                yield file.file_id, place, len(record), to_compact_json(record)

    def load_any_key_case(self):
        for line in self.records:
            chosen = [
                max(
                    (key for key in line.value if key.encode().lower() == name),
                    default=None,
                )
                for name in (b"id", b"name")
            ]
            yield *(text(get(line.value, key)) for key in chosen), *chosen

    def batch_quality_gate(self):
        for batch_id, lines in _group_by_key(
            (line.batch_id, line) for line in self.once
        ).items():
            counted = sum(bool(line.line_text.strip(JSON_WHITESPACE)) for line in lines)
            good = sum(get_json_type(line.value) == "object" for line in lines)
            admitted = counted - good <= Fraction(counted, 20)
            yield batch_id, counted, counted - good, admitted, good if admitted else 0

    def skip_redelivered_files(self):
        for file in self.files:
            _, first = min(
                (f.landed_at, f.file_id) for f in self.files if f.body == file.body
            )
            yield file.file_id, first, (
                len(file.records or ()) if first == file.file_id else 0
            )

    def field_type_census(self):
        holders = _group_by_key(
            ((path, get_json_type(value)), place)
            for place, line in enumerate(self.records)
            for path, value in _walk(line.value)
        )
        types = Counter(path for path, word in holders if word != "null")
        return [
            (*key, len(at), len(set(at)), types[key[0]] > 1)
            for key, at in holders.items()
        ]

    def schema_drift_by_day(self):
        feeds = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for line in self.records:
            day = feeds[line.feed][line.landed_at.date()]
            for name, value in line.value.items():
                day[name] |= {get_json_type(value)} - {"null"}
        for feed, days in feeds.items():
            for before, after in pairwise(sorted(days)):
                for name in {*days[before], *days[after]}:
                    old, new = (
                        ",".join(sorted(days[d][name])) or None for d in (before, after)
                    )
                    if old != new:
                        drift = (
                            "retyped" if old and new else "added" if new else "removed"
                        )
                        yield feed, after, name, drift, old, new

    def resolve_types_numeric(self):
        def convert(value, pattern, to_number):
            if get_json_type(value) in ("null", "absent"):
                return None, "missing"
            quoted = get_json_type(value) == "string" and re.fullmatch(pattern, value)
            result = (
                to_number(value) if quoted or get_json_type(value) == "number" else None
            )
            return result, "failed" if result is None else "ok"

        def to_long(spelling):
            exact = Fraction(spelling)
            return (
                int(exact)
                if exact.denominator == 1 and -(2**63) <= exact < 2**63
                else None
            )

        def to_double(spelling):
            return float(spelling) if math.isfinite(float(spelling)) else None

        for line in self.records:
            id_long = convert(get(line.value, "id"), r"-?[0-9]+", to_long)
            amount = convert(
                get(line.value, "amount"), r"-?[0-9]+(\.[0-9]+)?", to_double
            )
            yield line.batch_id, line.line_no, *id_long, *amount

    def _by_id(self, lines):
        groups = _group_by_key(
            (extract_id_and_name(line.value)[0], line) for line in lines
        )
        groups.pop(None, None)
        return groups

    def id_cast_collisions(self):
        for key, lines in self._by_id(self.records).items():
            kinds = sorted({get_json_type(line.value["id"]) for line in lines})
            if len(kinds) > 1:
                yield key, ",".join(kinds), len(lines), len(
                    {line.feed for line in lines} - {None}
                )

    def keep_unselected_fields(self):
        for line in self.records:
            extras = {
                key: value
                for key, value in line.value.items()
                if key not in ("id", "name")
            }
            yield line.batch_id, line.line_no, *extract_id_and_name(line.value), sorted(
                extras
            ), to_compact_json(extras)

    def flatten_nested_arrays(self):
        for line in self.records_once:
            readings = get(line.value, "readings")
            for place, reading in enumerate(
                readings if get_json_type(readings) == "array" else (), 1
            ):
                unit = text(get(reading, "unit"))
                value = number(get(reading, "value"))
                yield line.batch_id, line.line_no, place, extract_id_and_name(
                    line.value
                )[0], unit, value

    def add_column_and_load(self):
        loaded = [
            (*extract_id_and_name(line.value), text(get(line.value, "kind")))
            for line in self.records
        ]
        return [(*row, None) for row in self.stored] + loaded

    def sample_regression_records(self):
        shapes = _group_by_key(
            (
                frozenset(
                    (name, get_json_type(value)) for name, value in line.value.items()
                ),
                line,
            )
            for line in self.records_once
        )
        for lines in shapes.values():
            for place, line in enumerate(sorted(lines, key=_arrival_order_key)[:3], 1):
                yield line.batch_id, line.line_no, line.line_text, place, len(lines)

    def partitioned_load(self):
        return [
            (*extract_id_and_name(line.value), line.landed_at.date())
            for line in self.records
        ]

    def _history(self, file, until=datetime.max):
        """The version id, or None for the original, and the pairs of each of a file's bodies."""
        own = [
            v
            for v in self.file_versions
            if v.file_id == file.file_id and v.changed_at <= until
        ]
        own.sort(key=lambda version: (version.changed_at, version.version_id))
        bodies = [
            (None, file.body),
            *((version.version_id, version.body) for version in own),
        ]
        return [
            (key, list(map(extract_id_and_name, records_in(parse(body)) or ())))
            for key, body in bodies
        ]

    def reload_changed_partitions(self):
        for file in self.files:
            yield from (
                (*row, file.landed_at.date()) for row in self._history(file)[-1][1]
            )

    def rebuild_as_of(self):
        until = datetime(2025, 3, 20, 2)
        for file in self.files:
            yield from (
                self._history(file, until)[-1][1] if file.landed_at <= until else ()
            )

    def file_version_changes(self):
        for file in self.files:
            for (_, old), (version_id, new) in pairwise(self._history(file)):
                changes = Counter(new)
                changes.subtract(old)
                yield from (
                    (version_id, file.file_id, *row, n)
                    for row, n in changes.items()
                    if n
                )

    def upsert_latest_names(self):
        groups = self._by_id(self.records)
        known = dict(self.mirror)
        for key, lines in groups.items():
            yield *extract_id_and_name(max(lines, key=_arrival_order_key).value), (
                "matched" if key in known else "inserted"
            )
        yield from ((*row, "kept") for row in self.mirror if row[0] not in groups)

    def append_new_pairs(self):
        return set(self.json_to_table()) - set(self.stored)

    def name_history(self):
        for key, lines in self._by_id(self.records).items():
            runs = groupby(
                sorted(lines, key=_arrival_order_key),
                key=lambda line: extract_id_and_name(line.value)[1],
            )
            starts = [(name, next(run).landed_at) for name, run in runs] + [
                (None, None)
            ]
            for place, ((name, start), (_, end)) in enumerate(pairwise(starts), 1):
                yield key, place, name, start, end

    def late_files_audit(self):
        for file in self.files:
            run_at = file.landed_at.replace(hour=2, minute=0, second=0, microsecond=0)
            run_at += timedelta(days=run_at <= file.landed_at)
            if file.modified_at < run_at - timedelta(days=1):
                late = (file.landed_at - file.modified_at) // timedelta(seconds=1)
                yield file.file_id, file.file_path, run_at, late, len(
                    file.records or ()
                )

    def daily_volume_check(self):
        counts = Counter(
            (line.feed, line.landed_at.date()) for line in self.records_once
        )
        seen = {line.landed_at.date() for line in self.raw_lines}
        for feed in {line.feed for line in self.raw_lines}:
            for offset in range((max(seen) - min(seen)).days + 1):
                day = min(seen) + timedelta(days=offset)
                count = counts[feed, day]
                usual = statistics.median(
                    counts[feed, day - timedelta(n)] for n in range(1, 8)
                )
                status = (
                    "low"
                    if count < usual / 2
                    else "high" if count > usual * 2 else "ok"
                )
                yield feed, day, count, *(
                    (usual, status) if offset >= 7 else (None, "unknown")
                )

    def stream_to_both_tables(self):
        return [
            (name, *row)
            for name in ("first", "second")
            for row in self.json_lines_to_table()
        ]

    def stream_drop_repeated_lines(self):
        return [
            (line.batch_id, line.line_no, *extract_id_and_name(line.value))
            for line in self.records_once
        ]

    def stream_hourly_counts(self):
        hours = _group_by_key(
            (
                (line.feed, line.landed_at.replace(minute=0, second=0, microsecond=0)),
                line.value,
            )
            for line in self.raw_lines
        )
        for key, values in hours.items():
            ids = [
                extract_id_and_name(value)[0]
                for value in values
                if get_json_type(value) == "object"
            ]
            yield *key, len(values), len(ids), ids.count(None)

    def stream_upsert_names(self):
        def rank(line):
            as_of = parse_timestamp(get(line.value, "updated_at")) or line.landed_at
            return as_of, line.batch_id, line.line_no

        winners = (max(lines, key=rank) for lines in self._by_id(self.records).values())
        return [(*extract_id_and_name(line.value), rank(line)[0]) for line in winners]

    def stream_new_fields(self):
        seen = _group_by_key(
            ((line.feed, name, get_json_type(value)), line.landed_at)
            for line in self.records
            for name, value in line.value.items()
        )
        return [
            (*key, min(times), max(times), len(times)) for key, times in seen.items()
        ]

    def group_feeds_by_schema(self):
        usual = {}
        for feed, records in _group_by_key(
            (line.feed, line.value) for line in self.records
        ).items():
            names = Counter(name for record in records for name in record)
            usual[feed] = {name for name, n in names.items() if 2 * n >= len(records)}
        usual.pop(None, None)
        groups = {feed: {feed} for feed in usual}
        for a, first in usual.items():
            for b, second in usual.items():
                if first & second and 10 * len(first & second) >= 7 * len(
                    first | second
                ):
                    joined = groups[a] | groups[b]
                    groups |= dict.fromkeys(joined, joined)
        return [
            (feed, len(usual[feed]), min(group), len(group))
            for feed, group in groups.items()
        ]

    def run_scheduled_job(self):
        starts = [datetime(2025, 3, 15, 2), datetime(2025, 3, 16, 2)]
        loaded = 0
        for run in range(3):
            new = [file for file in self.files if bisect(starts, file.landed_at) == run]
            records = [record for file in new for record in file.records or ()]
            paths = {path for record in records for path in _iter_json_pointers(record)}
            rejected = sum(file.records is None for file in new)
            loaded = loaded + len(records)
            sizes = len(self.stored) + loaded, len(self.mirror) + loaded
            yield run + 1, len(new), rejected, len(records), len(records), len(
                paths
            ), *sizes, True

    def enforce_retry_limits(self):
        limits = {job.job_id: job.max_retries for job in self.load_jobs}
        for job_id, status, rows in self.run_configured_jobs():
            if status == "loaded":
                attempts = (
                    2 if limits[job_id] is None else min(max(limits[job_id], 0) + 1, 3)
                )
                yield job_id, attempts, "SUCCEEDED" if attempts == 3 else "FAILED", rows

    def load_compressed_files(self):
        for file in self.packed_files:
            if not re.search(r"(^|/)[_.]", file.file_path):
                content = _decompress_file(file)
                has_lines = file.file_path.startswith("lines/")
                for piece in content.split(b"\n") if has_lines else [content]:
                    decoded = piece.decode(errors="ignore")
                    value = parse(decoded) if decoded.encode() == piece else INVALID
                    for record in records_in([value] if has_lines else value) or ():
                        yield file.file_id, *extract_id_and_name(record)

    def replay_quarantined_files(self):
        in_order = sorted(
            self.file_versions, key=lambda row: (row.changed_at, row.version_id)
        )
        latest = {version.file_id: version for version in in_order}
        for file in (file for file in self.files if file.records is None):
            if not (version := latest.get(file.file_id)):
                yield file.file_id, None, "held", 0
            elif (records := records_in(parse(version.body))) is not None:
                yield file.file_id, version.version_id, "loaded", len(records)
            else:
                outcome = "withdrawn" if version.body is None else "held"
                yield file.file_id, version.version_id, outcome, 0


def _iter_json_pointers(value, path=""):
    if get_json_type(value) in ("object", "array"):
        named = (
            value.items()
            if get_json_type(value) == "object"
            else (("*", item) for item in value)
        )
        for name, item in named:
            own = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
            yield from (own, *_iter_json_pointers(item, own))


def _inflate(body):
    stream = zlib.decompressobj()
    content = stream.decompress(body)
    if not stream.eof:
        raise EOFError
    return content + (stream.unused_data and _inflate(stream.unused_data))


def _decompress_file(file):
    codecs = {"gz": gzip.decompress, "bz2": bz2.decompress, "deflate": _inflate}
    try:
        return codecs.get(file.file_path.rpartition(".")[2], bytes)(file.body)
    except (OSError, EOFError, ValueError, zlib.error):
        return b""
