"""Edge-case snapshot for the tests. All data is synthetic, including the corrupted text."""

import json
import random
from datetime import date, datetime, timedelta

START = datetime(2025, 3, 1)

VALUES = [
    *("7", "7.0", "7.50", "-3", "100.00", "0.00000001", "9007199254740993", "0", "2.5"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808.0", "1" * 38),
    *(
        "1" * 39,
        "-" + "2" * 60 + ".2500",
        "7." + "0" * 45 + "1",
        "9" * 400,
        "1.5e3",
        "25e-1",
    ),
    *(
        "1e400",
        "1.2345678901234567890123e5",
        "true",
        "false",
        "null",
        "[]",
        "{}",
        '""',
        '" "',
    ),
    *(
        '"7"',
        '"007"',
        '"-0012"',
        '"+7"',
        '" 7"',
        '"7\\n"',
        '"7.5"',
        '"7."',
        '"1e3"',
        '"٧"',
    ),
    *('"true"', '"null"', '"NaN"', '"Infinity"', '"[1,2]"', "[1, 2]", '"{\\"a\\":1}"'),
    *(
        '{"a": 1.0}',
        '{"b": [1.50, null, {"z": "é"}], "a": "q\\"\\\\\\n", "B": 1, "B": 2}',
    ),
    *(
        '[1e5, "1e5", ' + "3" * 40 + "]",
        '"caf\\u00e9"',
        '"café"',
        '"cafe\\u0301"',
        '"A.1"',
    ),
    *(
        '"\\ud83d\\ude00"',
        '"😀"',
        '"a\\/b"',
        '"}{ ]["',
        '"\\u0000"',
        '"' + "long " * 3000 + '"',
    ),
    *('"\u2028\x7f"', '["x", 1, null, [2.0], {"k": true}]', '"9223372036854775808"'),
    *(
        '{"😀": 1, "\\uff5a": [{"😀": 2, "\\ue000": 3}], "\\ud7ff": 4, "z": 5}',
        '"{\\"ｚ\\": 1}"',
    ),
]

TIMESTAMPS = [
    *(
        '"2025-03-04T05:06:07Z"',
        '"2025-03-09T02:30:00.5Z"',
        '"2025-03-04T05:06:07.123456Z"',
    ),
    *(
        '"2025-03-04T05:06:07.1234567Z"',
        '"2025-02-30T00:00:00Z"',
        '"2025-03-04T24:00:00Z"',
    ),
    *(
        '"2025-03-04T05:06:60Z"',
        '"2025-03-04 05:06:07Z"',
        '"2025-03-04T05:06:07"',
        "1741064767",
    ),
    *(
        '"2025-03-04T05:06:07Z\\n"',
        '"0000-01-01T00:00:00Z"',
        '"0001-01-01T00:00:00Z"',
        "null",
    ),
    *(
        '"2024-02-29T23:59:59Z"',
        '"2025-03-04T05:06:07+00:00"',
        '"9999-12-31T23:59:59.999999Z"',
    ),
]

RECORDS = [
    "{}",
    ' \t{"id": 1}\r',
    '{"id":\n2}',
    '{"id": 1, "id": 2, "name": "first", "name": null}',
    '{"\\u0069d": 3, "n\\u0061me": "escaped names"}',
    '{"ID": 1, "Id": 2, "iD": 3.0, "NAME": "a", "Name": "b"}',
    '{"ID": '
    + "4" * 50
    + ', "name": null, "NAME": "loses to null", " id": 5, "İd": 6}',
    '{"site": {"id": 9, "code": 7.0}, "cost.center": "c", "cost": {"center": "no"}}',
    '{"site": [{"code": "no"}], "cost.center": {"b": 1, "a": 2}}',
    '{"site": "{\\"code\\": 1}", "": 1, "*": [1], "a/b": 1, "a~b": {"": null}, "😀": 1, "ｚ": 2}',
    '{"id": 5, "readings": [{"unit": 1.0, "value": 2}, null, 3, [], {"value": "4"}, {"Unit": 1}]}',
    '{"id": 6, "readings": {"*": {"unit": "not in an array"}}, "tags": "[1]"}',
    '{"id": 1e2, "readings": [{"unit": ' + "5" * 45 + ', "value": 1.25e-2}]}',
    '{"id": 8, "trace": ' + '{"via": [' * 150 + "1" + "]}" * 150 + "}",
    '{"wide": {' + ", ".join(f'"k{n}": {n}' for n in range(70)) + '}, "id": 9}',
    "{" + ", ".join(f'"m{n}": {n}' for n in range(70)) + ', "id": 10, "name": "wide"}',
    '{"whole": 1, "huge": 9223372036854775808, "vast": ' + "1" * 39 + ', "point": 1.0}',
    '{"whole": null, "huge": -1, "nulls": null, "hollow": {}, "none": [], "grid": [[1], [2.5]]}',
]

INVALID_RECORDS = [
    *(
        "",
        " ",
        "\t\r",
        "\x0c",
        "\u00a0",
        "null",
        "7",
        "true",
        '"text"',
        "[]",
        '[{"id": 1}]',
    ),
    *(
        "{'id': 1}",
        '{"id": 1,}',
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1.}',
        '{"id": +1}',
    ),
    *(
        '{"id": "a\tb"}',
        '{"id": "\\x"}',
        '{"x": "a\nb"}',
        "{id: 1}",
        '{"id": 1} // note',
    ),
    *(
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]',
        '{"id": 1}}',
        '{"id": 1},"a":2',
    ),
    *(
        '{"id": 1',
        '{"id": tru}',
        '\ufeff{"id": 1}',
        '{"id": 1}\x00',
        "{1e5: 1}",
        '{"id": 01e5}',
    ),
    *(
        '"{\\"id\\": 1}" x',
        '"{\\"id\\": 1"',
        '"[{\\"id\\": 1}]"',
        '""',
        "1 2",
        "id,name",
    ),
]

BODIES = [
    *(
        '[{"id": 1}, null]',
        '[{"id": 1}, [{"id": 2}]]',
        '[{"id": 1},]',
        '[{"id": 1}{"id": 2}]',
    ),
    *(
        '[{"id": 1}]\n[{"id": 2}]{"id": 3e0}\r\n',
        '{"id": "}{"}\n{"id": 2}\n',
        "[][]",
        "[1][2]",
    ),
    *(
        '{"id": 1}\n{"id": 2',
        '{"id": 1} 2',
        '[{"id": 1}],[{"id": 2}]',
        '[{"id": 1}]] x',
        " [ ] ",
    ),
    *(
        "[",
        '[{"id": 1}',
        '[{"id": 1},',
        '[1, {"id": 2}, "]", {"id": 3}, {"id": {"id": 4}',
    ),
    *(
        '[{"id": 1}, {"id": "a\\',
        '[{"id": 1}, {"id": "\\u00',
        '[{"id": 1}, tr',
        '[{"id": 1}, -',
    ),
    *(
        '[{"id": 1}, 1.',
        '[{"id": 1}, 1e+',
        '[{"id": 1}, {"a"',
        '[{"id": 1}, {"a": []',
        "[{}, {",
    ),
    *(
        '[{"id": 1}, trx',
        '[{"id": 1}, {"a" 1',
        '[{"id": 1} {',
        '[{"id": 1}, 01',
        '[{"id": 1}, N',
    ),
    *('[{"id": 1}, "a\nb', '[{"id": 1}, "\\q', '[{"id": 1},,', '[{"id": 1}, tr '),
    '[{"id": 1}, 1. ',
]

PATHS = [
    *(
        "top.json",
        "raw/a/x.json",
        "raw/ab/x.json",
        "raw/a",
        "raw/A/x.json",
        "raw/a/Export 1.JSON",
    ),
    *(
        "raw/dt=2025-03-01/x",
        "raw/_tmp/x.json",
        "raw/.x.json",
        "raw/_k=v/x.json",
        "_metadata",
    ),
    *(
        "raw/a/x.json.gz",
        "raw/a/b/c/d/e/f/x.txt",
        "raw/12:30/a+b%20c#?.json",
        "raw/[x]/{y}*.json",
    ),
    *(
        "raw/größe/日本語.json",
        "raw//x.json",
        "/raw/x.json",
        "raw/../x.json",
        "raw/x._COPYING_",
    ),
    *("raw/" + "語" * 120, "raw/~1/x@/@y", "raw/a/x_y.z", "raw/back\\slash", "raw/x/"),
]

FOLDERS = [
    *(
        "dt=2025-01-05",
        "dt=2025-01-06",
        "dt=2025-01-07",
        "dt=2025-01-08/nested",
        "dt=2025-1-9",
    ),
    *(
        "dt=2025-02-30",
        "dt=latest",
        "DT=2025-01-10",
        "dt=20250111",
        "2025-01-12",
        "",
        "data",
    ),
    *(
        "_temporary/0",
        "data/.hidden",
        "with space/a:b",
        "dt=2025-01-05/more",
        "dt=2025-01-13 ",
    ),
]

RUN_STATES = ["SUCCEEDED"] * 5 + [
    "FAILED",
    "TIMEOUT",
    "CANCELLED",
    "RUNNING",
    "succeeded",
]

STORED_COLUMNS = [
    *(
        None,
        [],
        [("id", "string"), ("name", "string")],
        [("Name", "STRING"), ("ID", "String")],
    ),
    [
        ("id", "bigint"),
        ("ID", "string"),
        None,
        (None, "int"),
        ("name", None),
        ("É", "É"),
    ],
    [(" id", "string"), ("name", "string "), ("extra", None), ("", "int")],
]


def generate_edge_case_tables():
    """Return the rows of each snapshot table, keyed by table name."""
    rng = random.Random(7)
    files = _generate_files(rng)
    return {
        "raw_files": files,
        "file_versions": _generate_versions(rng, files),
        "raw_lines": _generate_lines(rng),
        "stored_rows": _generate_table_rows(rng, range(1, 90)),
        "mirror_rows": _generate_table_rows(rng, range(50, 110)),
        "data_files": _generate_data_files(rng),
        "job_runs": _generate_runs(rng),
        "load_jobs": _jobs(),
        "catalog_partitions": [(date(2025, 1, 5), START), (date(2024, 12, 31), None)],
    }


def _generate_record(rng):
    members = {
        name: rng.choice(VALUES) for name in ("id", "name", "kind", "amount", "tags")
    }
    members |= {
        "active": rng.choice(VALUES[20:30]),
        "updated_at": rng.choice(TIMESTAMPS),
    }
    if rng.random() < 1 / 3:
        members |= {"id": "407", "name": rng.choice(['"a"', '"a"', '"b"', "null"])}
    sampled_members = (
        f'"{name}": {value}' for name, value in members.items() if rng.random() < 0.85
    )
    return "{" + ", ".join(sampled_members) + "}"


def _generate_timestamp(rng):
    return START + timedelta(
        days=rng.randrange(24), hours=rng.choice([0, 2, 2.5, 23.999])
    )


def _generate_lines(rng):
    encoded_records = [_generate_record(rng)]
    for _ in range(6):
        encoded_records.append(f" {json.dumps(encoded_records[-1])}\t")
    deeply_encoded = '{"id": 1}'
    for _ in range(40):
        escaped = deeply_encoded.replace("\\", "\\u005c").replace('"', "\\u0022")
        deeply_encoded = f'"{escaped}"'
    edge_cases = [*RECORDS, *INVALID_RECORDS, *encoded_records, deeply_encoded]
    batches = [[text] for text in edge_cases] + [
        ["{}"] * 19 + ["bad"],
        ["{}"] * 18 + ["bad", ""],
    ]
    batches += [
        [_generate_record(rng) for _ in range(rng.randrange(1, 20))] for _ in range(70)
    ]
    rows = []
    for batch_id, texts in enumerate(batches, -3):
        feed, landed_at = rng.choice(
            [None, "", "a", "A", "b", "é"]
        ), _generate_timestamp(rng)
        rows += [
            (batch_id, 7 * i - 9, feed, landed_at, text) for i, text in enumerate(texts)
        ]
    rows.append((999, 1, "silent", START - timedelta(days=2), "not a record"))
    rows.append((998, 1, "hollow", START, "{}"))
    return rows + rng.choices(rows, k=200)


def _generate_document(rng):
    return (
        "[\r\n"
        + ",\n  ".join(_generate_record(rng) for _ in range(rng.randrange(1, 6)))
        + "\n]\n"
    )


def _generate_files(rng):
    files = [(path, _generate_document(rng)) for path in PATHS]
    bodies = [*RECORDS, *INVALID_RECORDS, *BODIES, *(body for _, body in files[:12])]
    files += [(f"raw/many/{i}.json", body) for i, body in enumerate(bodies)]
    rows = []
    for file_id, (path, body) in enumerate(files, -2):
        landed_at = _generate_timestamp(rng)
        age = timedelta(
            hours=rng.choice([-1, 0, 0.5, 30, 9000]), microseconds=file_id % 2
        )
        rows.append((file_id, path, landed_at - age, landed_at, body))
    return rows


def _generate_versions(rng, files):
    changed_file_ids = [row[0] for row in files[:30]] + [files[1][0]] * 15 + [5000]
    return [
        (
            version_id,
            rng.choice(changed_file_ids),
            START + timedelta(days=rng.choice([3, 19, 19, 25]), hours=2),
            rng.choice(
                [
                    None,
                    '[{"id": 1},',
                    "[]",
                    _generate_document(rng),
                    _generate_document(rng),
                ]
            ),
        )
        for version_id in rng.sample(range(1000), 70)
    ]


def _generate_table_rows(rng, file_ids):
    texts = [
        None,
        "",
        " ",
        "  ",
        "\t",
        "null",
        "7",
        "007",
        "-0",
        "407",
        "407",
        "a",
        "A",
        "café",
    ]
    texts += [
        "cafe\u0301",
        "😀",
        "two\nlines",
        "9223372036854775807",
        "9223372036854775808",
    ]
    return [(rng.choice(file_ids), *rng.choices(texts, k=2)) for _ in range(300)]


def _generate_data_files(rng):
    return [
        (
            file_id,
            rng.choice(["stored_rows", "mirror_rows"]),
            rng.choice([None, 777, *range(1, 40)]),
            FOLDERS[file_id % len(FOLDERS)],
            START,
            100 + file_id,
            None,
            STORED_COLUMNS[file_id % len(STORED_COLUMNS)],
        )
        for file_id in range(5, 120)
    ]


def _generate_runs(rng):
    previous_run_ids = {
        1: None,
        2: 888,
        3: 3,
        4: 5,
        5: 6,
        6: 4,
        7: 4,
        8: 1,
        9: 1,
        10: 9,
        200: None,
    }
    previous_run_ids |= {run_id: run_id + 1 for run_id in range(11, 200)}
    rows = []
    for run_id, previous_run_id in previous_run_ids.items():
        started_at = datetime(2025, 2, 1) + timedelta(days=rng.randrange(28))
        seconds = rng.choice([-1, 0, 60.000001, 100.5, 3000])
        ended_at = rng.choice([None, *[started_at + timedelta(seconds=seconds)] * 5])
        sizes = [rng.choice([None, 0, 2, 8]) for _ in range(5)]
        state = rng.choice(RUN_STATES)
        error = rng.choice(
            [None, "", f"lost task {run_id}\r\n\tat a\n  at b\ncaused by: disk"]
        )
        rows.append(
            (
                run_id,
                run_id % 3,
                previous_run_id,
                None,
                started_at,
                ended_at,
                state,
                *sizes,
                error,
            )
        )
    return rows


def _jobs():
    return [
        (1, "all", "prod", "raw/", "out/", "lake", "records", "results/", 1, 2),
        (2, "file and folder", "prod", "raw/a", "out", "lake", "records", "results/"),
        (
            3,
            "one file",
            "non-prod",
            "top.json",
            "out/top/",
            "select",
            "order",
            "results/",
        ),
        (4, "nothing", "non-prod", "raw/none/", "../up", "lake-x", "a`b.c", "results/"),
        (5, "no pattern", "prod", "raw/[x]", "other/", "lake", "records", "results/"),
        (6, "quoted", "prod", "raw/a'${x}\\", "out/", "lake", "second", "results/"),
        (7, "case", "Prod", "raw/", "out/", "lake", "records", "results/"),
        (8, "unset", None, "raw/", "out/", "lake", "records", "results/"),
        (9, "", "staging", "raw/", "out/", "lake", "records", "results/"),
        (10, "no results", "prod", "raw/", "out/", "lake", "records", None),
    ]
