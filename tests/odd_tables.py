"""Edge-case input tables. All people, devices and malformed text in them are synthetic test data.

Each table is skewed: one key accounts for about a third of the rows.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

NAN, INF = math.nan, math.inf
SKEWED_DEVICE = "DEV-000000"
DEVICES = [
    "DEV-000001",
    "DEV-000002",
    "DEV-000003",
    "dev-000001",
    " DEV-000001 ",
    "",
    "DEV-" + "9" * 20,
    "Gerät-😀",
]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "Ünï",
    "￮",
    "😀",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "x" * 40,
]
START = datetime(2026, 3, 28)
# The first two fall into the hours that daylight saving skips and repeats in New York.
EDGE_CASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 3, 8, 0, 30),
    datetime(2026, 3, 31, 23, 59, 59, 999999),
    datetime(2026, 4, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500),
    None,
]

UPLOADS = {
    "a/patients.csv": [
        "patient_id,age,sex,risk_category",
        "1,40,F,low",
        "",
        '"2",+7,"M, ""x""",',
        "1,40,F,low",
    ],
    "b/patients.csv": [
        "PATIENT_ID,AGE,SEX,RISK_CATEGORY",
        "1,2147483648,F,low",
        "2, 40,F,low",
        "3,4.0,F,low",
    ],
    "c/patients.csv": ["patient_id,age,sex,risk_category"],
    "a/device_telemetry.csv": [
        "a,b,c,d,e,f",
        "D,2026-03-08 02:30:00,1e3,.5,-0,1",
        ",,,,,",
        'D,"",5.,+1E-2,007,0',
    ],
    "b/device_telemetry.csv": [
        "a,b,c,d,e,f",
        "D,2026-01-01 00:00:00,NaN,1,0,1",
        "D,2026-01-01 00:00:00,1d,0x1,0,1",
    ],
    "old_patients.csv": [
        'id,"a,b",,id',
        "9223372036854775807,9223372036854775808,,1",
        "-1,1,,x",
        "1,2,3",
    ],
    "notes.txt": ["", "one field"],
    "site 1/ultrasound_exams.csv": [
        "anything at all",
        "exam_id,patient_id,device_id,exam_type,exam_timestamp,image_quality_score,outcome_label",
        *[f'{n},2," D ",😀,2026-02-28 23:59:59,{n}.5,"a,""b"""' for n in range(19)],
        '19,2,D,t,2026-01-01 00:00:00,0.5,"' + 'long ""text"", ' * 2000 + '"',
        '1,2,D,t,2026-01-01 00:00:00,"0,5",normal',
        '1,2,D,t,2026-01-01 00:00:00,0.5,"open',
        '1,2,D,t,2026-01-01 00:00:00,0.5,"closed"early',
        '1,2,D,t,2026-01-01 00:00:00,0.5,in"side',
        "1,2,D,t,2026-02-30 00:00:00,0.5,normal",
        "1,2,D,t,2026-01-01 24:00:00,0.5,normal",
        "1,2,D,t,2026-01-01 00:00:60,0.5,normal",
        "1,2,D,t,2026-01-01T00:00:00,0.5,normal",
        "1,2,D,t,2026-1-1 00:00:00,0.5,normal",
        "1,2,D,t,2026-01-01 00:00:00,0.5",
        "1,2,D,t,2026-01-01 00:00:00,0.5,normal,",
        "١,2,D,t,2026-01-01 00:00:00,0.5,normal",
        " ",
    ],
}

REQUEST = {
    "age": 52,
    "sex": "F",
    "risk_category": "high",
    "device_id": "DEV-000003",
    "exam_type": "cardiac",
    "image_quality_score": 0.78,
}
_JSON_FIELD_VALUES = [
    None,
    True,
    False,
    0,
    1,
    -1,
    63.0,
    52.5,
    120,
    121,
    1e30,
    "63",
    "0.5",
    "1e1",
    " 7",
    "",
    "M",
    [1],
    {},
]


def _sample_with_edge_cases(rng, typical_value, edge_cases, edge_case_rate=0.15):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else typical_value


def _random_device_id(rng):
    return _sample_with_edge_cases(
        rng, rng.choice([SKEWED_DEVICE, SKEWED_DEVICE, *DEVICES[:3]]), [None, *DEVICES]
    )


def _random_timestamp(rng):
    return _sample_with_edge_cases(
        rng, START + timedelta(hours=rng.randrange(200)), EDGE_CASE_TIMESTAMPS, 0.08
    )


def _random_utilization(rng):
    return _sample_with_edge_cases(
        rng,
        round(rng.uniform(20, 70), 2),
        [None, NAN, INF, -INF, -5.0, 150.0, 999.995, 12.345],
    )


def _assign_deliveries(rng, rows):
    """Assign a random arrival order and delivery dates on both sides of the cutoff, then reshuffle the rows."""
    rng.shuffle(rows)
    numbered_rows = [
        (7 * n - 20, date(2026, 3, 29) + timedelta(6 * n // len(rows)), *row)
        for n, row in enumerate(rows)
    ]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _random_patient_id(rng):
    return _sample_with_edge_cases(
        rng,
        rng.choice([1, rng.randrange(60), rng.randrange(60)]),
        [None, -5, 2**62],
        0.05,
    )


def _make_patients(rng):
    return [
        (
            _random_patient_id(rng),
            _sample_with_edge_cases(
                rng, rng.randrange(18, 90), [None, -1, 0, 60, 61, 120, 121, 40000]
            ),
            _sample_with_edge_cases(rng, rng.choice("MF"), TEXTS),
            _sample_with_edge_cases(
                rng, rng.choice(["low", "medium", "high"]), [*TEXTS, "High", "high "]
            ),
        )
        for _ in range(150)
    ]


def _make_exams(rng):
    return [
        (
            _sample_with_edge_cases(
                rng, rng.choice([7, n, n]), [None, n - 1, n - 2, 2**63 - 1]
            ),
            _random_patient_id(rng),
            _random_device_id(rng),
            _sample_with_edge_cases(rng, rng.choice(["cardiac", "vascular"]), TEXTS),
            _random_timestamp(rng),
            _sample_with_edge_cases(
                rng,
                round(rng.random(), 2),
                [None, NAN, INF, -1.0, 0.0, 0.5, 1.0, 1.01, 0.285, 99.995],
            ),
            _sample_with_edge_cases(
                rng,
                rng.choice(["follow_up_required", "normal"]),
                [*TEXTS, "Follow_Up_Required"],
            ),
        )
        for n in range(500)
    ]


def _make_readings(rng):
    def sample_error_count():
        return _sample_with_edge_cases(rng, 0, [None, -3, 1, 1, 2, 3, 9], 0.25)

    random_rows = [
        (
            _random_device_id(rng),
            _random_timestamp(rng),
            _random_utilization(rng),
            _random_utilization(rng),
            sample_error_count(),
            _sample_with_edge_cases(rng, 1, [None, 0, -1]),
        )
        for _ in range(1200)
    ]
    same_timestamp_rows = [
        (
            SKEWED_DEVICE,
            START,
            _random_utilization(rng),
            _random_utilization(rng),
            sample_error_count(),
            1,
        )
        for _ in range(200)
    ]
    rising_error_rows = [
        (SKEWED_DEVICE, datetime(2026, 3, 20) + timedelta(seconds=n), 50.0, 50.0, n, 1)
        for n in range(70)
    ]
    missing_metric_rows = [
        ("silent", START + timedelta(hours=n), None, NAN, None, None) for n in range(8)
    ]
    overflow_rows = [
        ("noisy", START + timedelta(minutes=61 * n), 1.0, 1.0, 2**31 - 1, 70000)
        for n in range(3)
    ]
    return (
        random_rows
        + random_rows[:30]
        + same_timestamp_rows
        + rising_error_rows
        + missing_metric_rows
        + overflow_rows
    )


def _make_legacy_readings(rng):
    rows = [
        (
            _sample_with_edge_cases(
                rng,
                rng.choice([5, rng.randrange(120), rng.randrange(120)]),
                [None, 2**60],
                0.05,
            ),
            _random_timestamp(rng),
            _sample_with_edge_cases(rng, rng.uniform(0, 100), [None, NAN, -4.0, 250.0]),
            _sample_with_edge_cases(rng, rng.uniform(0, 100), [None, NAN]),
            _sample_with_edge_cases(rng, rng.randrange(3), [None, -2, 2**31 - 1]),
            _sample_with_edge_cases(rng, rng.randrange(10**6), [None, 2**40]),
        )
        for _ in range(400)
    ]
    return rows + rows[:10]


def _make_reviews(rng):
    def sample_date():
        return _sample_with_edge_cases(
            rng,
            START.date() + timedelta(rng.randrange(-2, 9)),
            [None, date.min, date.max],
        )

    return [
        (
            n,
            _random_device_id(rng) or "unknown",
            sample_date(),
            sample_date(),
            rng.random() < 0.4,
        )
        for n in range(120)
    ]


def _make_payloads():
    valid = json.dumps(REQUEST)
    mutated = [
        json.dumps(REQUEST | {name: value})
        for name in REQUEST
        for value in _JSON_FIELD_VALUES
    ]
    incomplete = [
        json.dumps({name: REQUEST[name] for name in REQUEST if name != missing})
        for missing in REQUEST
    ]
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
    ]
    trailing = [
        valid + suffix for suffix in (" \n", " x", "}", "]", "," + valid, valid)
    ]
    extra_fields = [
        '"age": 200',
        '"age": null',
        '"sex": "M"',
        '"Age": 200',
        '"more": {"age": 200}',
        '"x": NaN',
        "",
    ]
    extended = [f"{valid[:-1]}, {field}}}" for field in extra_fields]
    return [
        valid,
        json.dumps(REQUEST, indent=2, sort_keys=True),
        *mutated,
        *incomplete,
        *malformed,
        *trailing,
        *extended,
    ]


def _make_requests():
    rows = [
        (n, START + timedelta(hours=n), payload)
        for n, payload in enumerate(_make_payloads())
    ]
    return rows + rows[:1] * 70 + rows[::9]


def _make_runs(rng):
    def sample_entries(choices):
        entries = [
            (name, rng.choice(choices[name]))
            for name in rng.choices(list(choices), k=rng.randrange(6))
        ]
        return _sample_with_edge_cases(
            rng, entries, [None, [None], [*entries, (None, None)]]
        )

    params = {
        "model_type": ["random_forest", "logistic_regression", None],
        "contamination": ["0.05"],
        "seed": ["1"],
    }
    metrics = {
        "f1_score": [0.5, 0.5, 0.25, 0.0, INF, NAN, None],
        "roc_auc": [0.7, NAN],
        "F1_score": [0.99],
    }
    return [
        (
            n,
            START,
            rng.choice("aab"),
            None,
            sample_entries(params),
            sample_entries(metrics),
            None,
        )
        for n in range(200)
    ]


def _make_articles(rng):
    def make_paragraph():
        return " ".join(
            rng.choice(["probe", "cable", "gel", "fan", "öl", "探头", "😀"])
            for _ in range(60)
        )

    sections = [
        f"\n## Part {n}\n{make_paragraph()}\n\n{make_paragraph()}\n### More\n{make_paragraph()}"
        for n in range(3)
    ]
    manual = "".join(["# Manual", *sections])
    return [
        ("manual.md", manual),
        ("copies/the manual (2).md", manual),
        ("a/b/c/d/windows.md", manual.replace("\n", "\r\n")),
        ("_index.md", "Replace the filter every month."),
        (
            ".hidden/100% {sure}.md",
            "Calibrate the monitor after each move. Keep the {log} 100% complete.",
        ),
        ("long word.md", f"before {'x' * 900} after"),
        ("marks.md", "?!"),
        ("empty.md", ""),
        ("blank.md", " \n \n"),
        ("upper.MD", "not indexed"),
        ("manual.md.bak", "not indexed"),
    ]


def _random_vector(rng):
    vector = [rng.gauss(0, 1) for _ in range(64)]
    invalid_vectors = [
        None,
        [],
        vector[:63],
        [*vector, 0.0],
        [NAN, *vector[1:]],
        [INF, *vector[1:]],
        [None, *vector[1:]],
    ]
    return _sample_with_edge_cases(
        rng,
        rng.choice([[0.25] * 64, vector, [value * 1e6 for value in vector]]),
        invalid_vectors,
    )


def make_edge_case_tables():
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    return {
        "patients": _assign_deliveries(rng, _make_patients(rng)),
        "ultrasound_exams": _assign_deliveries(rng, _make_exams(rng)),
        "device_telemetry": _assign_deliveries(rng, _make_readings(rng)),
        "legacy_telemetry": _make_legacy_readings(rng),
        "devices": [
            (SKEWED_DEVICE, None, None, None),
            ("DEV-000001", "é" * 50, "😀" * 100, date(2020, 1, 1)),
            ("DEV-000002", "n" * 51, 'Room "7",\n' * 12, date(2021, 2, 3)),
            ("spare-with-a-very-long-id", "", " ", None),
        ],
        "device_reviews": _make_reviews(rng),
        "landing_lines": [
            *[
                (path, line_no, text)
                for path, lines in UPLOADS.items()
                for line_no, text in enumerate(lines, 1)
            ],
            ("headless/patients.csv", 5, "1,40,F,low"),
        ],
        "prediction_requests": _make_requests(),
        "training_runs": _make_runs(rng),
        "kb_articles": _make_articles(rng),
        "kb_passages": [
            (
                200 - n,
                rng.choice([None, "b.md", "B.md", "é.md"]),
                f"{{passage}} {n} %s",
                _random_vector(rng),
            )
            for n in range(90)
        ],
        "kb_questions": [
            (n, question, _random_vector(rng))
            for n, question in enumerate(
                [None, "", "?!", "Replace the filter every month.", "{0} %d cable gel"]
                * 4
            )
        ],
    }
