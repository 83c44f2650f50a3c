"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclelens.sources.schemas import CYCLE_MEASURES, SCHEMAS, STANDARD_SENSORS

# Daylight saving time starts on this date in the test session's time zone, skipping 02:00-03:00.
START = datetime(2025, 3, 9, 1, 58)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
_EDGE_CASE_VALUES = (None, "", " ", "NaN", " nan ", "0", " 61.5 ", "+6e1", ".5", "7.")
_TEXT_VALUES = ("ERR", "1e999", "Infinity", "1d", "0x1p3", "12,5", "1_0")
_INVALID_TIMESTAMPS = (
    None,
    "",
    "not set",
    "2025-02-30T08:15:00Z",
    "2025-03-04T24:00:00",
    "2025-03-04",
    "2025-03-04 10:00",
)


def write_rows(path, table, rows):
    """Write rows (tuples, or dicts with a subset of columns) to one Parquet file using the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(folder, **rows_by_table):
    """Write every table to a data directory, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def _format_random_timestamp(timestamp, rng):
    suffix, offset_minutes = rng.choice(
        [("", 0), ("Z", 0), ("+02:00", 120), ("-03:30", -210), ("-00:30", -30)]
    )
    return (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        rng.choice("T ")
    ) + suffix


def _with_duplicates(rows, rng):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 5
    rng.shuffle(rows)
    return rows


def readings(rng):
    rows = []
    for reading_id in range(10, 1200, 3):
        station = rng.choice([1, 1, 1, 2, 3, 2**40])
        seconds = rng.choice(
            [
                0,
                59.999999,
                60,
                -0.000001,
                rng.randrange(-200, 200 if station == 3 else 3000),
            ]
        )
        timestamp = (
            rng.choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else _format_random_timestamp(START + timedelta(seconds=seconds), rng)
        )
        sensors = rng.sample(
            [
                *STANDARD_SENSORS,
                "Q_VFD5_Temperature",
                "q_vfd1_temperature",
                "oil.load `x`",
                "state",
            ],
            15,
        )
        edge_cases = _EDGE_CASE_VALUES + (_TEXT_VALUES if station == 2 else ())
        values = [
            (
                name,
                (
                    rng.choice(edge_cases)
                    if rng.random() < 0.1
                    else str(rng.randint(20, 65))
                ),
            )
            for name in sensors
        ]
        received_at = START + timedelta(days=rng.randrange(3), minutes=rng.randrange(3))
        images = rng.choice([None, [], ["a.png"]])
        rows.append(
            (
                reading_id,
                station,
                timestamp,
                received_at,
                rng.choice([None, [], *[values] * 10]),
                images,
            )
        )
    rows.append((5000, 4, "never", START, [("Q_VFD1_Temperature", "70")], None))
    return _with_duplicates(rows, rng)


def dumps(rng):
    def make_json_entry(seconds):
        values = {
            "Q_VFD1_Temperature": rng.choice(
                [None, "ERR", " 61.5", 1e-7, rng.randint(20, 90)]
            ),
            "note": 'a "}',
        }
        body = rng.choice(
            [
                {"Sensor_values": values, "Images": ["a.png"]},
                {"Sensor_values": values},
                {"Images": []},
            ]
        )
        return f"{json.dumps(_format_random_timestamp(START + timedelta(seconds=seconds), rng))}:\n {json.dumps(body)}"

    valid_json = (
        "{"
        + ", ".join(make_json_entry(rng.randrange(-100, 900)) for _ in range(40))
        + "}"
    )
    duplicate_entry = make_json_entry(5)
    texts = [
        valid_json,
        f" \n{{{duplicate_entry}, {duplicate_entry}}}\r\n",
        '{"junk": null, "": 5, "b": {"sensor_values": {}}}',
        '{"2025-03-09 02:30:00": {"Sensor_values": [1], "Images": "x"}}',
        '{"2025-03-09 02:31:00": {"Sensor_values": {}, "Images": [null]}}',
        "{}",
        valid_json[:-1],
        valid_json[: len(valid_json) // 2],
        valid_json + " trailing",
        valid_json + valid_json,
        f"{valid_json}, {valid_json}",
        f"{valid_json}]",
        f"[{valid_json}]",
        "{'a': 1}",
        *("[]", "null", "5", "", " ", None),
    ]
    rows = [
        (100 + i, i % 3, f"station {i % 3}/dump_é{i}.json", START, text)
        for i, text in enumerate(texts)
    ]
    file_versions = [
        (1, 0, "a.json", START, valid_json),
        (2, 0, "a.json", START, ""),
        (4, 1, "A.json", START, valid_json),
    ]
    return [*rows, *file_versions, (3, 1, "A.json", START + timedelta(days=1), "{")]


def sheet_rows(rng):
    cells = (None, "", " ", "1", " 2.5 ", "-3E+2", "7", "8", "9")
    sheets = {
        (1, 0): [["small"]],
        (1, 1): [["Title"], [], ["a", "b", None, "d", "e"]]
        + [["x", *rng.choices(cells, k=rng.randrange(5))] for _ in range(40)],
        (2, 2): [["1", None, "2"], ["1", None, "2"], ["a", None, "3"]],
        (2, 1): [["4", "", "12,5", "5"], ["a", "", "b", "6"], [None, None]],
        (3, 0): [[], [None, " "]],
        (4, 0): [["a", "b", "c"], ["1", None, None, None]],
        (5, 0): [["a", "1"], ['say "x",\ny', "2"]],
    }
    rows = [
        (station, index, f"sheet {index}", row)
        for (station, index), content in sheets.items()
        for row in content
    ]
    return [(row_id * 2, *row) for row_id, row in enumerate(rows)]


RUN_TEXTS = {
    "runs/plain.csv": "time,vibration_x,vibration_y,force_z\n0,1,2,3\n1,-1,-2,-3\n1,-1,-2,-3\n\n2,NaN,,4\n3\n",
    "runs/prüf lauf+1.csv": "\r\nAccel_X,Time,FORCE,temp\r\n 1 ,0,2e0,x\r\n\r\n5,1,1d,\r\n,,,",
    "_hidden/a:b%20.csv": "vib,vib\n1,3\n",
    f"../{'点検' * 30}.csv": "vib\n4\n",
    "runs/overlong.csv": "time,vib\n0,1\n1,2,3\n",
    "runs/header_only.csv": "time,vib\n",
    "runs/no_channels.csv": "time,temperature\n0,30\n \n",
    "runs/empty.csv": "",
    "runs/blank.csv": "\n\r\n",
    "runs/upper.CSV": "vib\n1\n",
    "runs/unlisted.csv": "vib\n1\n",
    "both.csv": "vib\n1,2\n",
}
_SAMPLED_RUNS = (
    "long.csv",
    "long.csv",
    "long.csv",
    "short.csv",
    "other.h5",
    "unlisted.csv",
    "both.csv",
)


def manifest(rng):
    names = [
        *RUN_TEXTS,
        "runs/plain.csv",
        *_SAMPLED_RUNS,
        None,
        None,
        "lost.csv",
        "lost.h5",
        "LONG.csv",
        "short.csv",
    ]
    names = [name for name in names if "unlisted" not in (name or "")]
    rng.shuffle(names)
    wear_values = (None, math.nan, 0.0, 50.0, 50.5, 100.0, 160.0, 161.0)
    return rng.sample(
        [(i * 7 - 20, name, rng.choice(wear_values)) for i, name in enumerate(names)],
        len(names),
    )


def _random_measure(rng, low, high):
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.12
        else round(rng.uniform(low, high), rng.choice([0, 3, 12]))
    )


def samples(rng):
    return [
        (
            i,
            rng.choice(_SAMPLED_RUNS),
            i,
            *(_random_measure(rng, -3, 3) for _ in range(4)),
        )
        for i in range(200)
    ]


def cycles(rng):
    urgencies = (None, "", "none", "LOW", "low ", "Critical", "urgent", "high")
    urgencies += ('a,"b"\\', " two\r\nlines\n", "a\rb", "点検")
    rows = []
    for i in range(150):
        row = {name: _random_measure(rng, 1, 90) for name in CYCLE_MEASURES}
        row |= {
            "cycle_id": 2**60 + i * 5,
            "station_id": rng.choice([-1, 7, 7, 7, 8, 9 + i // 140]),
            "is_synthetic": rng.choice([None, True, False, False]),
            "started_at": rng.choice(
                [None, *[START + timedelta(hours=i, microseconds=i)] * 5]
            ),
            "cnc_param_mean": None,
            "conv4_speed_std": 0.1,
            "conv3_speed_std": 9.0 if i % 40 == 0 else 0.0,
            "conv1_speed_std": rng.choice([None, -1.0, 0.0, 0.0, 0.3]),
            "gripper1_load_std": rng.choice([None, 0.0, 0.7, 4.0]),
            "avg_vfd_temperature_mean": rng.choice(
                [None, -5.0, 0.0, 10.0, 20.0, 47.3, 80.0, 95.0]
            ),
            "tool_wear": rng.choice(
                [
                    None,
                    math.nan,
                    0.0,
                    30.0,
                    70.0,
                    100.0,
                    120.0,
                    160.0,
                    170.0,
                    rng.uniform(0, 160),
                ]
            ),
            "vibration_level": rng.choice(
                [None, math.inf, 0.5, 1.0, 1.5, rng.uniform(0, 3), rng.uniform(0, 3)]
            ),
            "anomaly_label": rng.choice([None, 2, 1, 0, 0, 0]),
            "waste_label": rng.choice(
                [None, math.nan, 0.0, 0.2, 1.0, 1.5, rng.random()]
            ),
            "urgency_label": rng.choice(urgencies),
        }
        rows.append(row | dict.fromkeys(CYCLE_MEASURES if i % 25 == 3 else ()))
    rng.shuffle(rows)
    return rows


def reviews(rng):
    verdicts = (None, "", " ", "1", "1.0", "1e0", "-1", "-0", " 0", "TRUE\n")
    verdicts += ("\N{EM SPACE}yes\xa0", "\x85N", "y e s", "ｙｅｓ", "１", "2")
    timestamps = (None, START, START, START + timedelta(hours=1))
    cycle_ids = (None, 404, *range(2**60, 2**60 + 200, 5))
    rows = [
        (i, i // 70, *map(rng.choice, (cycle_ids, timestamps, verdicts)), 'a, "b"\n')
        for i in range(213)
    ]
    return _with_duplicates(rows, rng)


def models():
    features = [
        "tool_wear",
        None,
        "Tool_Wear",
        "iso_score",
        "tool_wear",
        "waste_label",
        "cycle_id",
        "cnc_param_mean",
    ]
    return [
        (1, START, 0.2, features),
        (2, START, None, []),
        (3, START, math.nan, None),
        (4, START, 0.0, ["gone"]),
    ]


def scores(rng):
    rows = []
    for score_id in range(900):
        model_id = rng.choice([1, 1, 1, 2, 3, 4, 99])
        label = 0 if model_id == 3 else rng.choice([None, 2, 1, 1, 0, 0, 0, 0])
        split = rng.choice(
            ["train", "test", "Test"]
            if model_id == 2
            else ["train", "validation", "test"]
        )
        score = rng.choice(
            [
                *_EDGE_CASE_NUMBERS,
                0.05,
                0.2,
                0.5,
                *[round(rng.gauss(0.5 if label else 0.2, 0.2), 2)] * 20,
            ]
        )
        rows.append(
            (
                score_id,
                model_id,
                split,
                label,
                score * 40 - 9 if model_id == 4 and score is not None else score,
            )
        )
    return _with_duplicates(rows, rng)


def write_edge_case_tables(folder):
    rng = random.Random(7)
    return write_tables(
        folder,
        telemetry_readings=readings(rng),
        telemetry_files=dumps(rng),
        cnc_sheet_rows=sheet_rows(rng),
        milling_manifest=manifest(rng),
        milling_samples=samples(rng),
        milling_files=RUN_TEXTS.items(),
        cycle_history=cycles(rng),
        label_reviews=reviews(rng),
        detector_models=models(),
        detector_scores=scores(rng),
    )
