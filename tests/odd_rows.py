"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately corrupted lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from learnflow.schemas import INPUT_TABLES
from tests.building import (
    BASE_TIME,
    make_arrow_table,
    make_exercise_line,
    make_page_line,
    make_video_line,
)

HOT_LEARNER = 7
FIRST_OFFSET = 2**33
PARTITIONS = (20, 21, 22)

EDGE_CASE_INTEGERS = ["+7", "007", "-3", "2147483647", "-2147483648"]
INVALID_INTEGERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "1e2",
    "+",
    "x",
    "2147483648",
    "9" * 30,
    "７",
]
EDGE_CASE_STRINGS = ["", " ", "a,b", ",", "a", "A", "é", "～", "😀", "it's", "x" * 5000]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2099-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59",
    "2100-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2024-03-01 24:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00 ",
    "soon",
]
EDGE_CASE_LINES = [
    *[
        None,
        "",
        " ",
        "\t",
        '"quoted"',
        "nul\x00byte",
        "a\N{LINE SEPARATOR}b\N{NEXT LINE}c",
    ],
    *["\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}marked"],
]
INVALID_JSON_OBJECTS = [
    "null",
    "7",
    '"text"',
    "[]",
    '[{"uid":"1"}]',
    '{"uid":"1"',
    "{}{}",
    "{} x",
    "{},{}",
]
EDGE_CASE_IP_ADDRESSES = [
    *["10.0.0.0", "10.0.0.9", "10.0.0.10", "10.0.1.5", "10.0.1.6", "010.000.000.001"],
    *[
        "63.255.255.255",
        "64.0.0.0",
        "200.0.0.0",
        "200.0.0.1",
        "0.0.0.0",
        "255.255.255.255",
    ],
    *["", "10.0.0", "10.0.0.1.2", "10.0.0.256", " 10.0.0.1", "10.0.0.0001", "::1"],
]
IP_RANGES = [
    (0, 0, "0|0|0|0|0"),
    (0x0A000000, 0x0A000009, "Arland|North|Hill's End|Ayton|Wire One"),
    (0x0A00000A, 0x0A000105, "Arland|0|Łąka|0|Wire One"),
    (0x40000000, 0xC8000000, "Borland|South|Coast|Port Bay|0"),
    (2**32 - 1, 2**32 - 1, "Borland|0|coast|Ayton|Far Net"),
]

_FIRST_DAY = datetime(2024, 2, 19, 23)
_HALF_HOUR = timedelta(minutes=30)
_TICK = timedelta(microseconds=1)
_EARLIER_TIMESTAMP = "2023-05-06 07:08:09"


def write_tables(data_dir: Path, sample_dir: Path | None = None) -> str:
    """Write the edge-case tables to ``data_dir``, prepending the rows from ``sample_dir`` if given."""
    for name, rows in _generate_tables(with_dimensions=sample_dir is None).items():
        table = make_arrow_table(INPUT_TABLES[name], rows)
        if sample_dir is not None:
            sample_table = pq.read_table(
                sample_dir / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([sample_table.cast(table.schema), table])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_tables(with_dimensions: bool) -> dict[str, list[tuple]]:
    rng = random.Random(1)
    texts = [None, "", ".", "..a.", "12ab.c.", "1.2x", "123", "١٢.a", "a\n12.b", " 1.a"]
    dimensions = {
        "ip_range": IP_RANGES,
        "page_jump_rate": [
            (2, 9, 9, 5, "stale"),
            (3, 9, 9, 0, None),
            (777, 1, 1, 4, "7%"),
        ],
        "tmp_city_num_detail": [("Coast", 3), ("Gone", 40)],
    }
    return {
        "qz_log": _assign_partitions_and_offsets(_generate_exercise_events(rng), rng),
        "page_log": _assign_partitions_and_offsets(_generate_page_events(rng), rng),
        "course_learn_log": [
            (rng.choice("ab"), line) for line in _generate_video_lines(rng)
        ],
        "register_log": [
            ("a", line) for line in EDGE_CASE_LINES * 2 if line is not None
        ],
        "qz_point_history": [
            (1, 2, 3, "z,,q,z", _EARLIER_TIMESTAMP, _EARLIER_TIMESTAMP),
            (HOT_LEARNER, 2, 3, "", _EARLIER_TIMESTAMP, _EARLIER_TIMESTAMP),
            (50, 2, 3, "b,a,b", _EARLIER_TIMESTAMP, _EARLIER_TIMESTAMP),
        ],
        "qz_point_detail": [
            (1, 2, 3, 4, 9, 2, 0.5, 0.15, "never", _EARLIER_TIMESTAMP),
            (-3, 2, 3, 3, 3, 1, 0.33, 0.03, _EARLIER_TIMESTAMP, _EARLIER_TIMESTAMP),
            (50, 2, 3, 0, 2, 0, 0.0, 0.0, _EARLIER_TIMESTAMP, _EARLIER_TIMESTAMP),
        ],
        "offset_manager": _generate_offsets(),
        "documents": [(-i, text) for i, text in enumerate(texts, 1)],
        **{name: rows if with_dimensions else [] for name, rows in dimensions.items()},
    }


def _generate_exercise_events(rng: random.Random) -> list[tuple]:
    valid_line = make_exercise_line()
    edge_cases = [
        *EDGE_CASE_LINES,
        *[
            f"{valid_line}\t",
            f"{valid_line}\t\t",
            f"{valid_line}\tx",
            f"\t{valid_line}",
            make_exercise_line(time=""),
        ],
        *[
            make_exercise_line(user=text)
            for text in EDGE_CASE_INTEGERS + INVALID_INTEGERS
        ],
        *[make_exercise_line(course="x"), make_exercise_line(point="")],
        *[make_exercise_line(question=text) for text in EDGE_CASE_STRINGS],
        *[make_exercise_line(istrue=text) for text in ("", "0", "01", "1 ", "true")],
        *[
            make_exercise_line(question="t", istrue="0", time=text)
            for text in EDGE_CASE_TIMESTAMPS
        ],
    ]
    events = [(_generate_timestamp(rng), line) for line in edge_cases * 2]
    events += [(BASE_TIME, make_exercise_line(HOT_LEARNER))] * 60
    events += [
        (BASE_TIME + _HALF_HOUR, make_exercise_line(31)),
        (BASE_TIME, make_exercise_line(32)),
    ]
    events += [(BASE_TIME + _HALF_HOUR + _TICK, make_exercise_line(33))]
    for _ in range(700):
        arrived_at = _generate_timestamp(rng)
        is_hot_key = rng.random() < 0.35
        delay = timedelta(seconds=rng.choice([-5, 0, 3600, 3601, 400_000]))
        answered_at = arrived_at.replace(microsecond=0) - delay
        key = (
            (HOT_LEARNER, 2, 3)
            if is_hot_key
            else [rng.randint(1, max_id) for max_id in (12, 3, 5)]
        )
        answer = rng.randrange(45 if is_hot_key else 4), rng.choice("011")
        events.append((arrived_at, make_exercise_line(*key, *answer, answered_at)))
    return events


def _generate_page_events(rng: random.Random) -> list[tuple]:
    edge_cases = [
        *EDGE_CASE_LINES,
        *INVALID_JSON_OBJECTS,
        *[
            "{}",
            ' { "uid" : 5 } ',
            '{"UID":"1"}',
            '{"x":{"uid":"1"}}',
            r'{"uid":"\u0031"}',
        ],
        *[
            make_page_line(uid=value)
            for value in [*EDGE_CASE_INTEGERS, *INVALID_INTEGERS, None, 7, False]
        ],
        *[
            make_page_line(page=value)
            for value in [*EDGE_CASE_INTEGERS, *INVALID_INTEGERS, None, 0, 2.0, [2]]
        ],
        *[make_page_line(value, 60, value) for value in EDGE_CASE_INTEGERS],
        *[
            make_page_line(device_id=text, app_id=text[:9])
            for text in EDGE_CASE_STRINGS
        ],
        *[make_page_line(ip=text) for text in EDGE_CASE_IP_ADDRESSES],
        make_page_line(app_id={"a": [1, None]}),
        # A long chain of pages, a cycle, and a page with only a self-loop.
        *[
            make_page_line(5 if page == 100 else 0, page, page + 1)
            for page in range(100, 130)
        ],
        *[
            make_page_line(0, 901, 902),
            make_page_line(0, 902, 901),
            make_page_line(903, 903, 903),
        ],
        # A long chain of accounts, each sharing a device with the next.
        *[
            make_page_line(uid=200 + n + step, device_id=f"c{n}")
            for n in range(20)
            for step in (0, 1)
        ],
    ]
    events = [(_generate_timestamp(rng), line) for line in edge_cases]
    events += [
        (BASE_TIME, make_page_line(1, 2, 3, uid=user)) for user in (31, 32, 33, 33)
    ]
    delays = [timedelta(0), _HALF_HOUR, 2 * _HALF_HOUR, 3 * _HALF_HOUR + _TICK]
    events += [
        (BASE_TIME + delay, make_page_line(device_id="slow")) for delay in delays
    ]
    for ip, n_views in (("crawler", 30), ("10.0.0.2", 29), ("10.0.0.3", 90)):
        for second in range(n_views):
            line = make_page_line(
                uid=rng.choice("7x"), device_id="d" * (second % 3), ip=ip
            )
            events.append((BASE_TIME + timedelta(seconds=second), line))
    for _ in range(700):
        user = HOT_LEARNER if rng.random() < 0.4 else rng.randint(1, 12)
        route = rng.randint(0, 5), rng.randint(1, 5), rng.randint(0, 5)
        visitor = {
            "uid": user,
            "device_id": f"d{user // 2}",
            "ip": rng.choice(EDGE_CASE_IP_ADDRESSES),
        }
        events.append((_generate_timestamp(rng), make_page_line(*route, **visitor)))
    return events


def _generate_video_lines(rng: random.Random) -> list[str]:
    lines = [
        *[line for line in EDGE_CASE_LINES + INVALID_JSON_OBJECTS if line is not None],
        *[
            make_video_line(userId=text)
            for text in EDGE_CASE_INTEGERS + INVALID_INTEGERS
        ],
        *[make_video_line(sourceType=value) for value in ("", "pc", None, 3)],
        *[
            make_video_line(ps=ps, pe=pe)
            for ps, pe in ((-1, 5), (6, 5), (8, 12), (20, 2**31 - 1))
        ],
        *[
            make_video_line(ts=ts, te=te)
            for ts, te in ((-1, 5), (6, 5), (9000, 4102444799999))
        ],
        *[
            make_video_line(te=4102444800000),
            make_video_line(cwareId=9, ps=5, pe=5, ts=7, te=7),
        ],
    ] * 2
    for _ in range(300):
        user = HOT_LEARNER if rng.random() < 0.4 else rng.randint(1, 12)
        ps, ts = (
            rng.randrange(0, 2000, 50),
            1709251200000 + rng.randrange(-40, 40) * 300_000,
        )
        end_fields = {
            "pe": ps + rng.randrange(0, 200, 50),
            "te": ts + rng.randrange(8) * 300_000,
        }
        lines.append(
            make_video_line(
                userId=user, videoId=rng.randint(3, 4), ps=ps, ts=ts, **end_fields
            )
        )
    return lines


def _generate_offsets() -> list[tuple]:
    """Return offsets within, after and before the log's range, and for a deleted partition and topic."""
    first_partition, second_partition, _ = PARTITIONS
    consumers = [
        ("qz_point_group", "qz_log"),
        ("page_groupid", "page_topic"),
        ("raw_groupid", "page_topic"),
    ]
    return [
        *[(*consumer, first_partition, FIRST_OFFSET + 50) for consumer in consumers],
        ("raw_groupid", "qz_log", second_partition, FIRST_OFFSET * 2),
        ("raw_groupid", "qz_log", first_partition, 5),
        ("onlooker", "qz_log", 99, 5),
        ("onlooker", "retired_topic", 0, 5),
    ]


def _generate_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid around midnight, so ties and date rollovers are common."""
    days = rng.choice([0, 1, 2, 6, 13, 19, 20, 27, 30, 35, 36])
    minutes = rng.randrange(0, 240, 10)
    micros = rng.choice([0, 0, 999_999])
    return _FIRST_DAY + timedelta(days=days, minutes=minutes, microseconds=micros)


def _assign_partitions_and_offsets(
    events: list[tuple], rng: random.Random
) -> list[tuple]:
    """Assign events to random partitions, with offset gaps and out-of-order timestamps."""
    offsets = dict.fromkeys(PARTITIONS, FIRST_OFFSET)
    rows = []
    for arrived_at, line in rng.sample(events, len(events)):
        partition = rng.choice(PARTITIONS)
        offsets[partition] += rng.choices([1, 2, 70, 2**21], [200, 4, 1, 1])[0]
        rows.append((partition, offsets[partition], arrived_at, None, line))
    return rows
