"""Generate random tables with frequent edge cases. All trips and malformed lines are synthetic test data."""

import json
from datetime import date, datetime, timedelta
from random import Random

_DRIVERS = ["pool"] * 6 + [
    "",
    "ana",
    "Ana",
    "ana ",
    "é",
    "￮",
    "🚚",
    "🚚" * 255,
    *map(str, range(8)),
]

# The first day has a DST gap in the test session's time zone; the others straddle report window boundaries.
_DAYS = [
    datetime(2024, 3, 10),
    *(
        datetime(2024, 3, 31) + timedelta(days)
        for days in (0, 1, 16, 17, 23, 24, 30, 70)
    ),
]

_DEPOT = (41.80417, 62.35283)
_EDGE_CASE_POSITIONS = [(0.0, 0.0), (0.0, 62.3), (62.35, 41.8), (-0.004, -0.004)]

_EDGE_CASE_VALUES = [
    *(
        None,
        True,
        7,
        1.5,
        "",
        "LOAD",
        "UNLOAD",
        "LOADED",
        "UNLOADED",
        "loaded",
        "LOAD ",
        {},
        {"type": "LOAD"},
    ),
    *(
        [],
        [1],
        [1, 2],
        [1, 2, 3],
        [None, 2.5],
        ["41.5", "62.5"],
        [True, 1],
        [[1], {"y": 2}],
        "[1,2]",
        ["LOAD"],
    ),
    *(
        "2024-04-30",
        "2024-02-30",
        "2024-04-30Z",
        "2024-4-30T10:00:00",
        "2024-04-30 10:00:00",
        "2024-04-30T10:00",
    ),
    *(
        "2024-04-30T24:00:00",
        "2024-04-30T10:00:60",
        "2023-02-29T10:00:00",
        "2024-04-30T10:00:00\n",
        "0000-01-01",
    ),
    *(
        "2024-04-30T10:00:00.",
        "2024-04-30T10:00:00.1234567",
        "2024-04-30T10:00:00z",
        "2024-04-30T10:00:00+0200",
    ),
    *(
        "2024-02-29T10:00:00.5Z",
        "2024-04-30T10:00:00.123456-23:59",
        "2024-04-30T10:00:00+24:00",
        "x" * 256,
    ),
]
_EDGE_CASE_FIELD_NAMES = [
    "",
    "note",
    "Job_id",
    "leg_0",
    "leg_01",
    "leg_",
    "leg_1leg_2",
    "leg_1\n",
    "leg_9",
    "leg_" + "9" * 30,
]


class _JsonMembers(list):
    """The (name, value) pairs of a JSON object, allowing duplicate keys."""


def generate_edge_case_tables(
    seed: int, num_jobs: int = 300, num_lines: int = 1200
) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = Random(seed)
    trips = [
        _generate_trip(rng, job_id)
        for job_id in ["j", "j ", "J", "j_1", "", *map(str, range(num_jobs))]
    ]
    new_trips = [
        _generate_trip(rng, job_id)
        for job_id in ["n ", "n", "x" * 253, "x" * 254, *(f"n{k}" for k in range(300))]
    ]

    def generate_random_line(corruption_rate: float) -> str | None:
        job, legs = (
            new_trips[0] if rng.random() < 0.1 else rng.choice(trips + new_trips)
        )
        if rng.random() < 0.3:
            job, legs = (
                (job, legs[:-1] or legs)
                if rng.random() < 0.5
                else _generate_trip(rng, job["job_id"])
            )
        return _generate_line(rng, job, legs, corruption_rate)

    def generate_landing_metadata(line_id: int) -> dict:
        landed_at = datetime(2024, 5, 1) + timedelta(hours=36 * rng.randrange(8))
        suffix = rng.choice([".txt"] * 12 + [" b+%.txt", ".TXT", ".txt.tmp"])
        return {
            "line_id": line_id,
            "file_name": f"{landed_at:%Y%m%d_%H}{suffix}",
            "landed_at": landed_at,
        }

    def generate_archive_rows(corruption_rate: float) -> list[dict]:
        rows = [
            {
                "run_date": date(2024, 4, rng.randint(28, 30)),
                "line": generate_random_line(corruption_rate),
            }
            for _ in range(300)
        ]
        return rows + rows[:30]

    return {
        "jobs": [job for job, _ in trips if rng.random() < 0.9],
        "legs": [
            leg
            for _, legs in trips
            if rng.random() < 0.9
            for leg in legs
            if rng.random() < 0.93
        ],
        "incoming_lines": [
            {**generate_landing_metadata(line_id), "line": generate_random_line(0.5)}
            for line_id in range(num_lines)
        ],
        "good_archive": [
            row for row in generate_archive_rows(0.2) if row["line"] is not None
        ],
        "bad_archive": generate_archive_rows(0.8),
    }


def _generate_trip(rng: Random, job_id: str) -> tuple[dict, list[dict]]:
    current_time = rng.choice(_DAYS) + timedelta(minutes=30 * rng.randrange(48))

    def advance_time() -> datetime:
        nonlocal current_time
        step_seconds = (
            [0, 600, 600, 1200, 1800]
            if rng.random() < 0.9
            else [-90, -0.5, 59, 60.25, 90_000]
        )
        current_time += timedelta(seconds=rng.choice(step_seconds))
        return current_time

    def generate_position(prefix: str) -> dict:
        nearby_position = (
            round(41.8 + rng.random() / 50, 5),
            round(62.35 + rng.random() / 50, 5),
        )
        x, y = rng.choices(
            [_DEPOT, nearby_position, rng.choice(_EDGE_CASE_POSITIONS)], [6, 12, 1]
        )[0]
        return {f"{prefix}xcoord": x, f"{prefix}ycoord": y}

    def generate_endpoint(prefix: str, timestamp: datetime) -> dict:
        return {
            f"{prefix}_time": timestamp,
            f"{prefix}_state": rng.choice(["LOADED", "UNLOADED"]),
            **generate_position(f"{prefix}_"),
        }

    start_fields = generate_endpoint("start", current_time)
    legs = [
        {
            "leg_id": f"{job_id}_{leg_number}",
            "job_id": job_id,
            "leg": leg_number,
            "arrive_time": advance_time(),
            "leave_time": advance_time(),
        }
        | {"type": rng.choice(["LOAD", "LOAD", "UNLOAD"]), **generate_position("")}
        for leg_number in range(1, rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 10, 20]) + 1)
    ]
    return {
        "job_id": job_id,
        "driver_id": rng.choice(_DRIVERS),
        **start_fields,
        **generate_endpoint("end", advance_time()),
    }, legs


def _generate_line(
    rng: Random, job: dict, legs: list[dict], corruption_rate: float
) -> str | None:
    tz_suffixes = rng.choice(
        [[""]] * 6 + [["Z"], ["+05:30"], ["", "Z", "+00:20", "-00:20"]]
    )

    def format_timestamp(value: datetime) -> str:
        return value.isoformat() + rng.choice(tz_suffixes)

    def build_endpoint_members(prefix: str) -> list[tuple]:
        return [
            (f"{prefix}_time", format_timestamp(job[f"{prefix}_time"])),
            (f"{prefix}_state", job[f"{prefix}_state"]),
            (
                f"{prefix}_coordinate",
                [job[f"{prefix}_xcoord"], job[f"{prefix}_ycoord"]],
            ),
        ]

    def build_leg_object(leg: dict) -> _JsonMembers:
        values = [
            format_timestamp(leg["arrive_time"]),
            leg["type"],
            format_timestamp(leg["leave_time"]),
            [leg["xcoord"], leg["ycoord"]],
        ]
        return _JsonMembers(
            zip(
                ["arrive_time", "type", "leave_time", "coordinate"], values, strict=True
            )
        )

    id_members = [("job_id", job["job_id"]), ("driver_id", job["driver_id"])]
    leg_members = [(f"leg_{leg['leg']}", build_leg_object(leg)) for leg in legs]
    members = _JsonMembers(
        [
            *id_members,
            *build_endpoint_members("start"),
            *leg_members,
            *build_endpoint_members("end"),
        ]
    )
    while rng.random() < corruption_rate * 0.8:
        _corrupt_members(
            rng,
            rng.choice([members, members, rng.choice(leg_members)[1]]),
            build_leg_object(legs[-1]),
        )
    text = _serialize_json(
        members, space=rng.choice(["", "", " ", " \t"]), escape=rng.random() < 0.3
    )
    return _corrupt_text(rng, text) if rng.random() < corruption_rate * 0.3 else text


def _corrupt_members(
    rng: Random, members: _JsonMembers, extra_leg: _JsonMembers
) -> None:
    if not members:
        return
    index = rng.randrange(len(members))
    name, value = members[index]
    match rng.randrange(8):
        case 0:
            del members[index]
        case 1 | 2:
            members[index] = (name, rng.choice(_EDGE_CASE_VALUES))
        case 3:
            members.insert(
                rng.choice([0, index, len(members)]),
                (name, rng.choice([value, *_EDGE_CASE_VALUES[:4]])),
            )
        case 4:
            members[index] = (rng.choice(_EDGE_CASE_FIELD_NAMES), value)
        case 5:
            members.insert(
                max(len(members) - 3, 0),
                (f"leg_{rng.choice([1, 2, 3, 4, 21])}", extra_leg),
            )
        case 6 if isinstance(value, str):
            members[index] = (name, value[:10])
        case _:
            rng.shuffle(members)


def _corrupt_text(rng: Random, text: str) -> str | None:
    invalid_lines = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        "{}",
        f"[{text}]",
        text[: rng.randrange(len(text))],
    ]
    suffixed_lines = [
        text + suffix for suffix in (text, " x", ",", "}", "]", ",0]", " \t")
    ]
    edits = [
        ("job_id", r"job\u005fid"),
        ("LOAD", r"\u004cOAD"),
        ('"', "'"),
        ("41.80417", "NaN"),
        ("]}", "],}"),
    ]
    edits += [
        ("41.80417", "4180.417e-2"),
        ("41.80417", "041.8"),
        ("62.35283", "62."),
        ("pool", "po\tol"),
    ]
    edits += [
        ("62.35283", "62"),
        ("62.35283", "null"),
        ("62.35283", '"62"'),
        ("pool", r"po\"o\\l"),
        ("pool", r"\x"),
    ]
    return rng.choice(
        [
            *invalid_lines,
            *suffixed_lines,
            "  " + text,
            *(text.replace(*edit) for edit in edits),
        ]
    )


def _serialize_json(value: object, space: str, escape: bool) -> str:
    if not isinstance(value, _JsonMembers):
        return json.dumps(
            value, ensure_ascii=escape, separators=(f",{space}", f":{space}")
        )
    pairs = (
        f"{json.dumps(name)}:{space}{_serialize_json(member, space, escape)}"
        for name, member in value
    )
    return "{" + f",{space}".join(pairs) + "}"
