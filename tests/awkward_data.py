"""Small edge-case tables that stress every job. All data is synthetic, including the corrupted payloads.

The data is skewed: a third of the rows share one user and session. Timestamps cluster on window boundaries,
around midnight and one microsecond to either side. Any optional column may be null, and some IDs differ only
in case or whitespace.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from viewlake.events import FLAG, KINDS, NUMBER, TILE, TIME, EventKind
from viewlake.sources.dataset import SCHEMAS

_DAYS = [
    "2024-06-20",
    "2024-12-31",
    "2025-03-22",
    "2025-04-19",
    "2025-05-20",
    "2025-06-12",
    "2025-06-19",
    "2025-06-20",
]
_SECONDS = [
    0,
    0,
    0,
    1,
    30,
    59,
    60,
    61,
    120,
    180,
    240,
    300,
    420,
    1860,
    3600,
    21_600,
    86_400,
]
_DELAYS = [
    0,
    0,
    0,
    5,
    299,
    300,
    1860,
    21_600,
    21_600.000001,
    200_000,
    -600,
    -40 * 86_400,
]

_VALUES = {
    "user_id": ["u1", "U1", "u1 ", "", "ü2", "u3", "u4", "😀", "￮"],
    "session_id": ["s1", "s2", "S1", ""],
    "content_id": [f"c{number}" for number in range(14)] + ["C1", ""],
    "clicked_content_id": ["c1", "c2", "c3", "c99", None],
    "content_targeted_id": ["c1", "c2", None],
    "country": ["AU", "au", "NZ", "unknown", "", " IE "],
    "device_model": ["TV", "tv", "unknown", ""],
    "surface": ["home", "Home", "unknown", "category", ""],
    "action": ["play", "play", "Play", "pause"],
    "funnel_stage": ["conversion", "engagement", "engagement"],
    "flow_step": "view_pricing start_checkout payment_attempt success subscribe purchase trial_start refund".split(),
    "query": ["space", " Space ", "SPACE\t", "", "ЛОМИР", "ломир", "x" * 3000],
    "position": [1, 2],
    "extra": [
        '{"source":"tile_click"}',
        '{"source":"TILE_CLICK"}',
        '{"origin":{"source":"tile_click"}}',
        '[{"source":"tile_click"}]',
        json.dumps('{"source":"tile_click"}'),
        '{"source":null}',
        "{}",
    ],
}
_UNPARSEABLE_VALUES = {
    TIME: [
        "n/a",
        "",
        "2025-02-30T00:00:00Z",
        1_750_291_200,
        "1750291200",
        17_502_912_000,
        "2025-06-19",
        [1],
    ],
    NUMBER: [2.5, "-2.5", "7", 1e30, "12ms", "", [3], True, 2**63],
    FLAG: ["YES", "off", 1, "0", "maybe", 2, ""],
}
_NON_EVENT_JSON = ["5", "null", "[]", '"text"', '[{"event_id":"e1"}]', "{}"]
_MALFORMED_JSON = [
    "",
    " \t",
    "plain text",
    '{"a":1,}',
    "{'a':1}",
    '{"a":1}{"a":2}',
    '{"a":',
    '{"a":NaN}',
    "1,2",
    '{"a":1}]',
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        kind.table: [
            _event(rng, kind, f"e{number}")
            for number in range(900 if kind is TILE else 300)
        ]
        for kind in KINDS
    }
    policies = [
        (90, True),
        (0, True),
        (90, False),
        (None, True),
        (60, True),
        (365, True),
        (90, None),
    ]
    tables["retention_config"] = [
        {
            "table_name": name,
            "retention_days": days,
            "enabled": enabled,
            "last_cleanup_ts": _value(rng, "", TIME),
        }
        for name, (days, enabled) in zip(
            ["search_event", *(kind.label for kind in KINDS[1:])], policies
        )
    ]
    raw_tables = {
        "bronze_events": _bronze(rng),
        "topic_messages": _random_messages(rng),
        "event_file_lines": _random_file_lines(rng),
    }
    return tables | raw_tables


def _time(rng: random.Random) -> datetime:
    midnight = datetime.fromisoformat(rng.choice(_DAYS)).replace(tzinfo=timezone.utc)
    seconds = rng.choice(_SECONDS) * rng.choice([-1, 1])
    return midnight + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _value(rng: random.Random, name: str, type_: str):
    if rng.random() < 0.08:
        return None
    if name in _VALUES:
        return rng.choice(_VALUES[name])
    if name in ("device_id", "household_id"):
        return rng.choice(["", f"link{rng.randrange(4000)}"])
    if type_ == TIME:
        return _time(rng)
    return rng.choice(
        {NUMBER: [0, 0, 1, 2, 3, 8, 40, -3, 5000], FLAG: [True, False, False]}.get(
            type_, ["a", "b"]
        )
    )


def _event(rng: random.Random, kind: EventKind, event_id: str | None) -> dict:
    event = {name: _value(rng, name, type_) for name, type_ in kind.fields.items()}
    if rng.random() < 1 / 3:
        event |= {"user_id": "shared", "session_id": "endless"}
    received_at = (event["occurred_at"] or _time(rng)) + timedelta(
        seconds=rng.choice(_DELAYS)
    )
    return event | {"event_id": event_id, "received_at": received_at}


def _random_payload(rng: random.Random, kind: EventKind) -> tuple[str, datetime]:
    """Return a JSON payload and its ingestion time. It often updates a stored or previously sent event."""
    number = rng.randrange(270, 330)
    event = _event(
        rng, kind, rng.choice([f"e{number}"] * 6 + [f" e{number} ", "e299", " ", None])
    )
    ingested_at = event.pop("received_at")
    for name, type_ in kind.fields.items():
        if type_ in _UNPARSEABLE_VALUES and rng.random() < 0.15:
            event[name] = rng.choice(_UNPARSEABLE_VALUES[type_])
        elif type_ == TIME and event[name]:
            local_time = event[name].astimezone(
                timezone(timedelta(hours=-9, minutes=-30))
            )
            event[name] = rng.choice(
                [
                    local_time.isoformat(),
                    event[name].replace(tzinfo=None).isoformat(" "),
                ]
            )
        elif name == "extra" and event[name]:
            event[name] = json.loads(event[name])
    fields = [field for field in event.items() if rng.random() > 0.02] + [
        ("User_ID", "other")
    ]
    rng.shuffle(fields)
    return (
        rng.choice(_NON_EVENT_JSON) if rng.random() < 0.04 else json.dumps(dict(fields))
    ), ingested_at


def _random_raw_text(rng: random.Random, kind: EventKind) -> str:
    text = (
        rng.choice(_MALFORMED_JSON)
        if rng.random() < 0.15
        else _random_payload(rng, kind)[0]
    )
    return rng.choice(["", "", " \t"]) + text + rng.choice(["", "", " "])


def _random_source_position(rng: random.Random, kind: EventKind, offset: int) -> dict:
    topic = rng.choice([kind.topic] * 12 + [kind.topic.upper()])
    return {
        "src_topic": topic,
        "src_partition": rng.randrange(2),
        "src_offset": 2**32 + offset,
    }


def _bronze(rng: random.Random) -> list[dict]:
    rows = {}
    for kind in KINDS * 120:
        payload, ingested_at = _random_payload(rng, kind)
        position = _random_source_position(rng, kind, rng.randrange(300))
        rows[(*position.values(), ingested_at)] = {
            "data": payload,
            "ingested_at": ingested_at,
            **position,
        }
    return [*rows.values(), *rng.sample(list(rows.values()), 40)]


def _random_messages(rng: random.Random) -> list[dict]:
    rows = []
    for offset, kind in enumerate(KINDS * 60):
        value = _random_raw_text(rng, kind).encode()
        injected_bytes = rng.choice([b"", b"", b"\xff", b"\xe2\x82", "�".encode()])
        value = (
            None
            if rng.random() < 0.03
            else value.replace(b"other", b"ot" + injected_bytes + b"her")
        )
        rows.append(
            {
                **_random_source_position(rng, kind, offset),
                "msg_value": value,
                "published_at": _time(rng),
            }
        )
    return rows


def _random_file_lines(rng: random.Random) -> list[dict]:
    files = {
        f"{directory}/{kind.file_name}": kind
        for directory in ("a/01", "a/01/resent", "a b+c%20/02")
        for kind in KINDS
    }
    files |= {
        f"a/01/{TILE.file_name}.tmp": TILE,
        f"a/01/{TILE.file_name.title()}": TILE,
    }
    return [
        {
            "file_path": path,
            "line_no": line_index + 1,
            "line": _random_raw_text(rng, kind),
        }
        for path, kind in files.items()
        for line_index in reversed(range(40))
    ]
