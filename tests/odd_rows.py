"""A small dataset with nulls, duplicates, ties, malformed text and hot keys (a third of the rows).

All data, including the deliberately corrupted messages and pages, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from eventpulse.reports.categories import FORK, PULL_REQUEST, PUSH, STAR
from tests.rows import (
    at,
    entry,
    event,
    message,
    make_poll,
    make_raw_message,
    registered,
    make_stat_write,
    make_bot_label,
)

# The last two sort differently by code points than by UTF-16 units.
_EDGE_CASE_NAMES = [
    None,
    "unknown",
    "",
    "Unknown",
    "twin",
    "twin ",
    'say "hi"\\',
    "～",
    "\U0001f600",
]
ACTORS = [f"user{n}" for n in range(40)] + ["ci[bot]"] + _EDGE_CASE_NAMES
REPOS = (
    [f"org{n % 7}/repo{n}" for n in range(60)]
    + ["/rootless", "org1/", "a/b/c"]
    + _EDGE_CASE_NAMES
)
EVENT_TYPES = [STAR, FORK, PULL_REQUEST] * 3 + [
    "IssuesEvent",
    "ReleaseEvent",
    "pushevent",
    "",
    None,
]

_MALFORMED_MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b"\xff\xfe",
    b"{}",
    b'{"id": "1", "type": "Push',
    b'[{"id": "1", "type": "PushEvent", "created_at": "2025-03-20T10:00:00Z"}]',
    b'{"id": "1", "type": "PushEvent", "created_at": "2025-03-20T10:00:00Z"} and more',
    b'{"id": "1", "type": "Push\xff", "created_at": "2025-03-20T10:00:00Z"}',
    b"{'id': '1', 'type': 'PushEvent', 'created_at': '2025-03-20T10:00:00Z'}",
    b'{"ID": "1", "type": "PushEvent", "created_at": "2025-03-20T10:00:00Z"}',
]
_EDGE_CASE_FIELDS = [
    {"id": None},
    {"id": 77},
    {"type": None},
    {"created_at": None},
    {"created_at": ""},
    {"created_at": "2025"},
    {"created_at": "2025-02-30T10:00:00Z"},
    {"created_at": "2025-03-20T09:15:00"},
    {"created_at": "2025-03-20T14:44:59.999999+05:30"},
    {"payload": {"id": "0", "type": "Nested"}},
]
_EDGE_CASE_ENTRY_FIELDS = [
    *_EDGE_CASE_FIELDS,
    {"id": "tmp-1"},
    {"id": "9" * 20},
    {"actor": None},
    {"actor": {}},
    {"actor": "ann"},
    {"repo": []},
    {"repo": {"name": ""}},
]
_BAD_RESPONSE_BODIES = [
    None,
    "",
    "[]",
    "<html></html>",
    '{"message": "slow down"}',
    '[{"id": "5", "ty',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "events": _events(rng),
        "messages": _generate_messages(rng),
        "polls": _generate_polls(rng),
        "writes": _generate_writes(rng),
        "registry": [
            registered(repo, rng.choice([at("08:00", 1), "11:29:59", "11:30", "11:55"]))
            for repo in [None, "idle/repo", *REPOS[:60:3]]
        ],
        "labels": [
            make_bot_label(
                actor, rng.choice([True, False, None]), at("00:00", rng.randint(14, 17))
            )
            for actor in [*ACTORS[:30], "no-events"] * 2
        ],
    }


def _random_actor_and_repo(rng: Random) -> tuple:
    key_pools = ((PUSH, EVENT_TYPES), ("busy[bot]", ACTORS), ("hot/repo", REPOS))
    return tuple(
        hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)
        for hot_key, other_keys in key_pools
    )


def _random_timestamp(rng: Random, start: datetime, end: datetime) -> datetime:
    """Pick a timestamp on a 15-second grid, so that many tie or fall on window boundaries."""
    return start + timedelta(
        seconds=rng.randrange(0, int((end - start).total_seconds()), 15)
    )


def _random_delay(rng: Random) -> timedelta:
    return timedelta(
        seconds=rng.choice([-3, 0, 1.5, 10, 20, 40, 40, 200, 2_000, 5_000])
    )


def _events(rng: Random) -> list[dict]:
    rows = []
    for start, num_rows in (
        (at("00:00", 6), 500),
        (at("09:50"), 200),
        (at("11:25"), 200),
    ):
        for _ in range(num_rows):
            time = _random_timestamp(rng, start, at("12:02"))
            row = event(
                time,
                *_random_actor_and_repo(rng),
                received_at=time + _random_delay(rng),
            )
            overrides = [
                {},
                {"event_id": "77"},
                {"event_id": None},
                {"event_time": None},
            ]
            rows.append(row | rng.choices(overrides, [20, 10, 1, 1])[0])
    rows += rng.choices(rows, k=60)
    for day, repo in enumerate(REPOS[:4], start=10):
        # The last repo exceeds the per-minute stargazer limit for lockstep detection.
        stargazers = ACTORS[:3] + [
            f"fan{n}" for n in range(98 if repo == REPOS[3] else 2)
        ]
        rows += [event(at("08:00:30", day), STAR, actor, repo) for actor in stargazers]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        make_raw_message(value, enqueued=rng.choice(["09:10", "12:04"]))
        for value in _MALFORMED_MESSAGE_VALUES
    ]
    for fields in _EDGE_CASE_FIELDS * 2 + [{"id": "77"}] * 200 + [{}] * 400:
        time = _random_timestamp(rng, at("09:00"), at("12:00"))
        enqueued_at = min(time + abs(_random_delay(rng)), at("12:03"))
        rows.append(message(time, *_random_actor_and_repo(rng), enqueued_at, **fields))
    burst_sizes = {
        "10:10": 20,
        "10:11": 25,
        "10:12": 12,
        "10:13": 21,
        "10:59": 20,
        "11:00": 20,
    }
    for minute, size in burst_sizes.items():
        rows += [
            message(minute, actor=actor) for actor in ["flooder", "unknown"] * size
        ]
    for original, key in zip(rng.choices(rows, k=30), [None, b"wrong", b"\xff"] * 10):
        rows.append(
            make_raw_message(original["msg_value"], key, original["enqueued_at"])
        )
    return rows


def _generate_polls(rng: Random) -> list[dict]:
    rows = [make_poll(None, poller=9, status=None)]
    for minute in range(90):
        time = at("10:30") + timedelta(
            minutes=minute, milliseconds=rng.randrange(1_000)
        )
        end_id = 900 + 3 * minute
        ids = sorted(rng.choices(range(end_id - 12, end_id), k=6), reverse=True)
        page = [entry(event_id, time, rng.choice(REPOS[-16:])) for event_id in ids]
        rng.choice(page).update(rng.choice(_EDGE_CASE_ENTRY_FIELDS))
        if minute % 9 == 0:
            page.insert(rng.randrange(6), rng.choice([None, 5, "text", []]))
        body = (
            json.dumps(page)
            if minute % 7
            else _BAD_RESPONSE_BODIES[minute // 7 % len(_BAD_RESPONSE_BODIES)]
        )
        status = rng.choices([200, 304, 503, None], [12, 1, 1, 1])[0]
        quota = rng.choice([None, 0, 40, 59])
        rows.append(
            make_poll(
                body, rng.choice([1, 1, 2, 3]), status, time, rate_remaining=quota
            )
        )
    rows += [make_poll([entry(event_id)], poller=4) for event_id in (1_000, 999)]
    rng.shuffle(rows)
    return rows


def _generate_writes(rng: Random) -> list[dict]:
    rows = []
    for _ in range(600):
        keys = dict(zip(("event_type", "actor", "repo"), _random_actor_and_repo(rng)))
        kind = rng.choice(list(keys))
        window = rng.choice(
            ["08:59", "09:00", "09:59", "10:00", "11:29", "11:30", "11:45"]
        )
        if rng.random() < 1 / 3:
            kind = "repo"
            window = "11:44"
            keys = {"repo": "hot/repo"}
        columns = {
            "run_id": rng.randrange(2),
            "batch_id": rng.randrange(3),
            "distinct_repo_count": (
                rng.choice([None, 1]) if kind == "event_type" else None
            ),
        }
        write_time = rng.choice(["11:50", "11:51", "11:52"])
        rows.append(
            make_stat_write(
                kind, window, keys[kind], rng.randrange(4), write_time, **columns
            )
        )
    rows.append(make_stat_write("language", "11:50", "Python", 1))
    rng.shuffle(rows)
    return rows
