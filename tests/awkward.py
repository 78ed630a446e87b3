"""Generate small edge-case tables with ties, nulls, boundary values and malformed text.

All data, including the corrupted JSON, is synthetic. Values are drawn from short lists so that
keys collide often.
"""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from slotlake.queries.sql import statement
from slotlake.tables import (
    BRONZE,
    CAPTURE_FILES,
    POLLS,
    RAW_ITEMS,
    REFRESH_LOG,
    RUNS,
    SILVER,
    Table,
)
from tests.support import utc_time, run, run_sql, write_tables

NBSP = "\N{NO-BREAK SPACE}"

SOURCES = "list-a list-TEST card-a card-b modal-a grid-a feed-a club-a LIST-b".split()
CLASS_NAMES = [
    "Sunrise Flow",
    " sunrise flow\t",
    "Éveil 呼吸 🔥",
    "[Intro] 50%",
    "",
    " ",
    None,
]
INSTRUCTORS = ["Kim", f"kim{NBSP}", 'O\'Neil "Jo"', "", None]
LOCATIONS = [
    "Hall",
    "hall",
    "Annex\\2",
    "🔥 Loft",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "",
    None,
]
DATES = [
    *[
        "03/07/2025",
        "THURSDAY 3 JULY",
        "donderdag 03 juli",
        "28/6/2025",
        "zaterdag 28 juni",
    ]
    * 4,
    "2025-7-3",
    "2025-07-03",
    "2025-03-07 09:00:00",
    "2025-07-03 24:00:00",
    "2025-05-17",
    "2025-07-07",
    "TODAY",
    " today ",
    "31/06/2025",
    "06/00/2025",
    "FRIDAY 6 JUN",
    "31 juni",
    " 03/07/2025",
    "03/07/2025\n",
    f"3{NBSP}July",
    "week 2 of 3 July",
    "",
    None,
    20250703,
]
SLOTS = [
    *["09:00 - 09:50", "18:30 - 19:20"] * 6,
    "9:5",
    "09:00-09:50",
    "09u00",
    "23:30 - 00:20",
    "24:00 - 9:00",
    "9:00 AM",
    "12:15 am",
    "13:00 PM",
    f"{NBSP}9:00  - 9:50\t",
    "9:00 - 9:30 - 10:00",
    "9:00 - ",
    "late",
    "",
    None,
]
OCCUPANCIES = [
    *["3 / 8", "0 / 8", "8 / 8", "1 / 1", "1/4", "3/4"] * 2,
    "1/20",
    "23/40",
    "3 of 8",
    "? / 8",
    "3 / ?",
    "0 / 0",
    "-1 / +8",
    "120 / 150",
    "0 / 2 / 3",
    f"{NBSP}0 / 5\t",
    "2147483648 / 5",
    "2147483647 / 2147483647",
    "3.0 / 8",
    "٣ / ٨",
    "Not specified",
    "",
    None,
    0,
    7,
]
NON_OBJECT_JSON = [
    '{"date": "TODAY", "ti',
    '{"date": "TODAY"} x',
    "{'name': 'x'}",
    "null",
    "",
    "[]",
]
START_TIMES = [
    *[utc_time("07-03 09:00"), utc_time("06-28 18:30"), utc_time("07-01 09:00")] * 3,
    utc_time("07-02 12:00"),
    utc_time("07-03 12:00"),
    utc_time("07-02 00:00"),
    utc_time("06-25 12:00"),
    utc_time("06-02 12:00"),
    utc_time("04-03 00:00"),
    utc_time("08-01 00:00"),
    utc_time("08-01 00:01"),
    None,
    None,
    None,
    None,
    None,
]
CAPTURE_TIMES = [
    utc_time("06-02 23:59:59.999999"),
    utc_time("06-09 23:59:59.999999"),
    utc_time("06-20 08:00"),
    utc_time("06-29 08:00"),
    utc_time("06-30 20:00"),
    utc_time("07-01 00:00"),
    utc_time("07-01 12:00"),
    utc_time("07-02 06:00:00.000001"),
    utc_time("07-02 13:00"),
]
COUNTS = [0, 0, 3, 4, 5, 8, 8, -1, None, 2**31 - 1]
CAPACITIES = [5, 8, 8, 8, 0, -2, None, None]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    random = Random(seed)
    snapshots = [
        _random_snapshot(random, id) for id in random.sample(range(-50, 5000), 900)
    ]
    snapshots += [
        _random_repeat_snapshot(random, row, 5000 + index)
        for index, row in enumerate(random.choices(snapshots[:200], k=500))
    ]
    items = [{**_random_snapshot(random, id), "pos": id % 9} for id in range(500)]
    for item in items[20:]:
        item["run_id"] = f"new {item['source']} {item['scraped_at']}"
    return {
        BRONZE: snapshots,
        RUNS: [
            run(
                f"{source}/{index}",
                source=source,
                started_at=random.choice(CAPTURE_TIMES),
            )
            for source in [*SOURCES, "idle"]
            for index in range(1, 20)
        ],
        SILVER: [_random_silver_row(random, index) for index in range(300)],
        REFRESH_LOG: [_random_log_row(random, id) for id in range(24)],
        RAW_ITEMS: items + items[::7],
        CAPTURE_FILES: [_file(random, index) for index in range(150)],
        POLLS: [_random_poll(random, id) for id in random.sample(range(9000), 3000)],
    }


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write the tables, giving half of the silver rows class ids that also occur in bronze."""
    tables = generate_edge_case_tables(seed)
    observations = run_sql(statement("assign_class_ids"), write_tables(folder, tables))
    class_ids = Random(seed).sample(
        sorted(set(observations["class_id"].to_pylist())), 150
    )
    for row, class_id in zip(tables[SILVER], class_ids):
        row["class_id"] = class_id
    for row, source_run in zip(tables[SILVER][::2], tables[RUNS]):
        if row["source_run_id"] in ("run", None):
            row["source_run_id"] = source_run["run_id"]
    return write_tables(folder, tables)


def _random_item(random: Random) -> dict:
    choice = random.choice
    details = [
        choice(CLASS_NAMES),
        choice(SLOTS),
        "All",
        choice(INSTRUCTORS),
        choice(LOCATIONS),
        choice(OCCUPANCIES),
        "x",
    ]
    common_fields = {
        "date": DATES,
        "time hour": SLOTS,
        "class_name name description": CLASS_NAMES,
        "instructor": INSTRUCTORS,
        "location address": LOCATIONS,
        "availability capacity": OCCUPANCIES,
        "details": [details[:6], details[:6], details, details[:2], [], None, "text"],
        "week_day": ["Week 1 Maandag"],
    }
    rare_fields = {
        "start_date day": DATES,
        "start_time slot": SLOTS,
        "title type lesson": CLASS_NAMES,
        "teacher coach": INSTRUCTORS,
        "studio room": LOCATIONS,
        "available free_spots places": OCCUPANCIES,
        "id slug ref": [7, "a", "", None],
        "status state link scraped_at": ["open", "", None, True],
        "Date extra": [{"name": "nested", "date": "TODAY"}],
    }
    return {
        name: choice(choices)
        for fields, probability in ((common_fields, 0.9), (rare_fields, 0.3))
        for names, choices in fields.items()
        for name in names.split()
        if random.random() < probability
    }


def _random_payload(random: Random) -> dict:
    choice = random.choice
    start = choice(START_TIMES)
    return {
        "source": choice(SOURCES),
        "class_name": choice(CLASS_NAMES),
        "instructor": choice(INSTRUCTORS),
        "location": choice(LOCATIONS),
        "start_ts": start,
        "end_ts": (
            start + timedelta(minutes=50) if start and random.random() < 0.8 else None
        ),
        "capacity": choice(CAPACITIES),
        "spots_available": choice(COUNTS),
        "status": choice(["Book", None]),
    }


def _random_snapshot(random: Random, id: int) -> dict:
    payload = _random_payload(random)
    raw = json.dumps(_random_item(random), ensure_ascii=random.random() < 0.5)
    return {
        **payload,
        "id": id,
        "run_id": f"{payload['source']}/{int(random.triangular(0, 18, 3))}",
        "item_uid": random.choice(["a", "A", None, None]),
        "scraped_at": random.choice(CAPTURE_TIMES),
        "raw": random.choice(NON_OBJECT_JSON) if random.random() < 0.05 else raw,
    }


def _random_repeat_snapshot(random: Random, row: dict, id: int) -> dict:
    return {
        **row,
        "id": id,
        "scraped_at": random.choice(CAPTURE_TIMES),
        "spots_available": random.choice(COUNTS),
        "start_ts": (
            row["start_ts"] if random.random() < 0.8 else random.choice(START_TIMES)
        ),
    }


def _random_silver_row(random: Random, index: int) -> dict:
    return {
        **_random_payload(random),
        **dict.fromkeys(("first_seen_at", "last_updated_at"), utc_time("06-01 00:00")),
        "class_id": f"class {index}",
        "last_scraped_at": random.choice(CAPTURE_TIMES),
        "is_cancelled": random.choice([False, False, True, None]),
        "is_past": random.choice([False, False, True, None]),
        "source_run_id": random.choice(
            ["demo_run_1", "demoXrunX1", "DEMO_RUN_1", "run", None]
        ),
        "source_snapshot_id": random.choice([1, 2, 3, None]),
    }


def _random_poll(random: Random, id: int) -> dict:
    """Generate an occupancy poll for one of a few classes. Counts for ``live-a`` trend downward."""
    source = random.choice(["live-a", "live-b"])
    step = random.randrange(len(CAPTURE_TIMES))
    typical_spots = 8 - step if source == "live-a" else step
    return {
        **_random_payload(random),
        **{
            "id": id,
            "source": source,
            "class_name": "Flow",
            "scraped_at": CAPTURE_TIMES[step],
        },
        "location": random.choice(["", None]),
        "spots_available": random.choice([*COUNTS, *[typical_spots] * 15]),
    }


def _random_log_row(random: Random, id: int) -> dict:
    status = random.choice(
        ["completed", "failed", "failed", "running", "Completed", None]
    )
    return {
        "id": id,
        "run_id": "refresh",
        "source": "all",
        "started_at": random.choice(CAPTURE_TIMES),
        "completed_at": (
            utc_time("06-30 20:00")
            if status == "completed"
            else random.choice(CAPTURE_TIMES)
        ),
        "status": status,
    }


def _file(random: Random, index: int) -> dict:
    items = [_random_item(random) for _ in range(random.randrange(4))]
    day = {"date": random.choice(DATES), "classes": [*items, None, {}, "{}"]}
    documents = [
        items,
        [None, *items, 7, '{"name": "only text"}', [{}]],
        {"count": 1, "results": items},
        {
            "classes": [_random_item(random)],
            "data": {"a": 1},
            "items": "[{}]",
            "results": items,
        },
        _random_item(random),
        {
            "Week 2 Zondag": day,
            "note": '{"classes": [{}]}',
            "Week 1 Maandag": {"classes": items},
        },
        [{"Week 1 Dinsdag": day, "Week 1 Woensdag": {"date": "x", "classes": "[{}]"}}],
        random.choice(["[]", 3, None, {}]),
    ]
    content = json.dumps(random.choice(documents), indent=random.choice([None, 2]))
    malformed = [content[:-1], content + "]", content + " {}", ""]
    prefix = random.choice([*SOURCES, "gr-a", "GR-b", "gr-a"])
    suffix = random.choice(
        ["_20250701_080000.json"] * 3
        + [
            "_schedule_20250620_235959.json",
            "_20251340_080000.json",
            "_20250701_240000.json",
        ]
        + [".json", "_20250701_080000.JSON"]
    )
    return {
        "file_path": f"folder {index}/{prefix}{suffix}",
        "modified_at": random.choice(CAPTURE_TIMES).replace(microsecond=0),
        "content": (
            random.choice(malformed) if random.random() < 0.1 else f" {content}\n"
        ),
    }
