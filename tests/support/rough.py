"""Generate a copy of the input tables with synthetic corruption for fuzz testing."""

import json
import random
from collections.abc import Iterator
from copy import deepcopy
from datetime import timedelta
from pathlib import Path

from ledgerloom.sources.tables import SCHEMAS
from tests.support.sources import SourceTables, read_table_rows

_FUZZ_SCALARS = [None, None, "", "n/a", "yes", " é😀", "-2.5", 7, 0.25, True]
_FUZZ_VALUES = [*_FUZZ_SCALARS, [], {}, [None], {"a": 1}]


def _walk_json(value: object) -> Iterator[tuple[dict | list, str | int]]:
    if isinstance(value, dict | list):
        for key in list(value) if isinstance(value, dict) else range(len(value)):
            yield value, key
            yield from _walk_json(value[key])


def _corrupt_json(text: str, rng: random.Random) -> str:
    """Corrupt JSON by truncating it, appending garbage, or dropping or replacing a few values."""
    if rng.random() < 0.06:
        return rng.choice([text[: len(text) // 2], text + "}", text + " {}", "[]"])
    document = json.loads(text)
    for _ in range(rng.randint(1, 3)):
        container, key = rng.choice(list(_walk_json(document)))
        if rng.random() < 0.3:
            del container[key]
        else:
            container[key] = deepcopy(rng.choice(_FUZZ_VALUES))
    return json.dumps(document)


def _corrupt_events(events: list[dict], rng: random.Random) -> Iterator[dict]:
    """Randomly corrupt, duplicate and replay events. Replays vary in payload, date and load time."""
    events_by_key = {
        (event["event_id"], event["migration_id"]): event for event in events
    }
    for event in events_by_key.values():
        versions = [event]
        if rng.random() < 0.25:
            versions = [event | {"event_json": _corrupt_json(event["event_json"], rng)}]
        if rng.random() < 0.1:
            payload = _corrupt_json(event["event_json"], rng)
            time_offset = timedelta(hours=rng.choice([0, 0, -30, 50]))
            replay_overrides = {
                "migration_id": event["migration_id"] + 2,
                "event_json": payload,
                "effective_at": event["effective_at"] + time_offset,
                "modified_timestamp": rng.choice(events)["modified_timestamp"],
            }
            versions.append(event | replay_overrides)
        for version in versions:
            yield from [version] * rng.choice([1] * 20 + [2, 3])


def _corrupt_deliveries(deliveries: list[dict], rng: random.Random) -> Iterator[dict]:
    """Redeliver some updates with corrupted payloads, at the same or a different load time."""
    for delivery in deliveries:
        yield delivery
        if rng.random() < 0.3:
            payload = _corrupt_json(delivery["update_json"], rng)
            loaded_at = rng.choice([delivery, *rng.sample(deliveries, 2)])[
                "inserted_timestamp"
            ]
            yield delivery | {"update_json": payload, "inserted_timestamp": loaded_at}
        if rng.random() < 0.03:
            yield delivery | {
                "update_id": delivery["update_id"] + "-twin",
                "update_json": _corrupt_json(delivery["update_json"], rng),
            }


def write_corrupted_copy(source_dir: str, output_dir: Path) -> str:
    """Write a deterministically corrupted copy of the input tables to `output_dir`."""
    rng = random.Random(7)
    corruptors = {"ledger_events": _corrupt_events, "raw_updates": _corrupt_deliveries}
    output_tables = SourceTables(output_dir)
    for table in SCHEMAS:
        rows = read_table_rows(source_dir, table)
        output_tables.add(
            table, corruptors[table](rows, rng) if table in corruptors else rows
        )
    return output_tables.dir
