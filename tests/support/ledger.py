"""Factories for small ledger test rows. All parties, IDs and amounts are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

START = datetime(2025, 10, 1)


def ledger_time(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from the start of the test ledger."""
    return START + timedelta(days=days, **timedelta_kwargs)


def to_iso(timestamp: datetime) -> str:
    return timestamp.isoformat() + "Z"


def event(event_id: str, payload: dict | str, **columns: object) -> dict:
    """Build a `ledger_events` row. The ID format is `<update>:<index>`; index 0 is the root."""
    update_id, index = event_id.split(":")
    payload_fields = payload if isinstance(payload, dict) else {}
    return {
        "event_id": event_id,
        "update_id": update_id,
        "migration_id": 1,
        "record_time": START,
        "effective_at": START,
        "event_index": int(index),
        "is_root_event": index == "0",
        "choice": payload_fields.get("choice"),
        "contract_id": payload_fields.get("contract_id", "contract"),
        "event_json": payload if isinstance(payload, str) else json.dumps(payload),
        "modified_timestamp": START,
    } | columns


def make_exercised_event(
    choice: str, argument: object = None, result: object = None, **extra_fields: object
) -> dict:
    return {
        "event_type": "exercised_event",
        "choice": choice,
        "choice_argument": argument,
        "exercise_result": result,
    } | extra_fields


def make_created_event(
    entity: str, arguments: dict, contract_id: str = "contract"
) -> dict:
    return {
        "event_type": "created_event",
        "template_id": f"package:Module:{entity}",
        "contract_id": contract_id,
        "create_arguments": arguments,
    }


def make_transfer(
    sender: str, *outputs: tuple[str | None, object], **summary: object
) -> dict:
    """Build a transfer payload. Each output is a (receiver, amount) pair."""
    output_records = [
        {"receiver": receiver, "amount": amount} for receiver, amount in outputs
    ]
    argument = {
        "transfer": {
            "sender": sender,
            "provider": "provider",
            "outputs": output_records,
        }
    }
    return make_exercised_event("AmuletRules_Transfer", argument, {"summary": summary})


def update(
    update_id: str, *payloads: dict, migration_id: int = 1, time: datetime = START
) -> dict:
    """Build an update in the source feed's format."""
    return {
        "update_id": update_id,
        "migration_id": migration_id,
        "record_time": to_iso(time),
        "effective_at": to_iso(time),
        "root_event_ids": [f"{update_id}:0"],
        "events_by_id": {
            f"{update_id}:{index}": payload for index, payload in enumerate(payloads)
        },
    }


def delivery(delivered: dict, loaded_at: datetime = START) -> dict:
    """Build a `raw_updates` row."""
    return {
        "update_id": delivered["update_id"],
        "migration_id": delivered["migration_id"],
        "record_time": datetime.fromisoformat(
            delivered["record_time"].removesuffix("Z")
        ),
        "update_json": json.dumps(delivered),
        "inserted_timestamp": loaded_at,
        "invocation_id": "run",
    }


def make_page(file_name: str, response: list | str | None, **columns: object) -> dict:
    """Build an `update_pages` row from a list of updates or a raw response body."""
    response_body = (
        json.dumps({"transactions": response})
        if isinstance(response, list)
        else response
    )
    return {
        "file_name": file_name,
        "partition_key": 20251001,
        "invocation_id": "run",
        "page_no": 1,
        "landed_at": START,
        "response": response_body,
    } | columns


def make_label(label_id: str, address: str, **columns: object) -> dict:
    """Build an `address_labels` row, labelled as an exchange by default."""
    return {
        "labels_combined_id": label_id,
        "blockchain": "quorvane",
        "address": address,
        "label_type": "cex",
        "project_name": "exchange",
        "is_deleted": False,
        "inserted_timestamp": START,
        "modified_timestamp": START,
    } | columns


def make_price(
    price_id: int, hour: datetime, price: str | None, known_at: datetime = START
) -> dict:
    """Build a `native_prices` row."""
    return {
        "price_id": price_id,
        "price_hour": hour,
        "blockchain": "quorvane",
        "symbol": "QRVN",
        "price": None if price is None else Decimal(price),
        "modified_timestamp": known_at,
    }
