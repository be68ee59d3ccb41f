"""Declared schemas for the feeds loaded by the built-in jobs."""

from quayside.functions import local_formats
from quayside.operators.declared import CsvFormat

CALLS_FOLDER = "Transport/inbox"
CALLS = {
    "call_id": "bigint",
    "called_at": "timestamp_ntz",
    "zone_code": "string",
    "priority": "bigint",
    "miles": "double",
    "conveyed": "boolean",
    "remark": "string",
}

READINGS_FEED = "sensors.readings"
READINGS = {
    "sensor_id": "bigint",
    "measured_at": "timestamp_ntz",
    "metric": "string",
    "reading": "double",
    "is_valid": "boolean",
}

EPISODES_FEED = "wards.episodes"
EPISODES = {
    "episode_id": "bigint",
    "person_ref": "string",
    "site_code": "string",
    "admitted_at": "timestamp_ntz",
    "discharged_on": "date",
    "emergency": "boolean",
    "cost": "double",
    "specialty": "string",
    "ward_type": "string",
}

DISPENSED_FEED = "pharmacy.dispensed"
DISPENSED = CsvFormat(
    schema={
        "script_id": "bigint",
        "quantity": "bigint",
        "price": local_formats.decimal_comma,
        "dispensed_on": local_formats.day_first_date,
        "is_repeat": local_formats.yes_no,
        "product": "string",
    },
    delimiter=";",
    null_marker="NULL",
)

NOTE_COLUMNS = ["note_id", "written_at", "author_role", "note"]
