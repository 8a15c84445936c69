import json
import random
import re
from datetime import datetime

import pytest

from meterworks.domain import VALID_RANGES, DEFAULT_DEVICE, SENSOR_MEASURES, WIRE_NAMES
from meterworks.streaming.feed import MESSAGE_SCHEMA
from meterworks.streaming.messages import validate_messages
from tests.support import make_df, records

RECEIVED_AT = datetime(2025, 3, 9, 2, 30, 5, 999_999)
FIELDS = '"voltage": 200, "current": 2, "power_factor": 0.5, "frequency": 50'


def payload(extra: str = "") -> str:
    """Build a valid JSON payload. Keys in ``extra`` come last, so they override the base fields."""
    return f"{{{FIELDS}{', ' if extra else ''}{extra}}}"


# All payloads below are synthetic, and many are intentionally malformed.
REJECTED_CASES = {
    None: ("invalid_json", None),
    "": ("invalid_json", None),
    " ": ("invalid_json", None),
    payload()[:-1]: ("invalid_json", None),
    payload() * 2: ("invalid_json", None),
    payload() + " x": ("invalid_json", None),
    payload() + "]": ("invalid_json", None),
    payload() + ",": ("invalid_json", None),
    payload() + "," + payload(): ("invalid_json", None),
    payload() + ',{"_seal":"0"}]': ("invalid_json", None),
    "\N{BYTE ORDER MARK}" + payload(): ("invalid_json", None),
    payload().replace('"', "'"): ("invalid_json", None),
    payload('"x": NaN'): ("invalid_json", None),
    payload('"x": -Infinity'): ("invalid_json", None),
    payload('"x": 01'): ("invalid_json", None),
    payload('"x": [1,]'): ("invalid_json", None),
    payload('"x": "raw\ttab"'): ("invalid_json", None),
    payload('"x": {"y": "\\q"}'): ("invalid_json", None),
    payload('"x": 1 /* note */'): ("invalid_json", None),
    "1,2": ("invalid_json", None),
    "null": ("not_object", None),
    "12.5": ("not_object", None),
    '""': ("not_object", None),
    '"{}"': ("not_object", None),
    "[]": ("not_object", None),
    f"[{payload()}]": ("not_object", None),
    "{}": ("missing_field", "voltage"),
    f'{{"data": {payload()}}}': ("missing_field", "voltage"),
    payload('"voltage": null').replace("current", "Current"): (
        "missing_field",
        "current",
    ),
    payload('"voltage": 1, "frequency": null'): ("not_numeric", "frequency"),
    payload('"current": "true"'): ("not_numeric", "current"),
    payload('"current": true, "current": "true"'): ("not_numeric", "current"),
    payload('"current": "NaN"'): ("not_numeric", "current"),
    payload('"current": [2]'): ("not_numeric", "current"),
    payload('"current": {"a": 1, "a": 2}'): ("not_numeric", "current"),
    payload('"power_factor": false, "frequency": 9'): ("out_of_range", "power_factor"),
    payload('"voltage": 270.0000001, "energy": "x"'): ("out_of_range", "voltage"),
    payload('"voltage": 1e999'): ("out_of_range", "voltage"),
    payload('"energy": [], "active_power": ""'): ("bad_optional", "active_power"),
}

DEFAULTS = {
    "reason": None,
    "device_id": DEFAULT_DEVICE,
    "ts": RECEIVED_AT.replace(microsecond=0),
    "active_power": 200,
    "energy": 0.2,
}
ACCEPTED_CASES = {
    payload(): {},
    f" \n{payload()}\t": {},
    payload('"device_id": null, "timestamp": "", "active_power": null'): {},
    payload('"diag": {"voltage": 1, "voltage": 2}, "_seal": 5, "Device_id": "x"'): {},
    payload(f'"log": "{"long ] " * 9000}"'): {},
    payload('"volt\\u0061ge": " +1.8e2 "'): {"active_power": 180, "energy": 0.18},
    payload('"power_factor": true'): {"active_power": 400, "energy": 0.4},
    payload('"active_power": 0'): {"active_power": 0, "energy": 0},
    payload('"active_power": -5, "energy": "7"'): {"active_power": -5, "energy": 7},
    payload('"device_id": " Zähler "'): {"device_id": " Zähler "},
    payload('"device_id": ""'): {"device_id": ""},
    payload('"device_id": 17'): {"device_id": "17"},
    payload('"timestamp": "1970-01-01 00:00:07"'): {
        "ts": datetime(1970, 1, 1, 0, 0, 7)
    },
    payload('"timestamp": " 2025-01-01T00:00:00"'): {"ts": None},
    payload('"timestamp": 1760000000'): {"ts": None},
}


@pytest.fixture(scope="module")
def inspected(spark):
    rows = (
        (i, "site", RECEIVED_AT, text)
        for i, text in enumerate([*REJECTED_CASES, *ACCEPTED_CASES])
    )
    return {
        r["payload"]: r
        for r in records(validate_messages(make_df(spark, MESSAGE_SCHEMA, rows)))
    }


@pytest.mark.parametrize("text", REJECTED_CASES)
def test_invalid_message_is_rejected_with_first_validation_error(inspected, text):
    assert (inspected[text]["reason"], inspected[text]["field_name"]) == REJECTED_CASES[
        text
    ]


@pytest.mark.parametrize("text", ACCEPTED_CASES, ids=lambda text: text[-50:])
def test_valid_message_keeps_provided_fields_and_fills_defaults(inspected, text):
    assert {
        name: inspected[text][name] for name in DEFAULTS
    } == DEFAULTS | ACCEPTED_CASES[text]


def validate_with_json_module(text: str) -> tuple[str | None, float | None]:
    """Return ``(rejection reason, None)`` for an invalid payload, else ``(None, derived power)``."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

    def parse_number(value):
        if isinstance(value, str) and re.fullmatch(decimal_pattern, value):
            return float(value)
        return float(value) if isinstance(value, int | float) else None

    try:
        body = json.loads(text, parse_constant=int)
    except ValueError:
        return "invalid_json", None
    if not isinstance(body, dict):
        return "not_object", None
    if any(WIRE_NAMES[m] not in body for m in SENSOR_MEASURES):
        return "missing_field", None
    values = {m: parse_number(body[WIRE_NAMES[m]]) for m in SENSOR_MEASURES}
    if None in values.values():
        return "not_numeric", None
    if not all(
        VALID_RANGES[m][0] <= values[m] <= VALID_RANGES[m][1] for m in SENSOR_MEASURES
    ):
        return "out_of_range", None
    if body.get("energy") is not None and parse_number(body["energy"]) is None:
        return "bad_optional", None
    return None, values["voltage"] * values["current_a"] * values["power_factor"]


def test_fuzzed_payload_validation_matches_json_module(spark):
    rng = random.Random(0)
    tokens = [
        *'{}[]",:\\ \t\n\0\x0c.-+eE019ü',
        "",
        "true",
        "null",
        "NaN",
        "INF",
        "\\u00e9",
        '"x":',
    ]

    def fuzz_payload():
        text = payload('"energy": "0.2", "diag": [{"a": null}, 1.5e3]')
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 3]) :]
            )
        return text

    rows = ((i, "site", RECEIVED_AT, fuzz_payload()) for i in range(20_000))
    for row in records(
        validate_messages(make_df(spark, MESSAGE_SCHEMA, rows).repartition(4))
    ):
        actual = row["reason"], None if row["reason"] else row["active_power"]
        assert actual == validate_with_json_module(row["payload"]), row["payload"]
