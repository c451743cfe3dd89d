"""Small synthetic tables covering the edge cases found in real telemetry.

The data is skewed: one vehicle sends a third of the messages, across several partitions. Offsets and timestamps
jump across chunk boundaries, and gaps fall exactly on and just past every threshold. Device clocks get stuck, report
1969, use nanoseconds or reach both 64-bit limits. Malformed payloads and keys are intentional.
"""

import json
import random
import struct
from collections.abc import Iterator
from datetime import date

from tests.builders import (
    ACC,
    GB,
    GB_KM,
    GB_SOC,
    KM,
    SOC,
    make_log_row,
    make_message,
    make_reading,
)
from voltrail.functions.clock import DAY, EARLIEST_MS, HOUR, LATEST_MS, MINUTE

START_MS = 1_709_164_800_000
BUSY = "TMP:busy 试"
STUCK_CLOCK = "stuck"
OLD_CLOCK = "old clock"
WILD_CLOCK = "wild clock"
DUAL = "dual"
VEHICLES = [BUSY, STUCK_CLOCK, OLD_CLOCK, DUAL, "", "a", "A", "a ", "￮", "\U0001d518"]

_GAPS = [
    threshold + delta
    for threshold in (MINUTE, 5 * MINUTE, 10 * MINUTE, 30 * MINUTE, 6 * HOUR)
    for delta in (-1, 0, 1)
]
_LATENESS_MS = [1, MINUTE, 20 * MINUTE, DAY, DAY + MINUTE, 3 * DAY]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"[null]",
    b"[{}]",
    b"[1]",
    b"ping",
    b'[{"value":1',
    b'[{"vehicleId":"\xff"}]',
]
_TEXTS = [
    None,
    "",
    " ",
    "...",
    "Über",
    "Café x_1",
    "İstanbul K",
    "abcde",
    "abcdef",
    "😀😀😀",
    "\tGo, go!\r\n",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables. Log rows are in arrival order."""
    rng = random.Random(seed)
    return {
        "vehicle_messages": _generate_vehicle_messages(rng)
        + _extreme_timestamp_messages(),
        "text_lines": _assign_offsets(
            rng, [_random_text_line(rng) for _ in range(300)]
        ),
        "status_changelog": _assign_offsets(
            rng, [_random_status_entry(rng) for _ in range(40)]
        ),
        "sum_changelog": _assign_offsets(
            rng, [_random_sum_update(rng) for _ in range(200)]
        ),
        "vehicles": [
            (BUSY, 1, "M", "GB", 60.0, date(2020, 1, 1)),
            (DUAL, 1, "M", "BOTH", 80.0, None),
            (STUCK_CLOCK, 1, None, "BUS", float("nan"), None),
            (OLD_CLOCK, None, None, None, 40.0, None),
            ("", 2, "N", "bus", float("inf"), None),
            ("a", 2, "N", "BUS", 0.0, None),
            ("￮", 2, "N", "GB", 50.0, None),
            (WILD_CLOCK, 2, "N", "GB", 70.0, None),
            ("silent", 3, "M", "GB", 60.0, None),
        ],
        "battery_checks": [
            (1, BUSY, date(2024, 3, 5), 1),
            (1, BUSY, date(2024, 3, 5), 1),
            (2, None, None, None),
        ],
        "metric_codes": [
            (SOC, "BUS", "soc", "%", 0.0, 100.0),
            (GB_SOC, "GB", "soc", "%", float("nan"), 90.0),
            (KM, "BUS", "mileage", "km", 1.0, float("nan")),
            (GB_KM, "GB", "speed", None, None, None),
            (GB, "GB", None, None, 1.0, 2.0),
        ],
        "documents": [
            (doc_id, _random_text(rng), rng.choice(["en", "EN", None]))
            for doc_id in range(60)
        ],
    }


def _generate_vehicle_messages(rng: random.Random) -> list[dict]:
    reports = sorted(
        (
            report
            for vehicle_id in VEHICLES
            for report in _generate_reports(
                rng, vehicle_id, 900 if vehicle_id == BUSY else 200
            )
        ),
        key=lambda report: report[0],
    )
    rows = []
    for ms, vehicle_id, readings in reports:
        partition = (
            rng.randrange(3)
            if vehicle_id in (BUSY, STUCK_CLOCK)
            else len(vehicle_id) % 3
        )
        sent_ms = ms - (rng.choice(_LATENESS_MS) if rng.random() < 0.04 else 0)
        key = rng.choice([vehicle_id] * 20 + [None, "", "gateway"])
        payload = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.03
            else _corrupt_readings(rng, readings)
        )
        rows.append(
            make_message(0, payload, sent_ms + rng.choice([0, 0.75]), partition, key)
        )
        if rng.random() < 0.03:
            rows.append(make_message(0, payload, sent_ms + 0.25, rng.randrange(3), key))
    return _assign_offsets(rng, rows)


def _generate_reports(
    rng: random.Random, vehicle_id: str, n_reports: int
) -> Iterator[tuple[int, str, list]]:
    ms = START_MS
    soc = 60.0
    km = 1000.0
    mode = "driving"
    protocols = [(GB, GB_SOC, GB_KM), (ACC, SOC, KM)]
    if vehicle_id != DUAL:
        protocols = [protocols[len(vehicle_id) % 2]]
    for _ in range(n_reports):
        if rng.random() < 0.06:
            mode = rng.choice(
                ["driving", "driving", "charging", "flapping", "frozen gauge", "towed"]
            )
        ms += (
            rng.choice(_GAPS)
            if rng.random() < 0.12
            else rng.choice([0, 1, 20_000, 30_000, MINUTE])
        )
        soc += {
            "driving": -rng.choice([0, 0.5, 2]),
            "charging": rng.choice([0, 2.5, 5]),
        }.get(mode, 0)
        soc = min(max(soc, 5), 100)
        km += 0 if mode in ("charging", "flapping") else rng.choice([0, 0.5, 1, 1.5, 2])
        if rng.random() < 0.01:
            km = rng.choice([1, km + 100, km + 100.5])
        is_online = (
            rng.random() < 0.5
            if mode == "flapping"
            else mode in ("driving", "frozen gauge")
        )
        device_ms = {STUCK_CLOCK: 0, OLD_CLOCK: ms - START_MS - 9 * HOUR}.get(
            vehicle_id, ms
        )
        readings = []
        for status_code, soc_code, km_code in protocols:
            status = 1 if is_online else (2 if status_code == GB else 0)
            values = {status_code: status, soc_code: soc, km_code: km}
            readings += [
                make_reading(vehicle_id, code, value, device_ms)
                for code, value in values.items()
            ]
        yield ms, vehicle_id, readings


def _extreme_timestamp_messages() -> list[dict]:
    """Generate a charge, drive and tow sequence for each of four device clock start times, in a dedicated partition."""
    charge = [(2, 30 + 8 * step, 500) for step in range(5)]
    drive = [(1, 62, 501 + step) for step in range(12)]
    tow = [(2, 10, 515), (2, 61, 519), (1, 60, 520)]
    samples = [*charge, *drive, *tow]
    start_times = [
        EARLIEST_MS,
        START_MS,
        START_MS * 1_000_000,
        LATEST_MS - (len(samples) - 1) * MINUTE,
    ]
    payloads = [
        [
            make_reading(WILD_CLOCK, code, value, start_time + step * MINUTE)
            for code, value in zip((GB, GB_SOC, GB_KM), values)
        ]
        for start_time in start_times
        for step, values in enumerate(samples)
    ]
    return [
        make_message(offset, payload, START_MS + offset * MINUTE, 3, WILD_CLOCK)
        for offset, payload in enumerate(payloads)
    ]


def _corrupt_readings(rng: random.Random, readings: list) -> list | dict:
    if rng.random() < 0.1:
        readings.append(dict(rng.choice(readings)))
    for reading in readings:
        random_draw = rng.random()
        if random_draw < 0.03:
            reading["value"] = rng.choice(
                [None, "1", 0, 255, 3, 1.5, 1.9, -1, 20, 30, 100, 4.294967295e8]
            )
        elif random_draw < 0.05:
            reading[rng.choice(["vehicleId", "metricCode", "timestamp"])] = None
        elif random_draw < 0.055:
            reading["timestamp"] = str(reading["timestamp"])
        elif random_draw < 0.056:
            reading["vehicleId"] = rng.choice(VEHICLES[3:])
    if rng.random() < 0.02:
        return readings[0]
    readings += [None] * (rng.random() < 0.05)
    rng.shuffle(readings)
    return readings


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(_TEXTS)
    return " ".join(
        f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 12))
    )


def _random_text_line(rng: random.Random) -> dict:
    ms = rng.choice([-1, 0, 1, 2, 4]) * HOUR + rng.choice([0, 1, HOUR - 1])
    return make_log_row(
        0,
        ms,
        rng.randrange(2),
        rng.choice([None, "sender"]),
        msg_text=_random_text(rng),
    )


def _random_status_entry(rng: random.Random) -> dict:
    entry = {
        "vehicleId": "ignored",
        "accStatus": rng.choice([1, 2, 1, 2, 3, "1"]),
        "timestamp": rng.choice([5, None]),
    }
    value = rng.choice(
        [json.dumps(entry).encode()] * 8
        + [None, b"\xac\xed", json.dumps([entry]).encode()]
    )
    return make_log_row(
        0,
        0,
        rng.randrange(2),
        rng.choice([*VEHICLES[:-1], "retired", "sold"]),
        msg_value=value,
    )


def _random_sum_update(rng: random.Random) -> dict:
    key_prefixes = [
        prefix.encode()
        for prefix in (f"{BUSY}:{GB_SOC}", f"a:{SOC}", f":{GB_KM}", "b:", "bare")
    ]
    key_prefix = rng.choice([*key_prefixes, b"\xff:x"])
    window_start = struct.pack(
        ">q", rng.choice([START_MS, START_MS + MINUTE, START_MS + 1, -MINUTE, 0])
    )
    key = rng.choice([key_prefix + window_start] * 8 + [key_prefix, window_start, b""])
    value = rng.choice(
        [b"161.5", b"1.25E7", b"-3", b" 2 "] * 3
        + [None, b"", b"n/a", b'"1"', b"1d", b"01", b"+1"]
    )
    return make_log_row(0, 0, rng.randrange(2), key, msg_value=value)


def _assign_offsets(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign increasing, non-contiguous offsets above the 32-bit range."""
    offset = 2**32
    for row in rows:
        offset += (
            rng.choice([1] * 12 + [2, 7, 30_000, 70_000]) if rng.random() < 0.4 else 1
        )
        row["msg_offset"] = offset
    return sorted(rows, key=lambda row: (row["msg_partition"], row["msg_offset"]))
