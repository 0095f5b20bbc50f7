"""Generate small raw tables with frequent ties, duplicates, boundary values and invalid values.

All data is synthetic, including the deliberately corrupted ids, timestamps and payloads.
Values have low cardinality, so rows collide often, and the data is skewed: one vehicle has about half of all rows.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from fleetloom.functions.times import utc_time
from fleetloom.sources.schemas import RAW_SCHEMAS

_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}

_VALID_VINS = ["HOT00001"] * 5 + [
    "CAR00002",
    "CAR00003",
    "CAR00004",
    "CAR00005",
    "LOST0006",
]
_MALFORMED_VINS = [
    None,
    "",
    "n/a",
    "SHORT1",
    "00000000",
    "car00002",
    " CAR00003 ",
    "CAR00004\n",
    "CÄR00005",
]
_VALID_DRIVER_IDS = ["DRV_0001", "DRV_0002", "DRV_0003", "DRV_10000"]
_MALFORMED_DRIVER_IDS = [None, "drv_0001", " DRV_0002", "DRV_12", "DRV_", "NONE"]
_DAYS = [
    utc_time(f"2026-{day}")
    for day in ("01-26", "01-31", "02-01", "02-02", "03-31", "04-01", "04-17")
]
_EDGE_CASE_RATES = [None, "299.994", "100000.01", "1,250.00", "1e3", "NaN"]
_EDGE_CASE_SERVICE_TYPES = [None, "AC Service", "Oil_Change", "?", "none"]
_OUTLIER_TIMESTAMPS = ["1969-12-31 23:57:30.5", "2046-01-01", "1500-06-01"]
_GRID = [-0.03125, 0.0, 0.01, 0.03125, 0.05, 0.0625]

# A vehicle with clean data: days of excess fuel use, a driver who is suspended on March 1, and no later telemetry.
_QUIET_VIN = "QUIET007"
_QUIET_VEHICLE_ROWS = {
    "vehicle_registry": [(_QUIET_VIN, "Gamma", "Diesel", "10", "2020")],
    "vehicle_assignment": [
        (_QUIET_VIN, "DRV_0777", "1770000000", None, "400", "North")
    ],
    "fuel_transactions": [
        (f"TXN_900000{day}", _QUIET_VIN, "200", f"{day}500", f"2026-03-0{day}")
        for day in range(2, 7)
    ],
}


def write_table(
    folder: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    fields = (field.replace("`", "").split() for field in RAW_SCHEMAS[name].split(", "))
    schema = pyarrow.schema(
        [(column, _TYPES[data_type]) for column, data_type in fields]
    )
    table = pyarrow.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
    pyarrow.parquet.write_table(table, folder / (file_name or f"{name}.parquet"))


class _RowGenerator(random.Random):
    def mostly(self, common_values, edge_cases):
        return self.choice(edge_cases if self.random() < 0.1 else common_values)

    def vin(self):
        return self.mostly(_VALID_VINS, _MALFORMED_VINS)

    def moment(self, step_seconds, max_steps):
        return self.choice(_DAYS) + timedelta(
            seconds=step_seconds * self.randrange(-max_steps, max_steps)
        )

    def registry_row(self, vin):
        edge_case_models = [None, "none", "123", "unknown", "Größe", "m" * 51]
        model = self.mostly(["Alpha One", "ALPHA ONE", "beta-x 40t"], edge_case_models)
        fuel_type = self.mostly(
            ["Diesel", "diesel", "Petrol"], [None, "CNG", "nan", "Steam"]
        )
        kmpl = self.mostly(
            ["10", "10.0 kmpl", "12.345", "8"], [None, "0", "50", "50.1", "1.2.3", "-8"]
        )
        return (
            vin,
            model,
            fuel_type,
            kmpl,
            self.mostly(["2000", " 2026 "], [None, "1999", "2027", "2019.0", "9" * 30]),
        )

    def assignment_row(self):
        start = int(self.moment(3600, 2).timestamp()) - self.mostly(
            [0], [86400 * 3649, 86400 * 40, -86400 * 70]
        )
        end = start + self.mostly(
            [3600, 3600, 7200, 86400], [0, -3600, -86400 * 30, 86400 * 200]
        )
        return (
            self.vin(),
            self.mostly(_VALID_DRIVER_IDS, _MALFORMED_DRIVER_IDS),
            self.mostly(
                [str(start), f"{start}.75"],
                [None, "946684799", "soon", "-86400", "9" * 25],
            ),
            self.mostly([str(end)], [None, "open", "253402300799", "253402300800"]),
            self.mostly(["300", "500,5", "500.50", "999.995"], _EDGE_CASE_RATES),
            self.mostly(["North", "north", "South"], [None, "N/A", 'a,"b"\nc']),
        )

    def fuel_row(self):
        event_time = self.moment(1200, 9)
        formatted_times = [
            f"{event_time:%Y-%m-%d %H:%M:%S}",
            f"{event_time:%Y-%m-%dT%H:%M:%S}+05:30",
            str(int(event_time.timestamp())),
            str(int(event_time.timestamp()) * 1000 + self.choice([0, 1, 999])),
        ]
        edge_case_times = [
            None,
            f"{event_time:%Y-%m-%d}",
            "2026-02-30 10:00:00",
            "2026-01-05 10:00:00.5",
            "1969-12-31 23:59:59",
        ]
        odometer = (
            (event_time - _DAYS[0]).total_seconds() / 1200
            + 1000
            + self.choice([0, 0, 0.5, -3])
        )
        return (
            self.mostly(
                [f"TXN_{self.randrange(400):07d}"],
                [None, "TXN_1", "txn_0000001", "null"],
            ),
            self.vin(),
            self.mostly(
                ["1", "2,5", "10", "32.005"],
                [None, "0.99", "1000", "1000.01", "Infinity", "12d"],
            ),
            self.mostly(
                [str(odometer)], [None, "0", "2000000", "2000001", "12 km", "999"]
            ),
            self.mostly(formatted_times, edge_case_times),
        )

    def maintenance_row(self):
        day = self.choice(_DAYS).date() - timedelta(
            days=self.choice([0, 0, 0, -90, 50, 100, 150, 230, 365])
        )
        return (
            self.vin(),
            self.mostly(
                [str(day), f"{day} 11:00:00"],
                [None, "2017-12-31", "2029-12-31", "2026-13-01", "soon"],
            ),
            self.mostly(
                ["Oil Change", "oil  change!", "Coolant Flush"],
                _EDGE_CASE_SERVICE_TYPES,
            ),
        )

    def zone_row(self):
        bounds = [
            str(bound) for _ in range(2) for bound in sorted(self.sample(_GRID, 2))
        ]
        if self.random() < 0.3:
            bounds[self.randrange(4)] = self.choice(
                [None, "", "16.8N", "91", "-181", "1e-2"]
            )
        name = self.mostly(
            [f"Zone_{self.randrange(12)}"],
            [None, "", "NULL", "Zone_T", "zone_1", "Зона", "z" * 101],
        )
        return name, *bounds, None, None

    def reading(self):
        event_time = self.moment(300, 30) + timedelta(
            microseconds=self.mostly([0], [1, 500_000])
        )
        formatted_times = [
            f"{event_time:%Y-%m-%d %H:%M:%S.%f}",
            f" {event_time:%Y-%m-%dT%H:%M:%S}Z ",
            f"{event_time - timedelta(minutes=30):%Y-%m-%dT%H:%M:%S}-00:30",
        ]
        edge_case_times = [
            None,
            "",
            "2026-01-31",
            "2026-01-31 24:00:00",
            "2026-1-31",
            *_OUTLIER_TIMESTAMPS,
        ]
        return (
            self.vin(),
            self.mostly(_VALID_DRIVER_IDS, _MALFORMED_DRIVER_IDS),
            self.mostly([0, 50, 110, 111, 200], [None, -1, 201, 2**31 - 1]),
            self.mostly(
                [*_GRID, 0.2, 0.3, 0.4, 0.5],
                [None, 90.0, 90.1, float("nan"), float("inf"), -1e300],
            ),
            self.mostly([*_GRID, 0.2, 0.3], [None, -180.0, 180.1, float("nan")]),
            self.mostly(formatted_times, edge_case_times),
        )

    def broker_time(self):
        return self.moment(300, 30) + timedelta(seconds=self.choice([0, 600, 86400]))

    def payload(self):
        field_names = ["vin", "driver_id", "speed", "lat", "long", "event_timestamp"]
        values = (
            None if isinstance(value, float) and not abs(value) < 1e9 else value
            for value in self.reading()
        )
        fields = dict(zip(field_names, values, strict=True))
        valid_json = json.dumps(fields)
        schema_mismatches = [{"speed": speed} for speed in (57.5, "64", 2**32)]
        schema_mismatches += [{"lat": "0.01"}, {"vin": 40417722}, {"unit": {"a": [1]}}]
        malformed = [
            None,
            "",
            "heartbeat",
            "{}",
            f"[{valid_json}]",
            valid_json[:-9],
            f"{valid_json} x",
            valid_json.replace('"', "'"),
        ]
        return self.mostly(
            [valid_json],
            malformed
            + [json.dumps(fields | override) for override in schema_mismatches],
        )


def _add_feed_metadata(rows: list[tuple], num_files: int) -> list[tuple]:
    return [
        (3 * i + 1, f"part {i * num_files // len(rows)}.csv", *row)
        for i, row in enumerate(rows)
    ]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    generator = _RowGenerator(seed)
    valid_vehicles = [
        (vin, "Alpha One", "Diesel", "10", "2020")
        for vin in ["HOT00001", "CAR00002", "CAR00003"]
    ]
    vins = [
        *_VALID_VINS[:-1],
        *_MALFORMED_VINS,
        "Car00002",
        "AAAAAAAA",
        *(f"VAN{i:05d}" for i in range(25)),
    ]
    vehicles = valid_vehicles + [generator.registry_row(vin) for vin in vins * 2]
    large_zones = [
        ("World", "-90", "90", "-180", "180", None, None),
        ("Belt", "0.45", "89", "-170", "170", None, None),
    ]
    readings = [generator.reading() for _ in range(4000)]
    messages = [
        (i // 3, i % 3, generator.broker_time(), generator.payload())
        for i in range(900)
    ]
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(100)]
    tables = {
        "vehicle_registry": _add_feed_metadata(vehicles, 3),
        "vehicle_assignment": _add_feed_metadata(
            [generator.assignment_row() for _ in range(400)], 4
        ),
        "fuel_transactions": _add_feed_metadata(
            [generator.fuel_row() for _ in range(900)], 3
        ),
        "maintenance_schedules": _add_feed_metadata(
            [generator.maintenance_row() for _ in range(240)], 3
        ),
        "restricted_zones": _add_feed_metadata(
            [generator.zone_row() for _ in range(30)] + large_zones, 2
        ),
        "telemetry": readings + readings[:1] * 300 + [(None,) * 6] * 3,
        "telemetry_messages": messages,
        "dim_date": [
            (int(f"{day:%Y%m%d}"), day, day.weekday() >= 5, day.day == 26)
            for day in days
        ],
    }
    for feed, feed_rows in _QUIET_VEHICLE_ROWS.items():
        tables[feed] += [
            (10_000 + i, tables[feed][-1][1], *row) for i, row in enumerate(feed_rows)
        ]
    tables["telemetry"] += [
        (_QUIET_VIN, "DRV_0777", 150, None, None, f"2026-03-01 0{hour}:00:00")
        for hour in range(10)
    ]
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in RAW_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)
