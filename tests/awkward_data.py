"""Small input tables sampled from pools of edge cases, so ties and invalid values often coincide.

All data is synthetic, including the deliberately malformed CSV lines and JSON.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from functools import cache
from math import inf, nan

from hazeline.schemas import (
    SENSOR_READING_SCHEMA,
    SENSOR_SOURCE,
    STATION_READING_SCHEMA,
    STATION_SOURCE,
)

CITIES = [
    {"city": "Alba", "list_order": 3, "latitude": 28.5, "longitude": 69.25},
    {"city": "Brück", "list_order": 1, "latitude": 27.5, "longitude": 69.25},
    {"city": "O'Kor\\", "list_order": 2, "latitude": 31.0, "longitude": 72.0},
    {"city": "Dara", "list_order": 2, "latitude": 31.0, "longitude": 74.0},
    {"city": "Unvisited", "list_order": 4, "latitude": -40.0, "longitude": 170.0},
]
CITY_TEXTS = (
    ["Alba"] * 8
    + ["Brück"] * 4
    + [
        "O'Kor\\",
        " Alba",
        "alba ",
        "",
        None,
        'Mill, "No. 2"',
        "two\nlines",
        "#7",
        "ﬁeld",
        "𝒜ir",
    ]
)
SENSOR_IDS = ["s1"] * 8 + ["s2"] * 4 + ["s3", "s3", "S1", " s1", "", None]
PM25 = [
    0.0,
    0.3,
    2.7,
    10.25,
    10.35,
    12.0,
    12.05,
    12.1,
    35.4,
    35.45,
    55.4,
    55.45,
    55.5,
    150.45,
    250.45,
    500.0,
    500.1,
    500.4,
    900.0,
    -6.0,
    inf,
    nan,
    None,
]
CATEGORIES = ["Good", "Moderate", "Hazardous", "good", None]
RISKS = ["LOW", "MEDIUM", "HIGH", "CRITICAL", "low", "", None]
SEVERITIES = [
    "UNHEALTHY",
    "VERY UNHEALTHY",
    "HAZARDOUS",
    "UNHEALTHY FOR SENSITIVE",
    "hazardous",
    None,
]
POLLUTANTS = ["pm25"] * 4 + ["pm10"] * 3 + ["co2", "PM25", "o3", None]
POSITIONS = [
    (28.0, 69.25),
    (28.0, 69.25),
    (28.002, 69.25),
    (28.004, 69.25),
    (28.0061, 69.25),
    (28.25, 69.25),
    (28.0, 69.5),
    (28.15, 69.45),
    (31.0, 73.0),
    (0.0, 0.0),
    (-0.001, 0.001),
    (90.0, 180.0),
    (95.0, 10.0),
    (None, 70.0),
    (nan, 70.0),
    (30.0, inf),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-03-09",
    "2025-02-30T00:00:00Z",
    "2025-03-09T24:00:00",
    "2025-03-09T23:59:60Z",
    "2025-03-09T02:30:00.1234567Z",
    "2025-03-09T02:30:00+18:01",
    "2025-03-09T02:30:00+0500",
    "2025-03-09T02:30:00 UTC",
    "\t2025-03-09T02:30:00",
    "  2025-03-09T02:30:00.5-18:00 ",
    "0000-00-00T00:00:00Z",
    "٢٠٢٥-03-09T02:30:00",
    "2025-3-9 1:00:00",
]
EDGE_CASE_VALUES = [7, "12.5", "NaN", True, [1], {}]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html>down</html>",
    "{}",
    '{"results": []}',
    '{"results": null}',
    '{"results": "none"}',
    '{"results": {"id": 1}}',
    '{"results": [null, 7]}',
    "{'results': [{'id': 1}]}",
    '[{"results": [{"id": 1}]}]',
]


@cache
def awkward_tables(seed=7):
    generator = _RandomDataGenerator(seed)
    return {
        "sensor_readings": generator.stored(
            "reading_id", "ingested_at", generator.sensor_reading, 1500
        ),
        "station_readings": generator.stored(
            "raw_id", "ingested_at", generator.station_reading, 1500
        ),
        "silver_history": generator.stored(
            "clean_id", "processed_at", generator.silver_row, 3000
        ),
        "device_feed": generator.with_repeats(
            [generator.message(message_id) for message_id in range(400)]
        ),
        "bronze_csv_lines": [generator.csv_line() for _ in range(800)],
        "station_pages": [generator.page() for _ in range(40)],
        "station_responses": [generator.response() for _ in range(600)],
        "sensor_registry": [
            {"sensor_id": "s1", "city": "Alba", "zone_type": "park"},
            {"sensor_id": "s2", "city": "Brück", "zone_type": "traffic"},
            {"sensor_id": "", "city": "Elsewhere", "zone_type": "park"},
            {"sensor_id": "silent", "city": "Alba", "zone_type": "industrial"},
        ],
        "city_centroids": CITIES,
        "health_advisories": [
            {"aqi_category": "Good", "advice": "Go out."},
            {"aqi_category": "Hazardous", "advice": "Stay in."},
        ],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, default_probability=0.8):
        return (
            default if self.random() < default_probability else self.choice(edge_cases)
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def stored(self, id_column, audit_column, make_row, count):
        rows = self.with_repeats([make_row() for _ in range(count)])
        ids = self.sample(range(-count, 9 * count), len(rows))
        return [
            {
                **row,
                id_column: row_id,
                audit_column: self.time() or datetime(2025, 3, 3),
            }
            for row_id, row in zip(ids, rows)
        ]

    def time(self):
        """Sample a half-hourly timestamp near the default cutoff dates or a DST transition."""
        start, half_hours = self.choice(
            [(datetime(2025, 2, 28), 192)] * 4
            + [(datetime(2025, 3, 9), 12), (datetime(2025, 3, 21, 12), 24)]
        )
        timestamp = start + timedelta(minutes=30 * self.randrange(half_hours))
        epsilon = timedelta(microseconds=1)
        pre_epoch = datetime(1969, 12, 31, 23, 30)
        return self.mostly(
            timestamp, [None, pre_epoch, timestamp + epsilon, timestamp - epsilon]
        )

    def time_text(self):
        timestamp = datetime(2025, 3, 8, 22) + timedelta(minutes=90 * self.randrange(5))
        timestamp_strings = [
            f"{timestamp.isoformat()}Z",
            f"{timestamp}.000+00:00",
            f"{(timestamp + timedelta(hours=5)).isoformat()}+05:00",
            timestamp.isoformat(),
        ]
        return self.mostly(self.choice(timestamp_strings), EDGE_CASE_TIMESTAMPS)

    def pm25(self):
        return self.mostly(round(self.lognormvariate(3.5, 0.9), 2), PM25, 0.6)

    def measures(self):
        return {
            "pm25": self.pm25(),
            "pm10": self.mostly(self.pm25(), [nan, None]),
            "co2_ppm": self.mostly(
                self.randrange(400, 900) / 1, [400.0, 2000.0, 399.9, nan, None]
            ),
            "temperature_c": self.mostly(
                self.randrange(40) / 1, [-127.0, inf, nan, None]
            ),
            "humidity_pct": self.mostly(50.0, [0.0, 100.0, 100.1, nan, None], 0.9),
            "wind_speed_kmh": self.mostly(3.3, [nan, None]),
        }

    def index(self):
        return self.mostly(
            self.randrange(6000) / 20, [500.0, 50.5, 150.05, -1.0, nan, None]
        )

    def sensor_reading(self):
        reading = {
            "sensor_id": self.choice(SENSOR_IDS),
            "city": self.choice(CITY_TEXTS),
            "zone_type": self.choice(["park", "traffic", "Park", None]),
            **self.measures(),
            "aqi_value": self.index(),
            "severity": self.choice(SEVERITIES),
            "recorded_at": self.time(),
        }
        if reading["sensor_id"] == "s2":
            reading["pm25"] = self.mostly(20.0, [21.0])
        return reading

    def station_reading(self):
        station = self.randrange(2 * len(POSITIONS))
        latitude, longitude = self.mostly(POSITIONS[station // 2], POSITIONS, 0.95)
        return {
            "location_id": self.mostly(station - 2, [None], 0.95),
            "station_name": self.mostly(f'Mill, "No. {station}"', ["", None], 0.95),
            "city": self.mostly(
                CITY_TEXTS[station % len(CITY_TEXTS)], CITY_TEXTS, 0.95
            ),
            "country_code": self.mostly("PK", ["XA", None], 0.95),
            "latitude": latitude,
            "longitude": longitude,
            "pollutant_type": self.choice(POLLUTANTS),
            "pollutant_value": self.pm25(),
            "unit": self.choice(["µg/m³", None]),
            "recorded_at": self.mostly(datetime(2025, 3, 9, 2, 30), [self.time()], 0.3),
        }

    def silver_row(self):
        latitude, longitude = self.choice(POSITIONS)
        return {
            **self.sensor_reading(),
            "source": self.mostly(
                SENSOR_SOURCE, [STATION_SOURCE] * 9 + ["manual"], 0.65
            ),
            "aqi_category": self.choice(CATEGORIES),
            "health_risk": self.choice(RISKS),
            "latitude": latitude,
            "longitude": longitude,
        }

    def message(self, message_id):
        return {
            "message_id": message_id,
            "sensor_id": self.choice(SENSOR_IDS),
            **self.measures(),
            "recorded_at": self.time_text(),
        }

    def csv_line(self):
        feed, columns, row = self.choice(
            [
                ("sensors", SENSOR_READING_SCHEMA, self.sensor_reading()),
                ("stations", STATION_READING_SCHEMA, self.station_reading()),
            ]
        )
        row["recorded_at"] = self.time_text()
        numeric_edge_cases = [
            "ERR",
            "1e2",
            "+.5",
            "5.",
            " 5",
            "1,5",
            "5d",
            "0x10",
            str(2**63),
            "Infinity",
        ]
        column_to_corrupt = self.choice(list(columns))
        row[column_to_corrupt] = self.mostly(row[column_to_corrupt], numeric_edge_cases)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        )
        writer.writerow("NaN" if row[name] is nan else row[name] for name in columns)
        line = buffer.getvalue().removesuffix("\r\n").replace("\n", " ")
        truncated_line = line[: self.randrange(len(line))]
        malformed_lines = [
            "",
            " ",
            ",".join(columns),
            truncated_line,
            line * 2,
            line + ",",
        ]
        return {
            "feed": feed,
            "file_name": f"{feed}.csv",
            "line_text": self.mostly(line, malformed_lines),
        }

    def sparse(self, **fields):
        """Build a JSON object with some fields randomly omitted or set to null."""
        included_fields = (name for name in fields if self.random() < 0.93)
        return {
            name: self.mostly(fields[name], [None], 0.93) for name in included_fields
        }

    def body(self, entries):
        payload = json.dumps({"meta": {"page": 1}, "results": entries})
        variants = [
            payload[:-1],
            payload[:-9],
            payload + "}",
            payload * 2,
            f" {payload}\n",
        ]
        return self.mostly(payload, EDGE_CASE_BODIES + variants, 0.7)

    def station_entry(self):
        latitude, longitude = self.choice(POSITIONS[:-2])
        sensors = [
            self.sparse(
                id=self.randrange(3),
                parameter=self.sparse(name=self.choice(POLLUTANTS), units="µg/m³"),
            )
            for _ in range(self.randrange(6))
        ]
        return self.sparse(
            id=self.randrange(5),
            name=self.choice(["Depot", 'Tower "٣"', " "]),
            locality=self.choice(CITY_TEXTS),
            country=self.sparse(code=self.mostly("PK", ["XA", ""])),
            coordinates=self.sparse(latitude=latitude, longitude=longitude),
            sensors=sensors,
        )

    def page(self):
        entries = [self.station_entry() for _ in range(self.randrange(8))]
        return {
            "fetched_at": datetime(2025, 3, 9, self.randrange(4)),
            "body": self.body(entries),
        }

    def response(self):
        entries = [
            self.sparse(
                sensorsId=self.randrange(4),
                sensors_id=self.randrange(3),
                value=self.mostly(self.randrange(-50, 9000) / 100, EDGE_CASE_VALUES),
                datetime=self.sparse(utc=self.time_text(), local=self.time_text()),
            )
            for _ in range(self.randrange(4))
        ]
        path = f"/locations/{self.randrange(5)}/latest"
        return {
            "fetch_id": self.randrange(1, 43),
            "request_path": self.mostly(
                path, [path + "/", "/locations/x/latest", ""], 0.9
            ),
            "fetched_at": datetime(2025, 3, 9, self.randrange(4)),
            "http_status": self.mostly(200, [304, 399, 400, 503, None]),
            "body": self.body(entries),
        }
