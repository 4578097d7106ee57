"""Generate a small dataset with frequent invalid values, ties, duplicates and late-arriving rows.

All data, including the corrupted text, is synthetic. The requests span a DST transition, a month
boundary and the training cutoff, and are skewed so that city 1 has about a third of them.
"""

import itertools
import json
import math
import random
from collections import defaultdict
from datetime import datetime

from tests.builders import (
    HOUR,
    MINUTE,
    SECOND,
    air,
    city,
    document,
    forecast,
    make_message,
    make_request,
    make_response,
    sample,
    speeds,
    weather,
)

START = datetime(2024, 3, 28)
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
UNUSUAL_NUMBER_STRINGS = [" 2.5 ", "+1", "1e0", ".5", "3.", "-0.5"]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "n/a",
    "3,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p1",
    "1.2.3",
    "\t1",
]


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.ids = itertools.count(5_000_000_000, 7)
        self.tables = defaultdict(list)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def add(self, table: str, row: dict) -> None:
        """Append a row and occasionally duplicate a random existing row."""
        self.tables[table].append(row)
        if self.chance(0.08):
            self.tables[table].append(self.dice.choice(self.tables[table]))

    def speeds(self) -> dict | None:
        current = self.dice.randint(10, 65)
        free_flow = self.dice.randint(50, 60)
        if self.chance(0.1):
            invalid_speed = self.dice.choice(EDGE_CASE_NUMBERS)
            return self.dice.choice(
                [
                    None,
                    speeds(invalid_speed, 50),
                    speeds(40, invalid_speed),
                    speeds(current, 0),
                ]
            )
        return speeds(current, free_flow)

    def air(self, time: datetime, id_location: int) -> list | None:
        rng = self.dice
        entries = air(
            time, [rng.randint(0, 6) + 130 - 30 * (id_location % 4) for _ in range(30)]
        )
        for entry in entries:
            entry |= {
                name: rng.randint(1, 900) / 10 for name in ("co", "o3", "pm10", "pm25")
            }
        index = rng.choice([0, rng.randrange(30)])
        match rng.randrange(16):
            case 0:
                return rng.choice([None, [], entries[:1]])
            case 1:
                entries.reverse()
            case 2:
                entries[index] = None
            case 3:
                entries[index]["aqi"] = rng.choice([None, 0, 400])
            case 4:
                bad_keys = [
                    None,
                    "",
                    "2024-02-30:01",
                    "2024-03-30:24",
                    "2024-03-30:5\n",
                ]
                entries[index]["datetime"] = rng.choice([*bad_keys, "2024-03-31:2"])
            case 5:
                entries.insert(index, entries[index] | {"aqi": 7})
            case 6:
                del entries[5 : rng.choice([6, 11, 12])]
            case 7:
                entries[index] |= {
                    "o3": rng.choice(EDGE_CASE_NUMBERS),
                    "pm25": math.nan,
                }
        return entries

    def weather(self, time: datetime) -> dict | None:
        rng = self.dice
        by_lead = {
            lead: (
                rng.choice([0, 0, 0, 0.4, 2]),
                rng.randint(0, 100),
                rng.randint(0, 90) / 10,
            )
            for lead in range(-24, 120)
        }
        payload = weather(time, by_lead, rng.choice([5] * 18 + [0, 4, 7]))
        days = payload["localita"]["previsione_giorno"]
        if not days:
            return rng.choice([None, {"localita": None}, payload])
        day = rng.choice(days)
        hours = day["previsione_oraria"]
        index = rng.randrange(24)
        match rng.randrange(30):
            case 0:
                days.reverse()
            case 1:
                del hours[index]
            case 2 | 3:
                hours.insert(
                    index, hours[index] | {"precipitazioni": rng.choice(["9", None])}
                )
            case 4:
                day[rng.choice(["previsione_oraria", "data"])] = None
            case 5:
                hours[index]["ora"] = rng.choice(
                    ["24", "7h", "007", " 7", f"{index:02d}"]
                )
            case 6:
                hours[index]["vento"]["intensita"] = rng.choice(INVALID_NUMBER_STRINGS)
            case 7 | 8:
                hours[index]["probabilita_prec"] = rng.choice(INVALID_NUMBER_STRINGS)
            case 9 | 10 | 11:
                hours[index]["vento"]["intensita"] = rng.choice(UNUSUAL_NUMBER_STRINGS)
            case 12:
                hours[index] = None
        return payload

    def payload(self, feed: str, time: datetime, id_location: int) -> object:
        if feed == "traffic":
            return self.speeds()
        return self.air(time, id_location) if feed == "air" else self.weather(time)

    def mistyped(self, value: object, probability: float) -> object:
        """Recursively inject type mismatches into a JSON value with the given probability.

        Non-finite floats are always replaced.
        """
        if self.chance(probability) or (
            isinstance(value, float) and not math.isfinite(value)
        ):
            return self.dice.choice([None, "12", 3, 2.5, True, [1], {"a": 1}])
        if isinstance(value, dict):
            return {
                name: self.mistyped(item, probability) for name, item in value.items()
            }
        return (
            [self.mistyped(item, probability) for item in value]
            if isinstance(value, list)
            else value
        )

    def damaged(self, text: str) -> str | None:
        corrupted = [
            None,
            "",
            "<html>",
            "null",
            '{"error": "quota"}',
            text[: len(text) // 2],
        ]
        corrupted += [
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"{text}{text}",
            f"{text},{text}",
        ]
        return self.dice.choice(corrupted) if self.chance(0.12) else text

    def body(self, feed: str, time: datetime, id_location: int) -> str | None:
        content = self.payload(feed, time, id_location)
        if feed == "traffic":
            fields = content and dict(
                zip(["currentSpeed", "freeFlowSpeed"], content.values())
            )
            content = {"flowSegmentData": fields}
        elif feed == "air":
            content = {"city_name": "Valdoria", "data": content}
        return self.damaged(
            json.dumps(self.mistyped(content, 0.03 if self.chance(0.2) else 0))
        )

    def feeds(self, time: datetime, id_location: int) -> None:
        is_stored = self.chance(0.6)
        is_landed = self.chance(0.5)
        for feed in ("traffic", "air", "weather"):
            for _ in range(self.dice.choice([1] * 12 + [0, 2, 2]) if is_stored else 0):
                payload = self.payload(feed, time, id_location)
                delay = self.dice.choice(
                    [SECOND] * 8 + [10 * MINUTE, 11 * MINUTE, 30 * HOUR]
                )
                row = document(next(self.ids), time, payload, id_location)
                self.tables[f"raw_{feed}"].append(row | {"stored_at": time + delay})
            for _ in range(self.dice.choice([1] * 8 + [0, 2, 3]) if is_landed else 0):
                row = make_response(
                    next(self.ids), time, feed, self.body(feed, time, id_location)
                )
                row["landed_at"] = time + self.dice.choice([1, 60, 61]) * SECOND
                row["http_status"] = self.dice.choice([200] * 8 + [None, 502])
                self.add("feed_responses", row | {"id_location": id_location})

    def predictions(self) -> list | None:
        level = self.dice.choice([30, 50, 70, 95, 100, 150, 200])
        values = [level - self.dice.choice([0, 0, -0.9, 8.5]) for _ in range(98)]
        if self.chance(0.3):
            values[self.dice.randrange(30)] = self.dice.choice(EDGE_CASE_NUMBERS)
        return self.dice.choice([values] * 10 + [None, [], values[:1], values * 2])

    def messages(self, time: datetime, id_location: int) -> None:
        for topic, status in (
            ("starter", "START"),
            ("data_status", "GREAT"),
            ("output", "GREAT"),
        ):
            for _ in range(self.dice.choice([1] * 5 + [0, 2])):
                fields = {
                    "request_time": time.isoformat(),
                    "status": self.dice.choice(
                        [status] * 10 + ["FAILED", status.lower()]
                    ),
                    "id_location": id_location,
                }
                fields = self.mistyped(fields, 0.02)
                if topic == "output" and isinstance(fields, dict):
                    fields["predictions"] = self.mistyped(self.predictions(), 0)
                    fields["exp_traffic"] = [0.25] * self.dice.choice([98, 98, 97, 200])
                text = self.damaged(json.dumps(fields))
                payload = None if text is None else text.encode()
                if self.chance(0.01):
                    payload = b'{"status": "\xff"}'
                delay_seconds = self.dice.choice(
                    [0, 1] if topic == "starter" else [-1, 1, 1, 9, 120, 121]
                )
                row = make_message(
                    next(self.ids), "stray" if self.chance(0.01) else topic, payload
                )
                row["sent_at"], row["partition_no"] = (
                    time + delay_seconds * SECOND,
                    id_location % 2,
                )
                row["offset_no"] = len(self.tables["topic_messages"]) // 4
                row["id_location"] = None if self.chance(0.1) else id_location
                self.add("topic_messages", row)

    def requests(self) -> None:
        clock, seen = START, []
        for _ in range(240):
            id_location = self.dice.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99])
            clock += self.dice.choice([0, 10, 20, 30, 30, 150]) * MINUTE
            time = clock + self.dice.choice([0, 0, 0.5, 59.999999]) * SECOND
            if self.chance(0.15):
                time -= self.dice.choice([10 * MINUTE, 30 * MINUTE, 40 * HOUR])
            if seen and self.chance(0.3):
                previous_time, id_location = self.dice.choice(
                    [seen[-1], self.dice.choice(seen)]
                )
                time = (
                    previous_time
                    + self.dice.choice([-30, -10, 0, 0, 10, 29, 30]) * MINUTE
                )
            seen.append((time, id_location))
            status = self.dice.choice(["START"] * 30 + [None, "start", " START"])
            requested_location = None if self.chance(0.02) else id_location
            self.add(
                "forecast_requests",
                make_request(next(self.ids), time, requested_location, status),
            )
            self.feeds(time, id_location)
            self.messages(time, id_location)
            for _ in range(self.dice.choice([0, 0, 1, 1, 2])):
                row = forecast(next(self.ids), time, self.predictions(), id_location)
                row["stored_at"] = time + self.dice.choice([0, 0, 10, 30, 600]) * MINUTE
                self.tables["prior_forecasts"].append(row)

    def samples(self) -> None:
        for hour, id_location in itertools.product(
            range(-48, 168), [1, 1, 1, 2, 3, 4, 5, 6, None]
        ):
            if self.chance(0.85):
                time = (
                    START + hour * HOUR + self.dice.choice([0, 0, 30, 59.99]) * MINUTE
                )
                time -= 40 * HOUR * self.chance(0.05)
                row = sample(next(self.ids), time, id_location=id_location)
                self.add("traffic_samples", row | {"request_data": self.speeds()})

    def playback(self) -> None:
        statuses = [200, 200, None, 429, 500, 599, 600, 204, 404]
        feeds = ("air", "traffic", "weather", "Air")
        for request, feed in itertools.product(self.tables["forecast_requests"], feeds):
            for attempt_no in self.dice.sample([0, 1, 1, 2, 3, 4], 4):
                row = request | {"playback_id": -next(self.ids), "feed": feed}
                row["attempt_no"], row["http_status"] = attempt_no, self.dice.choice(
                    statuses
                )
                row["body"] = self.dice.choice([None, "", "{}", "Forlì"])
                self.tables["provider_playback"].append(row)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows in arrival order, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    generator.requests()
    generator.samples()
    generator.playback()
    generator.tables["cities"] = [
        city(2, 1, "Old name"),
        city(3, 2, ' Borgo "Alto", al\nLago ', prov="vd"),
        city(4, 3, "Forgotten"),
        city(5, None),
        city(6, 4, "", prov=None, lat="45,1"),
        city(7, 5, lat="91", lon=" 9e0 "),
        city(8, 6, prov="XY"),
        city(9, 7, prov="XY", lon=None),
        city(10, 1, "New name"),
        city(11, 3, None),
    ]
    return dict(generator.tables)
