"""Generate a seeded test snapshot. All data is synthetic, and many string values are deliberately malformed.

Timestamps fall within a second of a ten-minute boundary, so gaps often land exactly on or next to a threshold. The
data is skewed: one user and one episode each account for a third of the rows. Dates are non-contiguous and cross
week and month boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from earshot.schemas import BRONZE_EPISODES, BRONZE_EVENTS, BRONZE_USERS, TableSpec
from earshot.sources.feeds import EVENT_FIELDS

HISTORY_DAYS = (
    "2025-04-13",
    "2025-04-20",
    "2025-04-21",
    "2025-04-30",
    "2025-05-01",
    "2025-05-02",
    "2025-05-08",
)
DELIVERY_DAYS = ("2025-05-01", "2025-05-09", "2025-05-10")

DIRTY_EVENT_TYPES = (None, "", "PLAY", " pause ", "skip", "plаy")
DIRTY_USER_IDS = (None, "", "USR_2", " usr_3", "stranger", "ü𝄞")
DIRTY_EPISODE_IDS = (None, "", "EPI_2", "epi_3 ", "unlisted")
DIRTY_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-4-20T1:2:3",
    "2025-04-20T24:00:00",
    "2000-01-01T00:00:00",
)
DIRTY_TIMESTAMP_FORMATS = (
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S",
    " %Y-%m-%dT%H:%M:%S.250Z ",
)
DIRTY_NUMBERS = (
    None,
    "",
    "0",
    "-5",
    "12.0",
    " 007\t",
    "+40",
    "long",
    "2147483647",
    "2147483648",
)
DIRTY_DATES = (None, "", "2025-02-30", "20.04.2025", "2025-4-1", " 2025-04-01")
DIRTY_JSON_LINES = (
    "",
    "  ",
    "not json",
    '{"event_type": "play", "user_id"',
    "[1, 2]",
    "7",
    "{}",
    '{"a": 1} and more',
)


class _SampleDataGenerator:
    def __init__(self) -> None:
        self.random = Random(7)

    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.04
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def skewed(self, prefix: str, count: int) -> str:
        return f"{prefix}_{1 if self.random.random() < 1 / 3 else self.random.randint(2, count)}"

    def visit(self, days: Sequence[str]) -> Iterator[tuple[datetime, list]]:
        """Yield (true event time, raw fields) for a few events from one user, mostly on one episode."""
        rng = self.random
        user_id = self.skewed("usr", 60)
        episode_id = self.skewed("epi", 40)
        base_ts = datetime.fromisoformat(rng.choice(days)) + timedelta(
            minutes=10 * rng.randrange(144)
        )
        for event_type in (
            "play",
            *rng.choices(
                ("play", "pause", "seek", "complete", "complete"), k=rng.randrange(4)
            ),
        ):
            event_ts = base_ts + timedelta(seconds=rng.choice((0, 0, 1)))
            raw_ts = event_ts.strftime(
                self.mostly("%Y-%m-%dT%H:%M:%S", DIRTY_TIMESTAMP_FORMATS)
            )
            fields = (
                event_type,
                user_id,
                episode_id,
                raw_ts,
                str(300 * rng.randint(1, 8)),
            )
            dirty_values = (
                DIRTY_EVENT_TYPES,
                DIRTY_USER_IDS,
                DIRTY_EPISODE_IDS,
                DIRTY_TIMESTAMPS,
                DIRTY_NUMBERS,
            )
            yield event_ts, [
                self.mostly(*choice, probability)
                for *choice, probability in zip(
                    fields, dirty_values, (0.04,) * 4 + (0.3,)
                )
            ]
            base_ts += timedelta(minutes=rng.choice((0, 0, 10, 30, 30, 60, 360)))

    def events(self, num_visits: int) -> list[list]:
        rows = []
        for event_ts, fields in (
            event for _ in range(num_visits) for event in self.visit(HISTORY_DAYS)
        ):
            for copy_index in range(self.mostly(1, (2, 2, 3, 40), 0.05)):
                delay = timedelta(days=self.mostly(1, (-1, 2, 3, 20), 0.2))
                ingest_ts = (event_ts + delay).replace(
                    hour=0, minute=0, second=0, microsecond=self.mostly(0, (1,), 0.5)
                )
                duration = self.mostly(
                    fields[4], DIRTY_NUMBERS, 0.5 if copy_index else 0
                )
                rows.append(
                    [
                        *fields[:4],
                        duration,
                        f"{ingest_ts:%m%d}-{self.random.choice('ab')}.json",
                        ingest_ts,
                    ]
                )
        return rows

    def user(self) -> list:
        signup_date = self.mostly(
            f"2025-04-{self.random.randint(1, 25):02d}", DIRTY_DATES, 0.2
        )
        country = self.mostly(
            self.random.choice(("DE", "US", "NA")), (None, "de", " US", "??"), 0.2
        )
        return [
            self.mostly(f"usr_{self.random.randint(1, 55)}", (None, "USR_4", "")),
            signup_date,
            country,
        ]

    def episode(self) -> list:
        number = self.random.randint(1, 37)
        title = self.mostly(
            f"Part {number % 9}", (None, " padded ", 'Say "hi", then go', "Füße 𝄞"), 0.3
        )
        release_date = self.mostly(f"2025-04-{number % 28 + 1:02d}", DIRTY_DATES, 0.2)
        duration = self.mostly(str(600 * (number % 4 + 1)), DIRTY_NUMBERS, 0.2)
        ids = (
            self.mostly(f"epi_{number}", (None, "EPI_5")),
            self.mostly(f"pod_{number % 12}", (None,)),
        )
        return [*ids, title, release_date, duration]

    def loaded(self, records: list[list]) -> list[list]:
        ingest_times = [
            datetime.fromisoformat(day) + timedelta(hours=hour)
            for day in HISTORY_DAYS
            for hour in (0, 12)
        ]
        return [
            [*record, "export.csv", self.random.choice(ingest_times)]
            for record in records
        ]

    def log_lines(self, num_visits: int, history: list[list]) -> list[tuple]:
        new_events = [
            fields for _ in range(num_visits) for _, fields in self.visit(DELIVERY_DAYS)
        ]
        redelivered_events = [
            [*row[:4], self.mostly(row[4], DIRTY_NUMBERS, 0.5)] for row in history[::40]
        ]
        lines = []
        for fields in new_events + redelivered_events:
            payload = dict(zip(EVENT_FIELDS, fields)) | self.mostly(
                {}, ({"app": {"v": [1]}}, {"offline": True}), 0.1
            )
            if fields[4] and fields[4].isdigit():
                payload["duration"] = self.mostly(
                    int(fields[4]), (fields[4], 1.5, {"s": 3}), 0.2
                )
            shuffled = dict(self.random.sample(list(payload.items()), len(payload)))
            lines.append(
                self.mostly(
                    json.dumps(shuffled, separators=(",", ":")), DIRTY_JSON_LINES
                )
            )
        file_names = ("a.json", "b c+d%.json", "_e=f.json", "g.json")
        return [
            (self.random.choice(file_names), 3 * i, line)
            for i, line in enumerate(lines)
        ]

    def csv_lines(self, spec: TableSpec, records: list[list]) -> list[tuple]:
        def quote_field(value: str | None) -> str:
            return "" if value is None else '"' + value.replace('"', '\\"') + '"'

        rows, columns = [], spec.columns[:-2]
        files = (
            ("x.csv", columns, records[::2]),
            ("y.csv", ["note", *columns[::-1]], records[1::2]),
        )
        for file_name, header, file_records in files:
            lines = [" ", ",".join(header)] if file_records else []
            for record in file_records:
                fields = [
                    quote_field(dict(zip(columns, record)).get(column, "n/a"))
                    for column in header
                ]
                lines.append(
                    ",".join(
                        self.mostly(
                            fields, ([], fields[:-1], [*fields, "surplus"]), 0.15
                        )
                    )
                )
            rows += [(file_name, line_no, line) for line_no, line in enumerate(lines)]
        return rows


def write_snapshot(snapshot_dir: Path, size: int = 100) -> str:
    """Write the six snapshot tables, with about ``size`` user records and thirty times as many events."""

    def write_table(
        name: str, columns: Sequence[str], rows: Sequence[Sequence]
    ) -> None:
        types = {"_ingest_ts": pa.timestamp("us", "UTC"), "line_no": pa.int64()}
        schema = pa.schema(
            (column, types.get(column, pa.string())) for column in columns
        )
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        pq.write_table(table, snapshot_dir / f"{name}.parquet")

    generator = _SampleDataGenerator()
    archive_columns = ("file_name", "line_no", "line_text")
    history = generator.events(8 * size)
    write_table("raw_events", BRONZE_EVENTS.columns, history)
    write_table(
        "raw_users",
        BRONZE_USERS.columns,
        generator.loaded([generator.user() for _ in range(size)]),
    )
    write_table(
        "raw_episodes",
        BRONZE_EPISODES.columns,
        generator.loaded([generator.episode() for _ in range(size)]),
    )
    write_table(
        "event_log_lines", archive_columns, generator.log_lines(2 * size, history)
    )
    write_table(
        "user_csv_lines",
        archive_columns,
        generator.csv_lines(BRONZE_USERS, [generator.user() for _ in range(size // 2)]),
    )
    write_table(
        "episode_csv_lines",
        archive_columns,
        generator.csv_lines(
            BRONZE_EPISODES, [generator.episode() for _ in range(size // 3)]
        ),
    )
    return str(snapshot_dir)
