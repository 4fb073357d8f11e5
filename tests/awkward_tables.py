"""Small synthetic hospital tables with far more data quality issues than real data.

The log is skewed: one case holds over a third of the rows, including many duplicates of one event. The data covers
nulls, ties, reversed timestamps, blank and padded names, rounding ties, DST transitions and year boundaries.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

JOURNEYS = (
    ("check-in", "triage", "doctor", "going home"),
    ("check-in", "triage", "chest x-ray", "doctor", "going home"),
    (
        "check-in",
        "triage",
        "i.v. drip",
        "ecg, resting",
        "i.v. drip",
        "ecg, resting",
        "doctor",
    ),
    ("hiv test",),
)
EDGE_CASE_NAMES = (
    "",
    "  ",
    "NA",
    "shivering check",
    'cut, 2" deep; left',
    "two\nlines",
    "back\\slash",
    "Осмотр",
    "🧸",
)
PADDING = ("", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}")
DAYS = (
    date(2020, 12, 31),
    date(2021, 1, 2),
    date(2021, 3, 14),
    date(2021, 3, 17),
    date(2021, 7, 5),
    date(2021, 11, 7),
)
GAP_SECONDS = (-600, 0, 0, 0.3, 0.9, 300, 300, 1234.5, 3600, 3601, 9000)
LENGTH_SECONDS = (-120, 0, 300, 300, 754.25, 3600, 7200)
INVALID_TIMESTAMPS = (
    None,
    "",
    "NA",
    "pending",
    "10:30:00",
    "2021-02-30T10:00:00Z",
    "2021-03-04T24:00:00",
    "2021-03-04T09:15",
)


def _generate_journey(
    rng: random.Random, case_id: str, activities, start: datetime
) -> list[tuple]:
    events = []
    for activity in activities:
        end = start + timedelta(seconds=rng.choice(LENGTH_SECONDS))
        activity = (
            rng.choice(EDGE_CASE_NAMES)
            if rng.random() < 0.06
            else rng.choice((activity, activity, activity.title()))
        )
        events.append(
            (case_id, rng.choice(PADDING) + activity + rng.choice(PADDING), start, end)
        )
        start = max(start, end + timedelta(seconds=rng.choice(GAP_SECONDS)))
    return events


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime.combine(rng.choice(DAYS), datetime.min.time()) + timedelta(
        minutes=30 * rng.randrange(48)
    )


def _inject_nulls(rng: random.Random, record: tuple) -> tuple:
    return tuple(None if rng.random() < 0.015 else value for value in record)


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    activities = sorted({activity for journey in JOURNEYS for activity in journey})
    events = _generate_journey(
        rng, "walk-in", rng.choices(activities, k=230), datetime(2021, 3, 10)
    )
    events += [events[100]] * 50
    for case_id in ("", " c1", "C1", *(f"c{i}" for i in range(100))):
        events += _generate_journey(
            rng, case_id, rng.choice(JOURNEYS), _random_timestamp(rng)
        )
    events = [_inject_nulls(rng, event) for event in events]
    rng.shuffle(events)
    return [(seq, *event) for seq, event in enumerate(events)]


def _format_raw_timestamp(rng: random.Random, timestamp: datetime | None) -> str | None:
    if timestamp is None or rng.random() < 0.03:
        return rng.choice(INVALID_TIMESTAMPS)
    offset_minutes, tz_suffix = rng.choice(
        ((0, "Z"), (0, ""), (0, "+00:00"), (330, "+05:30"), (-210, "-03:30"))
    )
    return (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        rng.choice("T ")
    ) + tz_suffix


def _generate_raw_rows(rng: random.Random, log_rows: list[tuple]) -> list[tuple]:
    records = [
        (
            _format_raw_timestamp(rng, start),
            _format_raw_timestamp(rng, end),
            "P0",
            "N/A" if seq % 41 == 0 else case_id,
            "00000",
            activity,
            None,
        )
        for seq, case_id, activity, start, end in log_rows
    ]
    return [
        (row_id, *record) for row_id, record in enumerate(records + [records[7]] * 40)
    ]


def _generate_export_lines(raw_rows: list[tuple]) -> list[tuple]:
    headers = {
        "plain.csv": "START;STOP;ENCOUNTER;DESCRIPTION",
        "marked.csv": '\N{ZERO WIDTH NO-BREAK SPACE}"START"; STOP ;" ENCOUNTER";DESCRIPTION',
        "no_stop.csv": "START;stop;ENCOUNTER;DESCRIPTION",
    }
    lines = list(headers.items())
    for row_id, start, stop, _, encounter, _, description, _ in raw_rows:
        values = [
            (value or "").replace("\n", " ")
            for value in (start, stop, encounter, description)
        ]
        if row_id % 2:
            values = ['"{}"'.format(value.replace('"', '""')) for value in values]
        text = ";".join(values)
        lines.append(
            (
                list(headers)[row_id % 3],
                {0: "", 1: text[:-9], 2: text + ";x"}.get(row_id % 37, text),
            )
        )
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_updates(rng: random.Random, log_rows: list[tuple]) -> list[tuple]:
    updates = []
    for update_id in range(200):
        seq = (
            5
            if update_id % 3 == 0
            else rng.randrange(len(log_rows) - 60, len(log_rows) + 25)
        )
        event = _generate_journey(
            rng,
            rng.choice(("new", rng.choice(log_rows)[1])),
            ["doctor"],
            _random_timestamp(rng),
        )[0]
        updates.append(
            (
                update_id,
                seq,
                _random_timestamp(rng),
                rng.random() < 0.3,
                *_inject_nulls(rng, event),
            )
        )
    return updates + rng.sample(updates, 20)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    log_rows = _generate_log_rows(rng)
    raw_rows = _generate_raw_rows(rng, log_rows)
    procedure_lists = [
        None,
        [],
        [None],
        ["unheard of"],
        *([row[2] for row in rng.sample(log_rows, i % 9)] for i in range(60)),
    ]
    requests = [
        (request_id, _random_timestamp(rng), procedures)
        for request_id, procedures in enumerate(procedure_lists)
    ]
    estimate_values = (None, float("nan"), float("inf"), -1.0, 0.0, 30.0, 95.5, 400.0)
    estimates = [
        (
            i,
            rng.choice(log_rows)[1],
            rng.choice(("nurse", "Nurse")),
            _random_timestamp(rng),
            rng.choice(estimate_values),
        )
        for i in range(300)
    ]
    edges = [
        (f"pathway {i}", *edge, rng.choice((None, 5, 60)))
        for i, journey in enumerate(JOURNEYS + (("unused", "doctor"), ()))
        for edge in zip((None, *journey), (*journey, None))
    ]
    terms = ("x-ray", "i.v.", "c", "check", '2"', "🧸", "c", ".*", "осм")
    return {
        "journey_log": log_rows,
        "raw_procedures": raw_rows,
        "export_lines": _generate_export_lines(raw_rows),
        "journey_updates": _generate_updates(rng, log_rows),
        "procedure_requests": requests + [requests[9]] * 30,
        "stay_estimates": estimates + estimates[:10],
        "pathway_edges": [(edge_id, *edge) for edge_id, edge in enumerate(edges)],
        "site_rules": [
            (rule_id, term, f"team {rule_id % 4}") for rule_id, term in enumerate(terms)
        ][::-1],
        "site_calendar": [(DAYS[1], "Drill")] * 2
        + [(DAYS[1], "drill"), (DAYS[2], None), (DAYS[3], "ordinary")],
    }
