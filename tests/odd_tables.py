"""Generate a small edge-case dataset. All rows, including corrupt ones, are synthetic test data."""

import random
from datetime import datetime, timedelta

from playtrail.schemas import LISTENS, USER_PROFILES
from playtrail.sources.line_archive import format_header_line
from tests.support import format_timestamp, write_tables

USERS = ["hot"] * 5 + [
    "u",
    "u:1",
    "u:10",
    "U",
    "ü5",
    "～",
    "🎵",
    " ",
    "u20",
    "007",
    None,
    "",
]
TRACKS = [f"t{number}" for number in range(9)] + ["T", "é", "～", "🎵", None, ""]
ARTISTS = ["a1", "a1", "a2", "a2", "a3", "a,4", None, ""]
ARTIST_NAMES = ["Ann", "ann ", "ÉCHO", "écho", "Bob", " ", None, ""]
TITLES = [
    *("One", " one", "Two", "Ünï", "～", "🎵", "NULL", "007", "#1", " ", None, ""),
    *(
        '"Quoted"',
        '"open',
        'mid"dle',
        "tab\there",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("🎵" * 500, "x" * 501),
]
COUNTRIES = ["Aland", "Aland", "aland", "Bo, Republic of", "Éire ", "Zed", None, ""]
GAPS_SECONDS = [
    0,
    0,
    1,
    29,
    30,
    180,
    240,
    300,
    301,
    600,
    1199,
    1200,
    1201,
    1800,
    3599,
    3600,
    3601,
]
DELAYS_SECONDS = [
    0,
    0,
    0.5,
    60,
    60,
    900,
    7200,
    50_000,
    86_400,
    86_400.000001,
    300_000,
    -0.000001,
    -500,
]
EDGE_CASE_TIMESTAMPS = [
    *(None, "", " ", "soon", "0000-00-00T00:00:00Z", "2024-02-30T10:00:00Z"),
    *("2024-01-05T10:00:00", "2024-01-05T10:00:00+01:00", "2024-01-05T10:00:00.5Z"),
    *("2024-1-5T10:00:00Z", "2024-01-05 10:00:00Z", "2024-01-05T24:00:00Z"),
    *("2024-01-05T10:00:60Z", "2024-01-05T10:00:00Z\n", " 2024-01-05T10:00:00Z"),
    *("0900-03-01T00:00:00Z", "1582-10-10T12:00:00Z", "9000-12-31T23:59:59Z"),
    *("1969-12-31T23:59:59Z", "1970-01-01T00:00:00Z", "1999-12-31T23:59:59Z"),
    *("2000-01-01T00:00:00Z", "2030-01-01T00:00:00Z", "2030-01-01T00:00:01Z"),
]
EDGE_CASE_LINES = [
    "",
    "  ",
    "\t\t\t\t\t",
    " \t ",
    "lonely",
    '"',
    '""',
    'u\t"',
    "a b c d e f",
    "#\tx",
]

# Start shortly before year, month, leap day and week boundaries, and before a DST transition.
HISTORY_STARTS = [
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 1, 10, 12, 0),
    datetime(2024, 1, 31, 23, 30),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 10, 5, 0),
    datetime(2024, 3, 31, 22, 0),
]
FEED_STARTS = [datetime(2024, 3, 31, 22, 30), datetime(2024, 4, 1, 23, 0)]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    listens = _generate_listens(rng, HISTORY_STARTS, bursts=90)
    return write_tables(
        data_dir,
        listens=[*listens, (None,) * 6, ("",) * 6],
        user_profiles=_generate_profiles(rng, 22),
        listen_feed=_generate_feed(rng, listens),
        profile_updates=_generate_profile_updates(rng, listens),
        listen_lines=_generate_listen_lines(
            rng, LISTENS, _generate_listens(rng, HISTORY_STARTS, bursts=12)
        ),
        profile_lines=_generate_listen_lines(
            rng, USER_PROFILES, _generate_profiles(rng, 25)
        ),
        events=_generate_events(rng),
    )


def _generate_listens(rng, start_times, bursts):
    listens = []
    for _ in range(bursts):
        user = rng.choice(USERS)
        time = rng.choice(start_times)
        for _ in range(rng.choice([1, 2, 5, 12, 30])):
            time += timedelta(seconds=rng.choice(GAPS_SECONDS))
            raw_timestamp = (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.15
                else format_timestamp(time)
            )
            track_fields = map(rng.choice, (ARTISTS, ARTIST_NAMES, TRACKS, TITLES))
            listen = (user, raw_timestamp, *track_fields)
            listens += [listen] * rng.choice([1, 1, 1, 1, 2, 3])
            if rng.random() < 0.1:
                listens.append((*listen[:5], rng.choice(TITLES)))
    rng.shuffle(listens)
    return listens


def _generate_profiles(rng, count):
    users = [*USERS, "quiet"]
    return [
        (rng.choice(users), "x", "n/a", rng.choice(COUNTRIES), "") for _ in range(count)
    ]


def _parse_listen_time(listen, default):
    try:
        return datetime.strptime(listen[1] or "", "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return default


def _generate_feed(rng, history):
    new_listens = _generate_listens(rng, FEED_STARTS, bursts=30) + _generate_listens(
        rng, HISTORY_STARTS, bursts=10
    )
    redelivered_listens = [
        (*listen[:5], rng.choice(TITLES)) for listen in rng.sample(history, 40)
    ]
    listens = new_listens + redelivered_listens
    deliveries = []
    for delivery_id, listen in zip(rng.sample(range(10_000), len(listens)), listens):
        time = _parse_listen_time(listen, datetime.min)
        sent_at = (
            time
            if FEED_STARTS[0] <= time < datetime(2025, 1, 1)
            else rng.choice(FEED_STARTS)
        )
        deliveries.append(
            (
                delivery_id,
                sent_at + timedelta(seconds=rng.choice(DELAYS_SECONDS)),
                *listen,
            )
        )
    return deliveries


def _generate_profile_updates(rng, history):
    """Generate profile updates at or just after listen times, some with tied timestamps."""
    updates = []
    for listen in rng.sample(history, 40):
        time = _parse_listen_time(listen, HISTORY_STARTS[1]) + timedelta(
            microseconds=rng.choice([0, 1])
        )
        for profile in _generate_profiles(rng, rng.choice([1, 1, 3])):
            updates.append((time, rng.random() < 0.25, listen[0], *profile[1:]))
    rng.shuffle(updates)
    return [(update_id - 5, *update) for update_id, update in enumerate(updates)]


def _generate_listen_lines(rng, table, records):
    def format_field(value):
        text = (value or "").translate(dict.fromkeys(map(ord, '\r\n\\"')))
        variants = [text] * 12 + [f'"{text}"', f'"{text}\t\\"x\\""', f'x{text}"']
        return rng.choice(variants)

    raw_lines = [*EDGE_CASE_LINES, format_header_line(table)]
    for record in records:
        fields = [format_field(value) for value in record]
        variants = [fields] * 8 + [
            fields[:3],
            [*fields, "surplus"],
            [*fields[:3], '"open', "t", "x"],
        ]
        raw_lines.append("\t".join(rng.choice(variants)))
    rng.shuffle(raw_lines)
    files = {
        "a.tsv": raw_lines[:10],
        "_b c=%.tsv": raw_lines[10:],
        "only-header.tsv": [],
    }
    lines = [
        (file_name, line_number, text)
        for file_name, body in files.items()
        for line_number, text in enumerate([format_header_line(table), *body], start=1)
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_events(rng):
    events = [(1, None, HISTORY_STARTS[0]), (1, 7, None)]
    for user in (-1, 0, 7, 10):
        for time in (datetime(1969, 12, 31, 6), datetime(2024, 3, 9, 12)):
            for _ in range(15):
                time += timedelta(
                    seconds=rng.choice([0, 0.4, 21_599.7, 21_600, 21_600.6])
                )
                events.append((rng.randrange(50), user, time))
    return events
