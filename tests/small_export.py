"""A synthetic export that passes all data quality checks, with a chart that can be verified by hand."""

from playtrail.settings import ChartRules
from tests.support import raw_listen, raw_profile

CHART_RULES = ChartRules(top_sessions=2, top_songs=3)

LISTENS = [
    *(raw_listen("ann", 1200 * step, track) for step, track in enumerate("abca")),
    *(raw_listen("bob", 60 * step, track) for step, track in enumerate("abda")),
    *(raw_listen("cat", 60 * step, "loop") for step in range(9)),
]
PROFILES = [
    raw_profile("ann", "Peru"),
    raw_profile("bob", "Chile"),
    raw_profile("cat", "Cuba"),
]

EXPECTED_CHART_LINES = [
    "track_id\ttrack_name\tplays\tdistinct_users\tcountries",
    "a\tSong a\t4\t2\tChile,Peru",
    "b\tSong b\t2\t2\tChile,Peru",
    "c\tSong c\t1\t1\tPeru",
]
