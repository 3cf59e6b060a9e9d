"""Default chart parameters and input validation thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Default chart: the top 10 songs in the 50 longest sessions, using a 20-minute inactivity gap.
SESSION_GAP_SECONDS = 20 * 60
TOP_SESSIONS = 50
TOP_SONGS = 10

# Listen validation: timestamp range (midnight UTC, inclusive) and maximum track name length.
EARLIEST_LISTEN = date(2000, 1, 1)
LATEST_LISTEN = date(2030, 1, 1)
MAX_TRACK_NAME_LENGTH = 500

# A listen is late if it arrives more than one day after its event time.
MAX_DELAY_SECONDS = 24 * 60 * 60

# Models train on listens before this date; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2024, 3, 1)


@dataclass(frozen=True)
class ChartRules:
    """Chart parameters: the session inactivity gap and the top-N limits for sessions and songs."""

    gap_seconds: int = SESSION_GAP_SECONDS
    top_sessions: int = TOP_SESSIONS
    top_songs: int = TOP_SONGS

    def __post_init__(self) -> None:
        if self.gap_seconds < 0:
            raise ValueError("gap_seconds must not be negative")
        if self.top_sessions < 1 or self.top_songs < 1:
            raise ValueError("top_sessions and top_songs must be at least 1")


DEFAULT_CHART_CONFIG = ChartRules()
