"""Tunable parameters of the workload jobs.

Every number that a sports scientist may want to change lives here, so that one
code path serves the defaults and every variant (other zones, sample rates,
window lengths or warm-up rules).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    # Device sample period; intervals longer than this are capped to it.
    sample_period_s: float = 0.1
    # Rolling window lengths, in minutes.
    windows_min: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
    # Squad speed zones (m/s): high speed strictly above hs_ms, sprint strictly above sprint_ms.
    hs_ms: float = 5.5
    sprint_ms: float = 7.0
    # Speeds strictly above this are GPS spikes and count as 0; None keeps them.
    max_speed_ms: float | None = 12.0
    # Plausibility limit (m/min) of the peak and minute reports.
    max_rate: float = 250.0
    # "longest": every window must end at or after the longest window's length,
    # as the classic peak report does; "own": each window needs only its own length.
    warmup: str = "longest"
    # Length (minutes) of the warm-up under "longest"; None means the longest window.
    warmup_min: int | None = None
    # "propagate": a missing value hides every later window of the series;
    # "zero": missing values add nothing.
    nulls: str = "propagate"
    # "any": keep a report row when any metric is below max_rate; "all": only when all are.
    keep: str = "any"
    # Minute buckets are right-closed: (origin, origin + width], ... up to last_edge.
    bucket_origin_s: float = -1.0
    bucket_width_s: float = 60.0
    bucket_last_edge_s: float = 10799.0
    # Bounded work units for skew safety: a series is numbered in blocks of
    # this many source lines and windowed in chunks of this many samples.
    block_lines: int = 1_024
    chunk_rows: int = 100_000

    @property
    def samples_per_minute(self) -> int:
        return int(round(60.0 / self.sample_period_s))

    def window_rows(self, k: int) -> int:
        return k * self.samples_per_minute

    @property
    def longest_rows(self) -> int:
        return self.window_rows(max(self.windows_min))

    @property
    def warmup_rows(self) -> int:
        return self.window_rows(self.warmup_min or max(self.windows_min))

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
# Layout-B feeds and the report keep spikes; only the four-metric peak job removes them.
NO_SPIKE_REMOVAL = DEFAULT.with_(max_speed_ms=None)
