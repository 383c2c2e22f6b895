"""Analysis configuration."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Active user criteria, reference date and segmentation parameters.

    Attributes:
        cutoff: sessions starting on or after this date count as recent.
        session_threshold: a user is active if their recent session count exceeds this value.
        as_of: the reference date for age, recency and perk validity.
        clusters: the number of segments to fit.
        starts: the number of independent k-means initializations; the best result is kept.
        seed: the seed for all random operations.
    """

    cutoff: date = date(2023, 1, 4)
    session_threshold: int = 7
    as_of: date = date(2023, 9, 1)
    clusters: int = 5
    starts: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if self.session_threshold < 0:
            raise ValueError("session_threshold must not be negative")
        if self.clusters < 1 or self.starts < 1:
            raise ValueError("clusters and starts must be at least 1")
        if self.seed < 0:
            raise ValueError("seed must not be negative")

    @property
    def activity(self) -> dict[str, object]:
        """The settings that define an active user."""
        return {"cutoff": self.cutoff, "session_threshold": self.session_threshold}


DEFAULT_SETTINGS = Settings()
