"""Defaults of the chart job.  Every operator takes these as arguments."""

from __future__ import annotations

from dataclasses import dataclass, field

# Chart regions kept by the job and the market code each one becomes.
REGION_TO_MARKET: dict[str, str] = {
    "Germany": "DE",
    "United Kingdom": "UK",
    "Brazil": "BR",
}

# Market codes in display order; live feeds take markets in this order.
MARKETS: tuple[str, ...] = ("DE", "UK", "BR")

# Clip ranges applied after numeric parsing: (low, high); None means open.
CHART_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "rank": (1.0, 200.0),
    "streams": (0.0, None),
}

AUDIO_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "danceability": (0.0, 1.0),
    "energy": (0.0, 1.0),
    "acousticness": (0.0, 1.0),
    "valence": (0.0, 1.0),
    "speechiness": (0.0, 1.0),
    "instrumentalness": (0.0, 1.0),
    "liveness": (0.0, 1.0),
    "tempo": (30.0, 250.0),
    "popularity": (0.0, 100.0),
}

# The eight audio features of the correlation matrix, in display order.
CORRELATION_FEATURES: tuple[str, ...] = (
    "energy",
    "danceability",
    "valence",
    "tempo",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
)

OTHER = "Other"


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the per-entry success score (maximum 99.875)."""

    rank: float = 0.125  # per rank step below 200: 0.25 * (200 - rank) / 2
    streams: float = 15.0  # 0.15 * 100 * normalised log streams
    danceability: float = 15.0
    energy: float = 15.0
    followers: float = 20.0  # 0.20 * 100 * normalised log followers
    top10: float = 10.0


@dataclass(frozen=True)
class PotentialWeights:
    """Weights of the market potential score of a genre KPI row."""

    share: float = 0.4
    success: float = 0.3
    growth: float = 0.3
    growth_cap: float = 200.0


@dataclass(frozen=True)
class JobConfig:
    """Arguments of one chart ETL run."""

    first_year: int = 2017
    last_year: int = 2021
    base_year: int = 2017
    region_to_market: dict[str, str] = field(default_factory=lambda: dict(REGION_TO_MARKET))
    success_cutoff: float = 65.0
    min_high_potential_streams: float = 1000.0
    latest_years: int = 2
    score_weights: ScoreWeights = ScoreWeights()
    potential_weights: PotentialWeights = PotentialWeights()
