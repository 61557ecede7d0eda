"""Configurable thresholds for the marketplace jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from starwright.functions.times import STANDARD_FORMAT


def _config_field(default: float | str, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class TuningConfig:
    """Settings that jobs accept through their ``tuning`` argument. Each field also has a command-line option.

    Amounts are right-skewed, so the IQR multiplier is twice the usual value and the isolation forest flags only 2%.
    """

    first_year: int = _config_field(2016, "orders bought before this year are untimely")
    last_year: int = _config_field(2018, "orders bought after this year are untimely")
    allow_future: bool = _config_field(
        False, "no order is untimely for being bought too late"
    )
    date_format: str = _config_field(
        STANDARD_FORMAT, "the Spark pattern in which cleaned order times are written"
    )
    infer_dates: bool = _config_field(
        False, "cleaning infers the format of each time column"
    )
    more_date_formats: str = _config_field(
        "", "further date formats to infer from, separated by |, such as dd.MM.yyyy"
    )
    history_end_year: int = _config_field(
        2018, "models that are fitted once learn from shipping limits before this year"
    )
    fence_multiplier: float = _config_field(
        3.0, "how many interquartile ranges the fences lie beyond the quartiles"
    )
    z_threshold: float = _config_field(
        3.0, "the z-score above which an amount is an outlier"
    )
    modified_z_threshold: float = _config_field(
        3.5, "the modified z-score above which an amount is an outlier"
    )
    forest_contamination: float = _config_field(
        0.02, "the share of items that the isolation forest flags"
    )
    local_contamination: float = _config_field(
        0.05, "the share of items that the local outlier factor flags"
    )
    neighbour_count: int = _config_field(
        20, "the neighbours that the local outlier factor compares an item with"
    )
    min_votes: int = _config_field(2, "how many methods must agree on an outlier")
    winsor_low: float = _config_field(
        0.01, "the quantile to which low amounts of outliers are raised"
    )
    winsor_high: float = _config_field(
        0.99, "the quantile to which high amounts of outliers are lowered"
    )
    similarity_cutoff: float = _config_field(
        0.8, "the similarity from which an unknown category counts as misspelt"
    )

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not lie after last_year")
        if not 0 <= self.winsor_low <= self.winsor_high <= 1:
            raise ValueError(
                "winsor_low and winsor_high must be ascending and between 0 and 1"
            )
        ratios = (
            self.forest_contamination,
            self.local_contamination,
            self.similarity_cutoff,
        )
        if (
            not all(0 < ratio <= 1 for ratio in ratios)
            or min(self.min_votes, self.neighbour_count) < 1
        ):
            raise ValueError("Shares must lie in (0, 1], and counts must be at least 1")

    @property
    def added_date_formats(self) -> list[str]:
        """The individual patterns in the pipe-delimited ``more_date_formats``."""
        return [pattern for pattern in self.more_date_formats.split("|") if pattern]


DEFAULT_TUNING = TuningConfig()
STRICT_TUNING = TuningConfig(
    first_year=2017,
    fence_multiplier=1.5,
    modified_z_threshold=3.0,
    forest_contamination=0.05,
    min_votes=1,
    winsor_low=0.05,
    winsor_high=0.95,
)
LENIENT_TUNING = TuningConfig(
    first_year=2014,
    last_year=2020,
    fence_multiplier=4.5,
    modified_z_threshold=5.0,
    forest_contamination=0.01,
    min_votes=3,
    winsor_low=0.005,
    winsor_high=0.995,
)
