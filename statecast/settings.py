"""Run settings and the fixed vocabulary of the engagement model.

Everything that changes the answer of a run is a field of :class:`PanelSettings`;
the defaults are the monthly, two-period-ahead workload.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Engagement states and their fixed integer codes. Codes never depend on the data,
# so a probability vector is always indexed [active, dormant, inactive].
STATES = ("active", "dormant", "inactive")
STATE_CODES = {"active": 0, "dormant": 1, "inactive": 2}
K = len(STATES)

# Description text of the shop's test item; lines carrying exactly this text are removed.
TEST_ITEM_DESCRIPTION = "This is a test product."

# Period lengths: month, two months, week, two weeks.
FREQUENCIES = ("M", "2M", "W", "2W")

# Periods without a purchase after which a customer counts as dormant, per frequency
# (one year in each unit).
DORMANCY_PERIODS = {"M": 12, "2M": 6, "W": 52, "2W": 26}

# Full feature set of the transition and value models, in model-input order.
FULL_FEATURES = (
    "value_per_unit",
    "value_per_invoice",
    "units_per_invoice",
    "invoices",
    "trailing_mean",
    "trailing_active",
    "trailing_stddev",
    "recency",
)
# Reduced set: the full set without the three trailing-window features.
REDUCED_FEATURES = ("value_per_unit", "value_per_invoice", "units_per_invoice", "invoices", "recency")
TRAILING_FEATURES = ("trailing_mean", "trailing_active", "trailing_stddev")

# Clip used by the log-loss: machine epsilon of a double.
LOG_LOSS_EPS = 2.0 ** -52


class InvalidFrequency(ValueError):
    """Raised for a period length other than M, 2M, W or 2W."""


def check_freq(freq: str) -> str:
    if freq not in FREQUENCIES:
        raise InvalidFrequency(f"unknown frequency {freq!r}; expected one of {', '.join(FREQUENCIES)}")
    return freq


@dataclass(frozen=True)
class PanelSettings:
    """Settings of one panel build and forecast run."""

    freq: str = "M"
    horizon: int = 2
    lookback: int = 2
    train_ratio: float = 0.8
    log_value: bool = True
    outlier_quantile: float = 0.975
    test_mode: bool = False
    test_entities: int = 100
    half_sample: bool = False
    sample_fraction: float = 0.5
    seed: int = 42
    #: Periods without a purchase after which a customer is dormant; one year if not given.
    dormant_after: int | None = None
    #: Lines with exactly this description are left out.
    excluded_item: str = TEST_ITEM_DESCRIPTION

    def __post_init__(self):
        check_freq(self.freq)
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1")
        if self.lookback < 1:
            raise ValueError("lookback must be at least 1")
        if not 0.0 <= self.train_ratio <= 1.0:
            raise ValueError("train_ratio must lie in [0, 1]")
        if not 0.0 <= self.outlier_quantile <= 1.0:
            raise ValueError("outlier_quantile must lie in [0, 1]")

    @property
    def dormancy(self) -> int:
        return DORMANCY_PERIODS[self.freq] if self.dormant_after is None else self.dormant_after

    def with_(self, **changes) -> "PanelSettings":
        return replace(self, **changes)


@dataclass(frozen=True)
class BoostSettings:
    """Gradient-boosted tree settings shared by the transition classifier and the value regressors."""

    max_iter: int = 100
    max_depth: int = 3
    step_size: float = 0.1
    seed: int = 42
    balanced: bool = True
