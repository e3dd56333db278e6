"""Shared constants of the panel model: column roles, horizons and quantiles."""

from __future__ import annotations

from dataclasses import dataclass, field

# Quantile levels of every forecast, lowest first; 0.5 is the point forecast.
QUANTILES: tuple[float, ...] = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
POINT_QUANTILE = 0.5

# Sample shape: closes of history before the first forecast step, and steps forecast.
CONTEXT_LENGTH = 30
PREDICTION_LENGTH = 5

# The benchmark index symbol that every backtest run forecasts besides its universe.
BENCHMARK = "^QIX"

# Trailing history of the turbulence index, in calendar dates.
TURBULENCE_PERIOD = 252

# Indicator columns of the feature table, in output order.
INDICATOR_COLUMNS: tuple[str, ...] = (
    "macd",
    "boll_ub",
    "boll_lb",
    "rsi_30",
    "cci_30",
    "dx_30",
    "close_30_sma",
    "close_60_sma",
)

# Real covariates scaled for a forecaster (all feature columns but keys and the target).
COVARIATE_COLUMNS: tuple[str, ...] = (
    "open",
    "high",
    "low",
    "volume",
    "macd",
    "boll_ub",
    "boll_lb",
    "rsi_30",
    "cci_30",
    "dx_30",
    "close_30_sma",
    "close_60_sma",
    "turbulence",
)

# Names of the metrics written by the training loop, as they appear in the log,
# mapped to the history column each becomes.
TRAINING_METRICS: dict[str, str] = {
    "train_loss_epoch": "train_loss",
    "val_loss": "val_loss",
    "train_mae_epoch": "train_mae",
    "val_mae": "val_mae",
    "train_mape_epoch": "train_mape",
    "val_mape": "val_mape",
    "lr-Adam": "lr",
}
HISTORY_COLUMNS: tuple[str, ...] = tuple(TRAINING_METRICS.values())


@dataclass(frozen=True)
class PanelSpec:
    """Column roles of a panel table: series key, time column and target."""

    key: str = "ticker"
    time: str = "trade_date"
    target: str = "close"
    covariates: tuple[str, ...] = field(default=COVARIATE_COLUMNS)
    context_length: int = CONTEXT_LENGTH
    prediction_length: int = PREDICTION_LENGTH
    quantiles: tuple[float, ...] = QUANTILES


DEFAULT_SPEC = PanelSpec()
