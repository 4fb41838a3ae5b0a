"""Constants and settings shared by the forecast and lookup jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Last year that future months are generated for.
HORIZON_YEAR = 2040

# Magnitude at or above which a month counts as a positive label.
LABEL_MAGNITUDE = 4.0

# Store cell names: column family "s" with one qualifier per measure.
CELL_COUNT = "s:quake_count"
CELL_MAG = "s:max_mag"
CELL_LABEL = "s:label_quake_ge_4"
CELL_PROB = "s:pred_prob_ge_4"
CELL_COLUMNS = (CELL_COUNT, CELL_MAG, CELL_LABEL, CELL_PROB)

# Year bounds of the two search forms (text front end, typed front end).
TEXT_YEAR_BOUNDS = (1900, 2040)
TYPED_YEAR_BOUNDS = (1900, 2100)

# The six columns of a monthly panel, in table order.
PANEL_COLUMNS = ("state", "year", "month", "quake_count", "max_mag", "label_quake_ge_4")


@dataclass(frozen=True)
class ModelSettings:
    """Logistic-regression settings of the forecast.

    Only ``max_iter`` and ``reg_param`` were chosen for the forecast; the
    rest are MLlib's defaults, written out so a library upgrade cannot
    silently change the model.
    """

    max_iter: int = 50
    reg_param: float = 0.01
    elastic_net_param: float = 0.0
    tol: float = 1e-6
    fit_intercept: bool = True
    standardization: bool = True
    threshold: float = 0.5


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split: a share of rows for training and the seed."""

    train_percent: int = 80
    seed: int = 42
