"""Column names, keys and the feature vector layout shared by all jobs.

A *receipt* is one voucher received by one user. Its *anchor* is that user and the receipt
date, and *lag* ``n`` is the day ``n`` days before the anchor date. Rows that share a receipt key
are duplicates.
"""

from collections.abc import Sequence
from typing import NamedTuple

SEED = 1

RECEIPT_KEY = [
    "userid",
    "promotionid_received",
    "voucher_code_received",
    "voucher_received_time",
]
RECEIPT_COLUMNS = [*RECEIPT_KEY, "voucher_received_date"]
ANCHOR_KEY = ["userid", "anchor_date"]
LAG_KEY = [*ANCHOR_KEY, "lag_days"]

LAGS = range(31)
EVENTS = ["add_to_cart", "like_item", "search", "view_item", "view_shop"]

# The five prediction targets and their label columns.
LABEL_BY_TARGET = {
    "voucher": "used",
    "repur15": "repurchase_15",
    "repur30": "repurchase_30",
    "repur60": "repurchase_60",
    "repur90": "repurchase_90",
}
TARGETS = list(LABEL_BY_TARGET)
LABELS = list(LABEL_BY_TARGET.values())
RARE_TARGETS = ["voucher", "repur15"]
REPURCHASE_DAYS = [15, 30, 60, 90]

PROFILE_FEATURES = [
    "is_seller",
    "gender",
    "birthday_epoch",
    "phone_verified",
    "email_verified",
]
TERM_FEATURES = ["discount", "max_value"]
ACTIVITY_FEATURES = [f"active_{lag}" for lag in LAGS]
EVENT_FEATURES = [f"{event}_{lag}" for lag in LAGS for event in EVENTS]
STATIC_FEATURES = PROFILE_FEATURES + TERM_FEATURES
SPEND_FEATURES = ["total_price", "promotion_orders"]
TAIL_FEATURES = [*SPEND_FEATURES, "received_epoch"]
FEATURES = STATIC_FEATURES + ACTIVITY_FEATURES + EVENT_FEATURES + TAIL_FEATURES
# Features grouped by source table.
FEATURE_GROUPS = {
    "profile": PROFILE_FEATURES,
    "terms": TERM_FEATURES,
    "activity": ACTIVITY_FEATURES,
    "events": EVENT_FEATURES,
    "spend": SPEND_FEATURES,
}

# Feature table and model metadata key: whether spend includes only orders before the receipt.
EARLIER_ORDERS = "earlier_orders"
# Feature table and model metadata key: the extra features in use.
EXTRA_FEATURES = "additions"
# Tables whose extra numeric columns can be used as features.
EXTENSIBLE_TABLES = PROFILES, TERMS = "user_profiles", "voucher_mechanics"


class ExtraFeature(NamedTuple):
    """An extra column of an extensible table, with its data type and feature name."""

    table: str
    column: str
    type: str
    name: str


def static_feature_names(extra_features: Sequence[ExtraFeature] = ()) -> list[str]:
    """Return the profile and then the promotion feature names, each followed by its extra features."""
    profile_extras, term_extras = (
        [f.name for f in extra_features if f.table == table]
        for table in EXTENSIBLE_TABLES
    )
    return PROFILE_FEATURES + profile_extras + TERM_FEATURES + term_extras


def feature_names(extra_features: Sequence[ExtraFeature] = ()) -> list[str]:
    """Return all feature names in feature vector order."""
    return static_feature_names(extra_features) + FEATURES[len(STATIC_FEATURES) :]


def feature_indices(names: list[str]) -> list[int]:
    """Return the zero-based indices of the named features in the ``features`` array."""
    return [FEATURES.index(name) for name in names]


DAILY_INDICES = feature_indices(ACTIVITY_FEATURES + EVENT_FEATURES)
# Extra features precede the daily features, so offsets from the end of the vector are stable.
DAILY_SLICE = slice(DAILY_INDICES[0] - len(FEATURES), -len(TAIL_FEATURES))

# Tabular models use the time-invariant features and two principal components of the daily ones.
PCA_COMPONENTS = 2
REDUCED_WIDTH = len(STATIC_FEATURES + TAIL_FEATURES) + PCA_COMPONENTS

# The sequence model uses one timestep per day, oldest first, repeating the time-invariant features.
_INDICES_BY_DAY = [
    feature_indices([f"active_{n}", *(f"{event}_{n}" for event in EVENTS)])
    for n in reversed(LAGS)
]
TIMESTEP_WIDTH = len(_INDICES_BY_DAY[0] + STATIC_FEATURES + TAIL_FEATURES)


def time_invariant_indices(width: int) -> list[int]:
    """Return the indices of the time-invariant features in a feature vector of this width."""
    return [*range(width + DAILY_SLICE.start), *range(width + DAILY_SLICE.stop, width)]


def timestep_indices(width: int) -> list[list[int]]:
    """Return the indices of each sequence model timestep in a feature vector of this width."""
    return [
        [i + width - len(FEATURES) for i in day] + time_invariant_indices(width)
        for day in _INDICES_BY_DAY
    ]
