"""Business constants and the settings shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

# Placeholders that source systems use for missing values, matched case-insensitively.
JUNK_VALUES = (
    "nan",
    "undefined",
    "unknown",
    "error",
    "other",
    "???",
    "-9999",
    "999999999",
)

# Sentinel values that source systems use for unknown amounts.
LOW_SENTINEL = -9999
HIGH_SENTINEL = 999999999

PREMIUM_SAVER = "P001"
BASIC_SAVER = "P002"
CREDIT_CARD = "P003"
CARD_CAMPAIGN = "CC2025"

# Product catalogue: product code -> (product type, product name).
PRODUCTS = {
    "P001": ("term deposit", "saver premium"),
    "P002": ("savings account", "saver basic"),
    "P003": ("term credit card", "rewards plus"),
    "P004": ("term home loan", "variable home loan"),
    "P005": ("term premium account", "membership premium"),
}

# Manual campaign overrides: campaign id -> {column: corrected value}.
CAMPAIGN_PATCHES = {
    "CC2025": {"launch_date": date(2025, 1, 5)},
    "SAV2025": {"launch_date": date(2024, 12, 25)},
    "UPG2025": {"budget": Decimal("57839.00"), "channel": "app, sms"},
}


@dataclass(frozen=True, eq=False)
class Settings:
    """Job configuration that can vary between deployments and runs.

    Attributes:
        today: The reporting date. It is configured rather than read from the system clock, so
            reruns produce the same ages, calendar and year-to-date figures.
        warehouse: Root directory for persisted tables. Jobs write here and reuse tables that
            have already been built. If unset, each job derives its inputs from the feeds and
            writes its output to a scratch directory.
        customer_id_pattern: Regular expression that a valid customer id must fully match.
        response_days: Attribution window for a message or click, in days.
        junk: Lower-case placeholder strings treated as missing values.
        products: Product type and name by product code.
        campaign_patches: Manual column overrides by campaign id.
        state_partitions: Number of streaming state store partitions. It cannot change once
            checkpointed, so size it for the expected state growth. Defaults to the session's
            shuffle partitions if set, otherwise the number of cores.
    """

    today: date = date(2025, 2, 28)
    warehouse: str | None = None
    customer_id_pattern: str = "C[0-9]{9}"
    response_days: int = 30
    junk: tuple[str, ...] = JUNK_VALUES
    products: Mapping[str, tuple[str, str]] = field(default_factory=PRODUCTS.copy)
    campaign_patches: Mapping[str, Mapping[str, object]] = field(
        default_factory=CAMPAIGN_PATCHES.copy
    )
    state_partitions: int | None = None


DEFAULTS = Settings()
