"""Settings shared by all tenants. Per-tenant configuration is in the tenants and markets tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any

ALL = "(all)"
UNCLASSIFIED = "unclassified"
PENDING_STATUS = "tbd"
MAIN_PROPERTY = "main"
SECONDARY_PROPERTY = "secondary"

# Producers of staged and published data, as named in the control sheet.
TRAFFIC_PRODUCER = "apps_script"
ADS_PRODUCER = "ads_script"
REFRESH_PRODUCER = "python"
PRODUCERS = (TRAFFIC_PRODUCER, ADS_PRODUCER, REFRESH_PRODUCER)

# Check severity levels. Only an error stops processing for a tenant.
ERROR = "error"
WARNING = "warning"


class Cadence(Enum):
    """The length of a reporting period."""

    WEEKLY = "weekly"
    MONTHLY = "monthly"


@dataclass(frozen=True)
class Channel:
    """A reporting channel and the web analytics channel groups that map to it."""

    id: str
    label: str
    groups: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeePool:
    """A channel's share of the agency fee and the fact column used as its allocation weight."""

    channel: str
    share: float
    weight: str


@dataclass(frozen=True)
class InputCheck:
    """A data quality check on a staged source. Unset options use the check's defaults."""

    source: str
    name: str
    threshold: int | None = None
    severity: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in (None, ERROR, WARNING):
            raise ValueError(
                f"check {self.name} has the unknown severity {self.severity!r}"
            )


# Default channels. A group maps to the first channel that lists it, so "gbp" gets no traffic.
CHANNELS = (
    Channel("paid_search", "Paid search", ("Paid Search", "Cross-network")),
    Channel("organic", "Organic search", ("Organic Search",)),
    Channel("gbp", "Business profile", ("Organic Search",)),
    Channel("direct", "Direct", ("Direct", "Referral")),
    Channel("other", "Other"),
)

# Default allocation of the agency fee.
FEE_POOLS = (
    FeePool("paid_search", 0.6, weight="media_spend"),
    FeePool("organic", 0.4, weight="leads"),
)

# Default input checks, in reporting order for each source.
INPUT_CHECKS = (
    InputCheck("main", "row_count_min", 100),
    InputCheck("main", "date_continuity"),
    InputCheck("main", "no_null_dates"),
    InputCheck("secondary", "row_count_min", 20),
    InputCheck("secondary", "date_continuity"),
    InputCheck("ads", "cost_non_negative"),
    InputCheck("ads", "conversions_non_negative"),
    InputCheck("ads", "market_extractable"),
    InputCheck("summary", "new_patients_non_negative"),
    InputCheck("summary", "market_in_allowlist"),
)


@dataclass(frozen=True)
class Settings:
    """Configurable business rules and thresholds."""

    # Classification
    channels: tuple[Channel, ...] = CHANNELS
    fallback_channel: str = "other"
    paid_channel: str = "paid_search"
    whole_word_tokens: bool = False
    lead_event: str = "lead_event"

    # Costs and calendars
    fee_pools: tuple[FeePool, ...] = FEE_POOLS
    weeks_per_month: float = 4.33
    complete_month_periods: int = 4
    lookback_days: int = 100
    exact_month_window: bool = False

    # Data quality gates
    freshness_hours: float = 36
    gating_producers: tuple[str, ...] = (TRAFFIC_PRODUCER,)
    input_checks: tuple[InputCheck, ...] = INPUT_CHECKS
    max_row_loss: float = 0.02
    max_row_growth: float = 1.5
    share_tolerance: float = 0.01

    # Reactivation emails
    lapse_days: int = 90
    return_days: int = 60

    # Alerts
    max_roi_swing: float = 0.5
    max_unclassified_rate: float = 0.05
    max_sessions_without_leads: int = 50
    benchmark_cpl: float = 66.02
    max_cost_per_patient: float = 600
    max_patient_drop: float = 0.2
    max_cpc_move: float = 0.15

    # Dashboard pages
    expand_trends: bool = False

    def __post_init__(self) -> None:
        used_ids = {
            self.fallback_channel,
            self.paid_channel,
            *(p.channel for p in self.fee_pools),
        }
        if unknown := used_ids - {channel.id for channel in self.channels}:
            raise ValueError(
                f"channels that are used but not listed: {', '.join(sorted(unknown))}"
            )
        if unknown := set(self.gating_producers) - set(PRODUCERS):
            raise ValueError(f"unknown gating producers: {', '.join(sorted(unknown))}")

    @property
    def reachable_channels(self) -> tuple[str, ...]:
        """The channels that at least one channel group maps to, followed by the fallback."""
        return tuple(
            dict.fromkeys([*self.channel_by_group.values(), self.fallback_channel])
        )

    @property
    def channel_by_group(self) -> dict[str, str]:
        """Mapping from each channel group to the first channel that lists it."""
        mapping: dict[str, str] = {}
        for channel in self.channels:
            mapping |= {
                group: channel.id for group in channel.groups if group not in mapping
            }
        return mapping

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Missing keys use their defaults; unknown keys raise."""
        nested_types = {
            "channels": Channel,
            "fee_pools": FeePool,
            "input_checks": InputCheck,
        }
        fields = _lists_to_tuples(values)
        for name in nested_types.keys() & fields.keys():
            fields[name] = tuple(
                nested_types[name](**_lists_to_tuples(item)) for item in fields[name]
            )
        return cls(**fields)


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in values.items()}


DEFAULT_SETTINGS = Settings()
