"""Business parameters used to compute the metrics, with their default values.

Each section can be overridden from a TOML file; see ``Policy.from_toml``.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, timedelta
from decimal import Decimal


class PolicyError(ValueError):
    """Raised for invalid TOML, or a setting that is unknown, of the wrong type or inconsistent."""


@dataclass(frozen=True)
class Periods:
    """The reporting calendar and the observation windows for customers and returns."""

    first_day: date = date(2023, 1, 1)
    as_of: date = date(2025, 12, 31)
    fiscal_year: int = 2025
    return_window_days: int = 60
    repeat_window_days: int = 365
    max_cohort_age: int = 23
    ltv_months: int = 12

    def __post_init__(self) -> None:
        if self.fiscal_year not in self.years:
            date_range = f"{self.first_day} to {self.as_of}"
            raise PolicyError(
                f"the fiscal year {self.fiscal_year} lies outside {date_range}"
            )

    @property
    def years(self) -> range:
        """The calendar years from ``first_day`` through ``as_of``."""
        return range(self.first_day.year, self.as_of.year + 1)

    @property
    def observed_until(self) -> date:
        """The latest first-order date whose repeat purchase window has fully elapsed."""
        return self.as_of - timedelta(days=self.repeat_window_days)

    @property
    def settled_until(self) -> date:
        """The latest sale date whose return window has fully elapsed."""
        return self.as_of - timedelta(days=self.return_window_days)


@dataclass(frozen=True)
class PriceRepair:
    """A unit price above ``trigger`` times list price is treated as a misplaced decimal point."""

    trigger: int = 3
    divisor: int = 10


@dataclass(frozen=True)
class Channels:
    """Cost models for acquisition channels. Unlisted channels are treated as owned media."""

    prospecting: tuple[str, ...] = ("Search Ads", "Social Prospecting", "Video Ads")
    retargeting: tuple[str, ...] = ("Social Retargeting",)
    affiliate: str = "Affiliate"
    affiliate_commission: Decimal = Decimal("0.11")
    affiliate_network_fee: Decimal = Decimal("0.03")
    monthly_fees: Mapping[str, Decimal] = field(
        default_factory=lambda: {"Newsletter": Decimal("1450")}
    )
    # The channels compared in the published findings.
    affiliate_peer: str = "Social Prospecting"
    high_ltv: str = "Search Ads"
    low_ltv: str = "Video Ads"


@dataclass(frozen=True)
class Offers:
    """Discount rates for recurring promotions."""

    black_friday: Decimal = Decimal("0.35")
    clearance: Decimal = Decimal("0.40")
    affiliate: Decimal = Decimal("0.25")


@dataclass(frozen=True)
class Tariff:
    """Carrier, payment and warehouse rates. Amounts are in dollars and weights in pounds."""

    free_shipping_from: Decimal = Decimal("50")
    shipping_charge: Decimal = Decimal("7.95")
    freight_base: Decimal = Decimal("3.60")
    freight_per_zone: Decimal = Decimal("1.15")
    freight_per_lb: Decimal = Decimal("0.32")
    freight_per_lb_zone: Decimal = Decimal("0.20")
    payment_rate: Decimal = Decimal("0.029")
    payment_flat: Decimal = Decimal("0.30")
    handling_per_order: Decimal = Decimal("3.60")
    handling_per_unit: Decimal = Decimal("0.75")
    return_label_base: Decimal = Decimal("6.50")
    return_label_per_zone: Decimal = Decimal("1.05")
    restock_labor: Decimal = Decimal("3.00")
    # Ratio of billable to actual weight for bulky categories; others are billed at actual weight.
    bulk_factors: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            "Outerwear": Decimal("1.75"),
            "Bags": Decimal("1.55"),
            "Footwear": Decimal("1.40"),
            "Bottoms": Decimal("1.10"),
        }
    )
    # Share of unit cost recovered per return disposition; unlisted ones use the salvage rate.
    recovery_rates: Mapping[str, Decimal] = field(
        default_factory=lambda: {"restock": Decimal(1)}
    )
    salvage_rate: Decimal = Decimal("0.25")


@dataclass(frozen=True)
class Thresholds:
    """Analysis thresholds and what-if scenario assumptions."""

    yearly_min_units: int = 150
    all_time_min_units: int = 500
    worst_sku_count: int = 2
    top_returned_count: int = 10
    # Lower bounds of the middle discount bands. The last band starts at ``deep_discount``.
    discount_bands: tuple[Decimal, ...] = (Decimal("0.13"), Decimal("0.25"))
    deep_discount: Decimal = Decimal("0.31")
    discount_cap: Decimal = Decimal("0.25")
    conversion_loss: Decimal = Decimal("0.18")
    target_return_rate: Decimal = Decimal("0.22")


@dataclass(frozen=True)
class Tolerances:
    """Maximum deviations allowed by the data quality checks."""

    per_line: Decimal = Decimal("0.01")
    orphan_share: Decimal = Decimal("0.02")
    # Cleaning must preserve counts and revenue, while imputation changes costs slightly.
    exact_metric: Decimal = Decimal("0.0001")
    costed_metric: Decimal = Decimal("0.001")


@dataclass(frozen=True)
class Policy:
    """The complete business configuration for one retailer."""

    periods: Periods = field(default_factory=Periods)
    price_repair: PriceRepair = field(default_factory=PriceRepair)
    channels: Channels = field(default_factory=Channels)
    offers: Offers = field(default_factory=Offers)
    tariff: Tariff = field(default_factory=Tariff)
    thresholds: Thresholds = field(default_factory=Thresholds)
    tolerances: Tolerances = field(default_factory=Tolerances)

    @classmethod
    def from_toml(cls, text: str) -> Policy:
        """Override the defaults with one TOML table per section. Unknown names are errors.

        If ``as_of`` is set without ``fiscal_year``, the fiscal year defaults to its year.
        """
        try:
            overrides = tomllib.loads(text, parse_float=_plain_decimal)
        except tomllib.TOMLDecodeError as error:
            raise PolicyError(f"the policy is not valid TOML: {error}") from error
        policy = cls()
        for name, settings in overrides.items():
            if name not in _field_names(policy):
                raise PolicyError(f"unknown policy section [{name}]")
            section = getattr(policy, name)
            if unknown := sorted(set(settings) - _field_names(section)):
                raise PolicyError(f"unknown settings in [{name}]: {', '.join(unknown)}")
            values = {
                key: _coerce_to_default_type(section, key, value)
                for key, value in settings.items()
            }
            if "as_of" in values:
                values.setdefault("fiscal_year", values["as_of"].year)
            policy = replace(policy, **{name: replace(section, **values)})
        return policy

    def for_year(self, fiscal_year: int) -> Policy:
        """Return a copy of this policy with the given fiscal year."""
        return replace(self, periods=replace(self.periods, fiscal_year=fiscal_year))


def _field_names(section: object) -> set[str]:
    return {item.name for item in fields(section)}


def _plain_decimal(text: str) -> Decimal:
    """Parse a decimal into fixed-point notation so that it stays exact in SQL expressions."""
    return Decimal(f"{Decimal(text):f}")


def _coerce_to_default_type(section: object, key: str, value: object) -> object:
    expected_type = type(getattr(section, key))
    if (expected_type, type(value)) in ((tuple, list), (Decimal, int)):
        return expected_type(value)
    if type(value) is not expected_type:
        raise PolicyError(
            f"{key} must be of type {expected_type.__name__}, not {type(value).__name__}"
        )
    return value
