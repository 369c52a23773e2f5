"""Business rules as configuration.

Thresholds, weights, labels and the scoring date live in frozen dataclasses
whose defaults are the bank's production rules.  Operators take a rules object
so a team can score another portfolio, or back-test with another as-of date,
without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Date that scoring is computed against.
DEFAULT_AS_OF = dt.date(2025, 6, 30)

# Lifecycle stages of the customer master, from newest to most valuable.
LIFECYCLE_STAGES = ("新客户", "成长客户", "成熟客户", "忠诚客户", "价值客户")

# Contact results recorded by the marketing team.
CONTACT_RESULTS = ("成功", "考虑中", "拒绝", "未接通")
CONTACT_SUCCESS = "成功"
CONTACT_REFUSED = "拒绝"

# Value tiers, from the top down.
TIER_VIP = "VIP高价值"
TIER_CORE = "核心客户"
TIER_NURTURE = "重点培育"
TIER_LOW = "低价值"

# Activity types.
ACTIVITY_MULTI = "多元活跃"
ACTIVITY_INVESTOR = "投资活跃"
ACTIVITY_APP = "应用活跃"
ACTIVITY_CONSUMER = "消费活跃"
ACTIVITY_LOW = "低活跃"

# The four products; each has a balance column and a holding flag column.
PRODUCTS = ("deposit", "financial", "fund", "insurance")
BALANCE_COLUMNS = tuple(f"{p}_balance" for p in PRODUCTS)
FLAG_COLUMNS = tuple(f"{p}_flag" for p in PRODUCTS)

# Asset levels cut on total assets (万 is 10,000): label, lower bound (inclusive).
ASSET_LEVELS = (
    ("50万以下", None),
    ("50-80万", 500_000.0),
    ("80-100万", 800_000.0),
    ("100万+", 1_000_000.0),
)


@dataclass(frozen=True)
class CleansingRules:
    """Value rules of the cleansing jobs."""

    age_range: tuple[float, float] = (18.0, 100.0)
    income_range: tuple[float, float] = (0.0, 1_000_000.0)
    valid_genders: tuple[str, ...] = ("男", "女")
    # total assets are valid on [low, high): the top is excluded.
    assets_range: tuple[float, float] = (0.0, 100_000_000.0)
    date_format: str = "yyyy-MM-dd"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    # Behaviour columns whose negative values are set to 0.
    clamp_columns: tuple[str, ...] = (
        "credit_card_monthly_expense",
        "investment_monthly_count",
        "app_login_count",
        "app_financial_view_time",
        "app_product_compare_count",
    )
    flag_columns: tuple[str, ...] = FLAG_COLUMNS
    flag_domain: tuple[int, ...] = (0, 1)


@dataclass(frozen=True)
class ScoringRules:
    """Scoring rules of the feature job.

    Ladders are ``(threshold, score)`` pairs tried top-down with ``>=``.
    """

    as_of: dt.date = DEFAULT_AS_OF
    income_steps: tuple[tuple[float, int], ...] = ((50_000, 100), (30_000, 75), (15_000, 50))
    income_default: int = 25
    # age_group: (exclusive upper bound, label); the rest, nulls included, is "60+".
    age_groups: tuple[tuple[int, str], ...] = ((30, "18-30"), (40, "30-40"), (50, "40-50"), (60, "50-60"))
    age_default: str = "60+"
    lifecycle_scores: tuple[tuple[str, int], ...] = (
        ("价值客户", 100),
        ("忠诚客户", 85),
        ("成熟客户", 70),
        ("成长客户", 55),
        ("新客户", 30),
    )
    lifecycle_default: int = 0
    never_contacted_days: int = 999
    frequency_steps: tuple[tuple[float, int], ...] = ((10, 100), (5, 75), (2, 50))
    frequency_default: int = 25
    # monetary: total assets >= p75 -> 100, >= p50 -> 75, >= p25 -> 50, else 25.
    monetary_scores: tuple[int, int, int, int] = (100, 75, 50, 25)
    quantile_accuracy: int = 10_000
    rfm_weights: tuple[float, float, float] = (0.4, 0.4, 0.2)
    engagement_login_weight: float = 10.0
    engagement_invest_weight: float = 20.0
    engagement_divisor: float = 30.0
    active_app_logins: int = 3
    active_investor_count: int = 1
    diversification_scores: tuple[tuple[int, int], ...] = ((4, 100), (3, 75), (2, 50), (1, 25))
    diversification_default: int = 0
    value_weights: tuple[float, float, float] = (0.4, 0.3, 0.3)
    tier_steps: tuple[tuple[float, str], ...] = ((80, TIER_VIP), (60, TIER_CORE), (40, TIER_NURTURE))
    tier_default: str = TIER_LOW
    financial_upgrade_factor: float = 1.2
    fund_upgrade_factor: float = 0.9
    card_upgrade_base: float = 50.0
    card_upgrade_factor: float = 0.5
    card_upgrade_default: float = 30.0
    # churn risk: recency ladder with ">" then a refusal score, else the default.
    churn_recency_steps: tuple[tuple[int, int], ...] = ((180, 80), (90, 60), (30, 40))
    churn_refusal_score: int = 50
    churn_default: int = 20
    at_risk_threshold: int = 60


@dataclass(frozen=True)
class PurchaseRules:
    """Rules of the purchase feature table."""

    as_of: dt.date = DEFAULT_AS_OF
    # spend tier: (exclusive upper bound, label); the rest is the top tier.
    spend_tiers: tuple[tuple[float, str], ...] = ((1_000, "普通"), (5_000, "高价值"))
    spend_top_tier: str = "VIP"
    lapsed_days: int = 90
    recent_months: int = 3
    low_engagement: float = 30.0


@dataclass(frozen=True)
class AlertRule:
    metric: str
    comparison: str
    threshold: float
    unit: str
    severity: str


# Monitoring thresholds of the production jobs.
DEFAULT_ALERT_RULES = (
    AlertRule("JobFailures", ">=", 1.0, "Count", "error"),
    AlertRule("ContactResultMissingRate", ">", 5.0, "Percent", "warning"),
    AlertRule("CustomerBehaviorRows", "<", 2500.0, "Count", "warning"),
)


@dataclass(frozen=True)
class Rules:
    cleansing: CleansingRules = field(default_factory=CleansingRules)
    scoring: ScoringRules = field(default_factory=ScoringRules)
    purchases: PurchaseRules = field(default_factory=PurchaseRules)
