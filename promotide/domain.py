"""Domain definitions for promotion planning, and business defaults for job arguments.

A *line* is one item in one shop and one plan; a *plan* is an integer in yyMM format. There are two kinds
of sales: ``wt`` during the promotion and ``nl`` in the sell-off period after it.
"""

from dataclasses import dataclass, replace

SHOP = "wshop_cd"
ITEM = "item_ian"
PLAN = "range_plan_cd"
VERSION = "mdm_item_sid"
LINE = [SHOP, ITEM, PLAN]
LINE_SCHEMA = "wshop_cd string, item_ian bigint, range_plan_cd int"
EMBEDDINGS = [f"item_name_embeddings_{dim}" for dim in range(3)]

# Priority of each promotion medium; a lower number takes precedence.
PROMOTION_NUMBERS = {"HHZ": 1, "OHZ": 2, "EU": 3, "ED": 4, "BM": 5}

# Brand type code for the retailer's own brands.
OWN_BRAND = "EM"

# Lead time in days from item selection to plan start; repeat items are selected earlier.
REPEAT_ITEM_CLASS = "WDH"
REPEAT_ITEM_LEAD_DAYS = 30
NEW_ITEM_LEAD_DAYS = 7

# Number of weeks in the sell-off horizon that count as the promotion period.
PROMOTION_WEEKS = 3

# Shops whose forecasts are evaluated, and the web clients that order forecast items.
FORECAST_SHOPS = ("DE", "CZ", "PL", "NL", "BE")
WEB_CLIENTS = ("WSDE", "WSNL", "WSCZ", "WSPL", "WSBE", "WSSK")

# Placeholder shop code for results aggregated across all shops.
ALL_SHOPS = "ALL"

UPCOMING_PLAN = 2307

# A plan's weight as a percentage of the following plan's weight; 100 gives the unweighted mean.
NO_DECAY = 100
DECAY_RATES = (NO_DECAY, 25, 50, 75)

# Target prediction interval coverage, and the widths in units below which an interval is rated good or ok.
CONFIDENCE = 0.9
WIDTH_THRESHOLDS = (1199.038356, 2240.164473)


def decayed_name(statistic: str, rate: int) -> str:
    """Return the column name for a statistic at the given decay rate."""
    return statistic if rate == NO_DECAY else f"decay_{rate}_{statistic}"


def decay_column_names(*statistics: str) -> list[str]:
    """Return each statistic's unweighted column name, followed by its recency-weighted column names."""
    return [
        decayed_name(statistic, rate)
        for statistic in statistics
        for rate in DECAY_RATES
    ]


@dataclass(frozen=True)
class SalesKind:
    """Feature column names for one kind of sales."""

    name: str
    mean_sales: str
    single_sales: str

    @property
    def target(self) -> str:
        return f"target_{self.name}"

    @property
    def based_on(self) -> str:
        return f"{self.name}_avg_based_on"

    @property
    def baseline(self) -> str:
        return f"baseline_{self.name}"

    @property
    def price(self) -> str:
        return f"{self.name}_price"

    def past_price(self, rate: int) -> str:
        return decayed_name(f"avg_{self.price}", rate)

    def price_gap(self, rate: int) -> str:
        infix = "" if rate == NO_DECAY else f"_{rate}"
        return f"{self.name}_diff{infix}_in_sales_price"


PROMOTION = SalesKind("wt", "wt_avg_sum_sales", "wt_single_sum_sales")
AFTER_PROMOTION = SalesKind("nl", "nl_avg_weekly_sales", "nl_single_weekly_sales")
SALES_KINDS = (PROMOTION, AFTER_PROMOTION)

TRAIN = "TRAIN"
TEST = "TEST"


@dataclass(frozen=True)
class Backtest:
    """Train/test split configuration for a backtest.

    The test set contains the test plans for ``shops``. The training set contains earlier plans, from all shops
    if ``pooled`` is true and from ``shops`` otherwise. Lines are read from ``training_set_path`` if set, or
    built from the source tables. Lines in the table at ``dropped_lines_path`` are excluded.
    """

    first_test_plan: int = 2101
    last_test_plan: int = 2110
    shops: tuple[str, ...] = FORECAST_SHOPS
    pooled: bool = True
    training_set_path: str | None = None
    dropped_lines_path: str | None = None

    def without_test(self) -> "Backtest":
        """Return a copy with no holdout, so the test plans are also used for training."""
        return replace(self, first_test_plan=self.last_test_plan + 1)


DEFAULT_BACKTEST = Backtest()
