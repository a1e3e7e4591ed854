"""Names, units and calendars shared by every job.

A marketing channel has three spellings: the value stored in spend rows, the
budget column of the budget history, and the code the history takes when it is
unpivoted. Charts show a fourth, human label. They are kept together here so
jobs bind channels by name and never by position.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Channel:
    spend_value: str  # value of campaign_spend.channel, compared exactly
    budget_column: str  # column of budget_allocations_and_roi / budget_scenarios
    code: str  # channel code in the long budget history
    label: str  # display label in chart data


# The four listed channels, in model input order.
CHANNELS: tuple[Channel, ...] = (
    Channel("search_engine", "searchengine", "SEARCHENGINE", "Search engine"),
    Channel("social_media", "socialmedia", "SOCIALMEDIA", "Social media"),
    Channel("video", "video", "VIDEO", "Video"),
    Channel("email", "email", "EMAIL", "Email"),
)

LISTED_CHANNELS: tuple[str, ...] = tuple(c.spend_value for c in CHANNELS)
BUDGET_COLUMNS: tuple[str, ...] = tuple(c.budget_column for c in CHANNELS)

# English month names in calendar order; position + 1 is the month number.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

SCENARIO_MONTH = "July"  # month under which what-if rows are saved
BASELINE_MONTH = "June"  # month whose allocations seed the sliders

BUDGET_UNIT = 1000  # budgets are kept in thousands of dollars
ROI_UNIT = 100000  # roi is revenue in units of 100,000 dollars

# Slider grid: every channel from 0 to 100 (thousands) in steps of 5.
SLIDER_MIN, SLIDER_MAX, SLIDER_STEP = 0, 100, 5

# Training defaults of the scheduled retraining job.
DEFAULT_FOLDS = 10
DEFAULT_DEGREE = 2
DEFAULT_TRAIN_THRESHOLD = 0.85
DEFAULT_TEST_THRESHOLD = 0.85
DEFAULT_TEST_FRACTION = 0.2
HOLDOUT_SEED = 42
WEIGHTED_SPLIT_SEED = 0

# Source tables of the project, by name.
SOURCE_TABLES: tuple[str, ...] = (
    "campaign_spend",
    "monthly_revenue",
    "budget_allocations_and_roi",
    "budget_scenarios",
    "model_versions",
    "landed_csv_lines",
)
