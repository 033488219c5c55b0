"""Business rules and thresholds, with their production defaults."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date

MAX_TREES = 1000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters and early-stopping settings for the gradient-boosted trees."""

    max_rounds: int = MAX_TREES
    patience: int = 50
    depth: int = 4
    learning_rate: float = 0.08
    row_sample: float = 0.75
    column_sample: float = 0.65
    min_leaf_rows: int = 50
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.max_rounds <= MAX_TREES:
            raise ValueError(f"max_rounds must lie between 1 and {MAX_TREES}")
        if self.patience < 1:
            raise ValueError("patience must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Deployment configuration, excluding paths and the run time."""

    # Filters for invoice line certification.
    first_invoice_date: date = date(2023, 1, 1)
    legal_entity: str = "dex"
    customer_groups: tuple[str, ...] = ("OEM", "Stocking Dealer")
    junk_names: tuple[str, ...] = ("0", "UNASSIGNED")
    junk_categories: tuple[str, ...] = ("UNASSIGNED", "N/A", "I/N", "I/C")

    # Panel builds fail with an overflow once an account's spend reaches 9.2e14. This lifts the limit but is slower.
    wide_money: bool = False

    # Fallback buying cycle for categories with no repeat purchases.
    default_cycle_days: float = 30.0

    # The label window spans `outcome_days` and starts `horizon_days` after the snapshot Monday.
    horizon_days: int = 14
    outcome_days: int = 180

    # History required for a series to be eligible for training or scoring.
    min_gaps: int = 2
    min_active_months: int = 2
    recency_limit_days: int = 90

    # Training settings and thresholds for the advisory model quality checks.
    training_floor: date = date(2024, 1, 1)
    valid_days: int = 90
    test_days: int = 90
    boosting: Boosting = Boosting()
    min_auc: float = 0.70
    min_average_precision: float = 0.25
    max_auc_gap: float = 0.20

    # Lower probability bounds of the High and Medium risk tiers.
    high_risk: float = 0.40
    medium_risk: float = 0.20

    # Monitoring.
    drift_bins: int = 10
    psi_floor: float = 1e-6
    psi_watch: float = 0.10
    psi_act: float = 0.25
    confirming_mondays: int = 2
    min_matured_rows: int = 100

    # Model comparison: number of account-level bootstrap resamples, and minimum accounts per label class.
    bootstrap_draws: int = 1000
    min_compared_accounts: int = 10

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load overrides of the defaults from a TOML file. Keys match the field names; `boosting` is a TOML table."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        boosting = Boosting(**overrides.pop("boosting", {}))
        return cls(
            boosting=boosting,
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            },
        )

    def with_max_rounds(self, max_rounds: int) -> "Settings":
        """Return a copy with a different maximum number of boosting rounds."""
        return replace(self, boosting=replace(self.boosting, max_rounds=max_rounds))

    @property
    def maturity_days(self) -> int:
        """Number of days from a snapshot Monday until its label is available."""
        return self.horizon_days + self.outcome_days


DEFAULTS = Settings()
