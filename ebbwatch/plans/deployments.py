"""Track which model and drift baseline are active for each snapshot date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ebbwatch.sources.scratch import literal_frame
from ebbwatch.sources.store import Store, Table

DEPLOYMENTS_TABLE = "deployments"
BASELINE_TABLE = "drift_baseline"


@dataclass(frozen=True)
class Deployment:
    """A model that is active from `first` (inclusive) to `until` (exclusive). `bundle` is a store-relative path.

    `bundle` is None for a store's first model, which may be located outside the store.
    """

    store: Store
    first: date = date.min
    bundle: str | None = None
    until: date = date.max

    @property
    def model_folder(self) -> str | None:
        """The full path of the model bundle."""
        return self.bundle and f"{self.store.path}/{self.bundle}"

    @property
    def baseline(self) -> Table:
        """The model's write-once drift baseline table."""
        return self.store.table(
            f"{self.bundle}/{BASELINE_TABLE}" if self.bundle else BASELINE_TABLE
        )

    def covers(self, snapshot_date: date) -> bool:
        """Return whether this deployment is active on `snapshot_date`."""
        return self.first <= snapshot_date < self.until

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose snapshot date falls within this deployment's date range."""
        return df.filter(
            f"snapshot_dt >= DATE'{self.first}' AND snapshot_dt < DATE'{self.until}'"
        )

    def baseline_id(self) -> str:
        """Return the ID assigned to the baseline when it was frozen."""
        return self.baseline.read().first().baseline_id

    def take_over(self) -> None:
        """Activate the model and its baseline atomically with a single upsert."""
        deployment_df = literal_frame(
            self.store.spark,
            [(self.first, self.bundle)],
            "first_monday date, bundle string",
        )
        self.store.table(DEPLOYMENTS_TABLE).upsert(deployment_df, ["first_monday"])


def list_deployments(store: Store) -> list[Deployment]:
    """Return all of the store's deployments, oldest first. Every snapshot date belongs to exactly one."""
    rollovers = store.read_optional(DEPLOYMENTS_TABLE)
    starts = [
        (date.min, None),
        *([] if rollovers is None else sorted(rollovers.collect())),
    ]
    end_dates = [*(start_date for start_date, _ in starts[1:]), date.max]
    return [
        Deployment(store, *start, end_date)
        for start, end_date in zip(starts, end_dates, strict=True)
    ]


def get_active_deployment(store: Store, snapshot_date: date) -> Deployment:
    """Return the deployment that is active on `snapshot_date`."""
    return next(
        deployment
        for deployment in list_deployments(store)
        if deployment.covers(snapshot_date)
    )
