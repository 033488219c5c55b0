"""Access to a folder of source tables and the intermediate results shared by several queries."""

from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.dates import get_week_start_date
from ebbwatch.grains import LOCATION_KEYS
from ebbwatch.model.bundle import Model
from ebbwatch.operators import certify, history, rollup
from ebbwatch.operators.panels import Panels
from ebbwatch.plans.run import Run
from ebbwatch.session import run_concurrently
from ebbwatch.settings import DEFAULTS, Settings
from ebbwatch.sources.readers import read_source, read_sources
from ebbwatch.sources.schemas import INVOICES, LOAD_SOURCES
from ebbwatch.sources.scratch import materialize_all, create_scratch_folder
from ebbwatch.sources.store import Store

# Default as-of date for queries.
AS_OF = date(2026, 9, 21)

# Scratch runs use a fixed start time so that their run IDs are reproducible.
RUN_TIME = time(6)


class Extract:
    """Lazily computed results for a source folder and as-of date. An instance and its cache last for one query."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = AS_OF,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.settings = settings
        self.monday = get_week_start_date(as_of)

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return read_source(self.spark, self.folder, name)

    def scratch_run(self, run_time: time = RUN_TIME) -> Run:
        """Create a run backed by a new, empty scratch store."""
        store = Store(self.spark, create_scratch_folder(self.spark))
        return Run(
            store, self.as_of, self.settings, datetime.combine(self.as_of, run_time)
        )

    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        """The invoice table and the three dimension tables used for certification."""
        return read_sources(self.spark, self.folder, LOAD_SOURCES)

    @cached_property
    def model(self) -> Model:
        """The deployed model."""
        return Model.load(self.spark, self.folder)

    @cached_property
    def lookups(self) -> certify.Lookups:
        """The current rows of each dimension table."""
        return certify.Lookups.of(self.sources, self.settings)

    @cached_property
    def matched(self) -> DataFrame:
        """All invoice lines, enriched with dimension attributes where the keys match."""
        return certify.join_dimensions(self.sources[INVOICES], self.lookups)

    @cached_property
    def judged(self) -> DataFrame:
        """The conformed lines with their postal code validation results."""
        return certify.with_postal_validation(
            certify.conform_lines(self.matched, self.settings)
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The lines that pass certification, before filtering to in-scope locations."""
        return certify.filter_valid_sales(self.judged, self.settings)

    @cached_property
    def attrs(self) -> DataFrame:
        """The in-scope locations with their attributes."""
        return certify.location_attrs(self.sources, self.lookups, self.settings)

    @cached_property
    def panels(self) -> Panels:
        """The weekly panels up to and including the as-of week."""
        return Panels.of(self.sales, self.attrs, self.monday, self.settings)

    @cached_property
    def this_week(self) -> DataFrame:
        """The category panel for the as-of week, with eligibility flags."""
        return self.panels.on(self.monday).categories()

    @cached_property
    def scorable(self) -> DataFrame:
        """The rows of `this_week` that are eligible for scoring."""
        return self.this_week.filter("score_eligible = 1")

    @cached_property
    def daily_spend(self) -> DataFrame:
        """Total sales `amount` per location, category and day, the only sales data that account profiles need."""
        return self.sales.groupBy(*LOCATION_KEYS, "category", "purchase_dt").agg(
            F.sum("amount").alias("amount")
        )


class LoggedScores:
    """The latest week of an extract's score log, enriched with yearly spend from the extract's sales."""

    def __init__(self, extract: Extract):
        self.extract = extract
        (self.monday, scores_df), sales_df = run_concurrently(
            extract.spark,
            lambda: history.get_latest_scores(extract.table("score_log")),
            lambda: extract.sales,
        )
        spend_df, self.attrs = materialize_all(
            rollup.compute_yearly_spend(sales_df, self.monday), extract.attrs
        )
        self.scores = rollup.with_spend(
            scores_df, certify.filter_in_scope(spend_df, self.attrs)
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """The scores rolled up to account level."""
        return rollup.compute_account_risk(self.scores, self.extract.settings)

    @cached_property
    def feed(self) -> DataFrame:
        """The scores with risk tier, actions, exposure, account risk and location attributes."""
        scores_df = rollup.with_account_risk(
            self.scores, self.accounts, self.extract.settings
        )
        return rollup.with_location(scores_df, self.attrs)
