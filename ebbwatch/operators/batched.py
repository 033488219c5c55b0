"""Vectorised Arrow implementation of the purchase histories and weekly snapshots in `trailing`.

Spark evaluates running windows row by row and copies the full history for each Monday snapshot. That suits a lazy
panel with few columns, where column pruning applies. Persisted histories and wide panels use this module instead:
Spark co-locates each account's rows, and each task processes them in bounded batches. The results are bit-identical.
"""

import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.functions.numbers import UNITS_PER_DOLLAR
from ebbwatch.grains import ACCOUNT_KEYS, LOCATION_KEYS, SERIES_KEYS
from ebbwatch.operators.purchases import (
    MEASURES,
    WEEK_CUTS,
    YEAR_DAYS,
    repartition_by_location,
)
from ebbwatch.operators.trailing import (
    ACCOUNT_TOTALS,
    ACCOUNT_SUFFIX,
    SERIES_TOTALS,
    VOLATILITY_WEEKS,
    mask_unknown_attributes,
)

_WEEKS_AT_ONCE, _SPANS_AT_ONCE = 1 << 15, 1 << 9
_AGED_COLUMNS = {
    f"{name}_aged_{cut}": name for name in ("amount", "orders") for cut in WEEK_CUTS
}
_WEEKLY_COLUMNS = [
    "day_mask",
    "amount",
    "quantity",
    "invoice_count",
    "orders",
    "lead_days_sum",
    "lead_days_count",
    *_AGED_COLUMNS,
]
_LIST_COLUMN_TYPES = {
    **dict.fromkeys(["week", "purchase_dt"], "date"),
    **dict.fromkeys(["day_mask", "entry_nos", "gap_days"], "int"),
    **dict.fromkeys(
        [
            "n_gaps_running",
            "amount",
            *(f"total_{name}" for name in (*MEASURES, *_AGED_COLUMNS)),
        ],
        "bigint",
    ),
    "median_gap": "double",
}
# Snapshot columns other than the trailing totals, each mapped to its data type and source array columns.
_CADENCE_COLUMN_SPECS = {
    "first_purchase_dt": ("date", []),
    "last_purchase_dt": ("date", ["purchase_dt"]),
    "n_gaps_running": ("bigint", ["n_gaps_running"]),
    "observed_cycle_days": ("double", ["median_gap"]),
    "active_months_12": ("int", ["total_months_opened", "total_months_closed"]),
    "spend_volatility_6m": ("double", ["amount"]),
    "future_days": ("bigint", ["n_gaps_running", "day_mask"]),
}
_CATEGORY_MIX_COLUMN_SPECS = {
    "top_category_spend": ("double", ["total_amount"]),
    "distinct_mgrl1_365": ("int", ["total_amount"]),
}


def build_histories(weekly: DataFrame) -> DataFrame:
    """Build the equivalent of `trailing.histories` from weekly purchases with BIGINT amounts.

    The result omits attributes and is partitioned by location. The additional `gap_days` column lists, for each
    purchase day, the number of days since the previous one.
    """
    packed_expr = f"array(unix_date(week), {', '.join(_WEEKLY_COLUMNS)}) AS numbers"
    packed_df = repartition_by_location(weekly.where("day_mask > 0")).select(
        *SERIES_KEYS, xxhash64(*ACCOUNT_KEYS).alias("hash"), expr(packed_expr)
    )
    column_types = dict.fromkeys(SERIES_KEYS, "string") | {"first_purchase_dt": "date"}
    column_types |= {
        name: f"array<{dtype}>" for name, dtype in _LIST_COLUMN_TYPES.items()
    }

    def find_account_boundaries(table: pa.Table) -> np.ndarray:
        return np.flatnonzero(np.diff(table["hash"].to_numpy())) + 1

    # Sorting by a hash is much faster than by the string keys. Collisions are harmless: the hash only keeps an
    # account within one batch, where rows are grouped by the actual keys.
    return _map_in_batches(
        packed_df.sortWithinPartitions("hash"),
        find_account_boundaries,
        _WEEKS_AT_ONCE,
        _histories,
        column_types,
    )


def explode_histories(summed: DataFrame) -> DataFrame:
    """Reconstruct the weekly purchases from the output of `build_histories`."""
    measure_exprs = (
        f"get(total_{name}, no) - coalesce(get(total_{_AGED_COLUMNS.get(name, name)}, no - 1), 0) AS {name}"
        for name in _WEEKLY_COLUMNS[1:]
    )
    exploded_df = summed.selectExpr("* EXCEPT (week)", "posexplode(week) AS (no, week)")
    return exploded_df.selectExpr(
        *SERIES_KEYS, "week", *measure_exprs, "get(day_mask, no) AS day_mask"
    )


def build_series_snapshots(
    spans: DataFrame, required_columns: Collection[str], outcome_ages: tuple[int, int]
) -> DataFrame:
    """Build the series-level rows of `trailing.build_weekly_snapshots`.

    The future-day columns count the purchase days between the two `outcome_ages`. Only `required_columns` are
    computed, and reading an omitted column raises an error.
    """
    passthrough_columns = [
        *SERIES_KEYS,
        *(
            name
            for name in ("customer_group", "creditmax_current", "salesrep_current")
            if name in required_columns
        ),
    ]
    required_columns = {
        *required_columns,
        "future_days",
        "future_days" + ACCOUNT_SUFFIX,
        "last_purchase_dt" + ACCOUNT_SUFFIX,
    }
    column_specs = (
        _CATEGORY_MIX_COLUMN_SPECS
        | _available_column_specs(SERIES_TOTALS, "")
        | _available_column_specs(ACCOUNT_TOTALS, ACCOUNT_SUFFIX)
    )
    column_types = {
        name: dtype for name, dtype in spans.dtypes if name in passthrough_columns
    } | {"snapshot_dt": "date"}
    column_types |= {
        name: dtype
        for name, (dtype, _) in column_specs.items()
        if name in required_columns
    }
    array_columns = sorted(
        {
            source
            for name, (_, sources) in column_specs.items()
            if name in required_columns
            for source in sources
        }
    )
    input_df = spans.selectExpr(
        *passthrough_columns,
        *array_columns,
        "entry_nos",
        "first_purchase_dt",
        "from_dt",
        "to_dt",
    )
    input_df = input_df.sortWithinPartitions(
        *LOCATION_KEYS, "business_unit", "to_dt", "category"
    )

    def find_account_boundaries(table: pa.Table) -> np.ndarray:
        return np.flatnonzero(table["category"].is_null().to_numpy())

    optional_types = {
        "customer_group": "string",
        "creditmax_current": "double",
        "salesrep_current": "string",
    }
    optional_types |= {name: dtype for name, (dtype, _) in column_specs.items()}
    omitted_exprs = [
        f"{optional_types[name]}(raise_error('{name} was left out')) AS {name}"
        for name in optional_types
        if name not in column_types
    ]
    snapshots_df = _map_in_batches(
        input_df,
        find_account_boundaries,
        _SPANS_AT_ONCE,
        partial(
            _compute_snapshot_columns,
            passthrough_columns,
            list(column_types),
            outcome_ages,
        ),
        column_types,
    )
    outcome_renames = {
        "future_days": "category_future_days",
        "future_days" + ACCOUNT_SUFFIX: "account_future_days",
    }
    return mask_unknown_attributes(
        snapshots_df.selectExpr("*", *omitted_exprs).withColumnsRenamed(outcome_renames)
    )


def _available_column_specs(
    total_specs: Mapping[str, tuple], suffix: str
) -> dict[str, tuple[str, list[str]]]:
    column_specs = dict(_CADENCE_COLUMN_SPECS)
    for name, (measure, min_age, max_age) in total_specs.items():
        aged_columns = [
            f"total_{measure}_aged_{age % 7}"
            for age in (min_age, max_age + 1)
            if age % 7
        ]
        column_specs[name] = "double" if measure == "amount" else "bigint", [
            f"total_{measure}",
            *aged_columns,
        ]
    return {name + suffix: spec for name, spec in column_specs.items()}


def _map_in_batches(
    rows: DataFrame,
    find_boundaries: Callable,
    size: int,
    batch_fn: Callable,
    column_types: Mapping[str, str],
) -> DataFrame:
    """Apply `batch_fn` to batches of about `size` rows, splitting only at the indices from `find_boundaries`."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batch(table: pa.Table) -> pa.RecordBatch:
        columns = batch_fn(
            {name: table[name].combine_chunks() for name in table.column_names}
        )
        return pa.record_batch(
            [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            start = 0
            boundaries = find_boundaries(table)
            while (boundary_idx := boundaries.searchsorted(start + size)) < len(
                boundaries
            ):
                yield process_batch(table[start : boundaries[boundary_idx]])
                start = boundaries[boundary_idx]
            pending_batches = table[start:].to_batches()
        if pending_batches:
            yield process_batch(pa.Table.from_batches(pending_batches))

    return rows.mapInArrow(process_partition, schema)


def _to_arrow_array(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray):
        values = pa.array(
            values.astype(np.int32) if kind == pa.date32() else values, from_pandas=True
        )
    return values.cast(kind)


def _numbers(values: pa.Array) -> np.ndarray:
    return (values.cast(pa.int32()) if values.type == pa.date32() else values).to_numpy(
        zero_copy_only=False
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _histories(rows: Mapping[str, pa.Array]) -> dict[str, np.ndarray | pa.Array]:
    packed_values = _numbers(rows["numbers"].flatten().fill_null(0)).reshape(
        -1, 1 + len(_WEEKLY_COLUMNS)
    )
    key_codes = np.array(
        [
            _numbers(rows[name].dictionary_encode("encode").indices)
            for name in SERIES_KEYS
        ]
    )
    sort_order = np.lexsort([packed_values[:, 0], *key_codes])
    week, *measures = np.ascontiguousarray(packed_values[sort_order].T)
    weekly_values = dict(zip(_WEEKLY_COLUMNS, measures, strict=True))
    is_group_start = np.diff(key_codes[:, sort_order], prepend=-1).any(axis=0)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    group_offsets = np.append(group_starts, len(week))

    active_idx = np.flatnonzero(weekly_values["invoice_count"] > 0)
    month = (
        week[active_idx].astype("datetime64[D]").astype("datetime64[M]").view(np.int64)
    )
    is_same_month = (np.diff(month) == 0) & (np.diff(group_ids[active_idx]) == 0)
    for name, candidate_idx in (
        ("months_opened", active_idx[1:]),
        ("months_closed", active_idx[:-1]),
    ):
        weekly_values[name] = np.minimum(weekly_values["invoice_count"], 1)
        weekly_values[name][candidate_idx[is_same_month]] = 0
    weekly_values["active_weeks"] = np.minimum(weekly_values["invoice_count"], 1)
    entries = {
        f"total_{name}": _running_totals(weekly_values[name], group_starts, group_ids)
        for name in MEASURES
    }
    entries |= {
        f"total_{aged_name}": entries[f"total_{name}"]
        - weekly_values[name]
        + weekly_values[aged_name]
        for aged_name, name in _AGED_COLUMNS.items()
    }

    entry_idx, bit_idx = np.nonzero(
        np.unpackbits(weekly_values["day_mask"].astype(np.uint8)[:, None], axis=1)
    )
    purchase_days = (week[entry_idx] - 7 + bit_idx).astype(np.int32)
    day_offsets = _sizes_to_offsets(np.bincount(entry_idx))
    first_day_idx = day_offsets[group_starts]
    gaps = np.diff(purchase_days, prepend=purchase_days[:1])
    gaps[first_day_idx] = 0
    first_gap_idx = first_day_idx[group_ids] + 1
    entries |= {
        "week": week.astype(np.int32),
        "day_mask": weekly_values["day_mask"],
        "amount": weekly_values["amount"],
        "purchase_dt": purchase_days[day_offsets[1:] - 1],
        "n_gaps_running": day_offsets[1:] - first_gap_idx,
        "median_gap": pa.array(
            _range_medians(gaps, first_gap_idx, day_offsets[1:]), from_pandas=True
        ),
    }

    forward_fill_weeks = np.where(
        np.roll(is_group_start, -1), 1, (np.roll(week, -1) - week) // 7
    )
    array_columns = {
        name: (group_offsets, values) for name, values in entries.items()
    } | {
        "entry_nos": (
            _sizes_to_offsets(forward_fill_weeks)[group_offsets],
            np.repeat(
                np.arange(len(week)) - group_starts[group_ids], forward_fill_weeks
            ),
        ),
        "gap_days": (day_offsets[group_offsets], pa.array(gaps, mask=gaps == 0)),
    }
    columns = {
        name: rows[name].take(sort_order[group_starts]) for name in SERIES_KEYS
    } | {"first_purchase_dt": purchase_days[first_day_idx]}
    return columns | {
        name: pa.ListArray.from_arrays(*offsets_and_values)
        for name, offsets_and_values in array_columns.items()
    }


def _running_totals(
    values: np.ndarray, group_starts: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    # The batch-wide cumulative sum may overflow. The wraparound cancels out unless a group's own total overflows too.
    totals = np.cumsum(values)
    totals -= (totals - values)[group_starts][group_ids]
    if (((totals ^ values) & (totals ^ (totals - values))) < 0).any():
        raise OverflowError(
            "A running total does not fit a BIGINT; for money, set Settings.wide_money"
        )
    return totals


def _range_medians(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the median of each slice of a non-negative integer array, or NaN for an empty slice.

    Uses a wavelet matrix to select the middle values of all slices at once, one bit at a time.
    """
    sizes = ends - starts
    even_idx = np.flatnonzero(sizes % 2 == 0)
    rank = np.append((sizes - 1) // 2, sizes[even_idx] // 2).astype(np.int32)
    starts, ends = (
        np.append(bounds, bounds[even_idx]).astype(np.int32)
        for bounds in (starts, ends)
    )
    middle_values = np.zeros_like(rank)
    for bit in reversed(range(int(values.max()).bit_length())):
        is_zero_bit = values & (1 << bit) == 0
        zero_counts = _sizes_to_offsets(is_zero_bit).astype(np.int32)
        zeros_to_start = zero_counts.take(starts)
        zeros_to_end = zero_counts.take(ends)
        result_bit = rank >= zeros_to_end - zeros_to_start
        rank = rank - result_bit * (zeros_to_end - zeros_to_start)
        middle_values = 2 * middle_values + result_bit
        starts, ends = zeros_to_start + result_bit * (
            zero_counts[-1] + starts - 2 * zeros_to_start
        ), zeros_to_end + result_bit * (zero_counts[-1] + ends - 2 * zeros_to_end)
        values = np.append(values.compress(is_zero_bit), values.compress(~is_zero_bit))
    medians = middle_values[: len(sizes)].astype(float)
    medians[even_idx] = (medians[even_idx] + middle_values[len(sizes) :]) / 2
    return np.where(sizes > 0, medians, np.nan)


def _compute_snapshot_columns(
    kept: list[str],
    names: list[str],
    outcome_ages: tuple[int, int],
    spans: Mapping[str, pa.Array],
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the series-level snapshot columns for a batch of spans.

    Each account span must precede the spans of its series, cover their date ranges and share their end date.
    """
    is_account = _numbers(spans["category"].is_null())
    series_grid, account_grid = (
        _SnapshotGrid(spans, np.flatnonzero(mask), outcome_ages)
        for mask in (~is_account, is_account)
    )
    account_ends = np.cumsum(account_grid.sizes)[np.cumsum(is_account)[~is_account] - 1]
    account_row_idx = np.arange(len(series_grid.place)) + np.repeat(
        account_ends - np.cumsum(series_grid.sizes), series_grid.sizes
    )
    columns = {
        name: spans[name].take(np.repeat(series_grid.chosen, series_grid.sizes))
        for name in kept
    }
    if not _CATEGORY_MIX_COLUMN_SPECS.keys().isdisjoint(names):
        spend = series_grid.column("spend_365")
        max_spend = np.full(len(account_grid.place), -np.inf)
        np.maximum.at(max_spend, account_row_idx, spend)
        columns |= {
            "top_category_spend": max_spend[account_row_idx],
            "distinct_mgrl1_365": np.bincount(account_row_idx, spend > 0)[
                account_row_idx
            ],
        }
    for name in (name for name in names if name not in columns):
        base_name = name.removesuffix(ACCOUNT_SUFFIX)
        columns[name] = (
            series_grid.column(name)
            if base_name == name
            else account_grid.column(base_name).take(account_row_idx)
        )
    return columns


class _SnapshotGrid:
    """The Monday snapshots of the selected spans, concatenated. `place` is the offset from the first purchase week."""

    def __init__(
        self,
        spans: Mapping[str, pa.Array],
        span_indices: np.ndarray,
        outcome_ages: tuple[int, int],
    ):
        self.chosen = span_indices
        self._spans = spans
        self._outcome_ages = outcome_ages
        first_purchase_dt, from_dt, to_dt = (
            _numbers(spans[name])[span_indices]
            for name in ("first_purchase_dt", "from_dt", "to_dt")
        )
        self.sizes = (to_dt - from_dt) // 7 + 1
        self._began = np.repeat(first_purchase_dt, self.sizes)
        self._monday = 7 * np.arange(self.sizes.sum()) + np.repeat(
            from_dt - 7 * _sizes_to_offsets(self.sizes)[:-1], self.sizes
        )
        self.place = (self._monday - self._began) // 7

        # Entry indices are 1-based across all spans. Each span's weeks are prefixed with a 0 sentinel for "no entry yet".
        week_counts = _numbers(pc.list_value_length(spans["entry_nos"]))
        entry_nos = _numbers(spans["entry_nos"].flatten())
        week_offsets = _sizes_to_offsets(week_counts)
        entry_offsets = _sizes_to_offsets(entry_nos[week_offsets[1:] - 1] + 1)[:-1]
        latest_entry_by_week = np.insert(
            entry_nos + np.repeat(entry_offsets + 1, week_counts), week_offsets[:-1], 0
        )
        min_idx, max_idx = (
            np.repeat(week_offsets[span_indices + shift] + span_indices, self.sizes)
            for shift in (0, 1)
        )
        snapshot_idx = min_idx + 1 + self.place
        self._entry = cache(
            lambda weeks_ago: latest_entry_by_week[
                np.minimum(np.maximum(snapshot_idx - weeks_ago, min_idx), max_idx)
            ]
        )

    def column(self, name: str) -> np.ndarray | pa.Array:
        """Compute a trailing total or purchase cadence column for every snapshot."""
        if name in SERIES_TOTALS:
            measure, min_age, max_age = SERIES_TOTALS[name]
            total = self._until(measure, min_age) - self._until(measure, max_age + 1)
            return total / UNITS_PER_DOLLAR if measure == "amount" else total
        match name:
            case "snapshot_dt":
                return self._monday
            case "first_purchase_dt":
                return self._began
            case "active_months_12":
                return self._until("months_opened", 0) - self._until(
                    "months_closed", YEAR_DAYS
                )
            case "future_days":
                return np.subtract(*map(self._days_until, self._outcome_ages))
            case "spend_volatility_6m":
                return self._volatility()
        (source_column,) = _CADENCE_COLUMN_SPECS[name][1]
        return (
            self._spans[source_column]
            .flatten()
            .take(pa.array(self._entry(0) - 1, mask=self._entry(0) == 0))
        )

    def _latest(self, source_column: str, weeks_ago: int) -> np.ndarray:
        return np.append(0, _numbers(self._spans[source_column].flatten()))[
            self._entry(weeks_ago)
        ]

    def _bought(self, weeks_ago: int) -> np.ndarray:
        return self._entry(weeks_ago) != self._entry(weeks_ago + 1)

    def _until(self, measure: str, age: int) -> np.ndarray:
        weeks_ago, extra_days = divmod(age, 7)
        total = self._latest(f"total_{measure}", weeks_ago)
        if extra_days:
            return np.where(
                self._bought(weeks_ago),
                self._latest(f"total_{measure}_aged_{extra_days}", weeks_ago),
                total,
            )
        return total

    def _days_until(self, age: int) -> np.ndarray:
        weeks_ago, extra_days = divmod(age, 7)
        days_after_cutoff = np.array(
            [(mask % 2**extra_days).bit_count() for mask in range(128)]
        )[self._latest("day_mask", weeks_ago)]
        return (
            self._latest("n_gaps_running", weeks_ago)
            + (self._entry(weeks_ago) > 0)
            - days_after_cutoff * self._bought(weeks_ago)
        )

    def _volatility(self) -> np.ndarray:
        num_weeks = np.minimum(
            VOLATILITY_WEEKS, (self._monday - self._began + 6) // 7 + 1
        )
        weekly_spend = (
            np.append(0, _numbers(self._spans["amount"].flatten())) / UNITS_PER_DOLLAR
        )
        mean = 0.0
        sum_sq_dev = 0.0
        for weeks_ago in reversed(range(VOLATILITY_WEEKS)):
            delta = (
                weekly_spend[self._entry(weeks_ago) * self._bought(weeks_ago)] - mean
            )
            mean_delta = delta / np.maximum(num_weeks - weeks_ago, 1)
            mean = mean + mean_delta
            sum_sq_dev = sum_sq_dev + delta * (delta - mean_delta)
        return np.sqrt(sum_sq_dev / np.where(num_weeks > 1, num_weeks - 1, np.nan))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
