"""Feature sets used for model training, and the fitted preprocessing for each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import finite_or_null
from tripclock.operators.cleaning import (
    ALL_FEATURES,
    TRIP_KEY,
    Cleaner,
    derive_features,
    fill_features,
    fill_missing,
    fit_medians,
    numeric_names,
    with_trip_key,
)
from tripclock.operators.encoding import count_levels, most_frequent_levels
from tripclock.operators.features import DATE_PARTS, add_date_parts, add_distance
from tripclock.operators.frames import (
    checkpoint_frame,
    require_columns,
    union_with_label,
    union_all,
)
from tripclock.operators.joins import Lookup
from tripclock.operators.sampling import FIT, HOLDOUT, SUBSET, split_holdout
from tripclock.operators.tasks import run_concurrently
from tripclock.operators.zones import BusyZones, find_busy_zones
from tripclock.schema import (
    CLEANED_FEATURES,
    COORDINATE_COLUMNS,
    REQUEST_COLUMNS,
    TARGET,
)
from tripclock.settings import Settings


@dataclass(frozen=True)
class FeatureSet:
    """Model input columns. Never includes IDs, timestamps or the target duration.

    ``few_levels`` lists low-cardinality categorical features. ``many_levels`` is one categorical
    feature of any cardinality, or two with the second nested in the first (routes in pickup zones).
    """

    name: str
    numeric: Sequence[str]
    few_levels: Sequence[str] = ()
    many_levels: Sequence[str] = ()

    @property
    def categorical(self) -> list[str]:
        return [*self.few_levels, *self.many_levels]

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]


PROCESSED = FeatureSet(
    "processed",
    numeric=(
        "vendor_id",
        "passenger_count",
        *COORDINATE_COLUMNS,
        "haversine_distance",
        *(f"pickup_{part}" for part in DATE_PARTS),
    ),
    many_levels=("store_and_fwd_flag",),
)
CLEANED = FeatureSet(
    "cleaned",
    numeric=tuple(numeric_names(CLEANED_FEATURES)),
    few_levels=("pickup_season", "pickup_part_of_day"),
    many_levels=("pickup_zone", "route_zone"),
)
EXTERNAL = FeatureSet(
    "external",
    numeric=tuple(numeric_names(ALL_FEATURES)),
    few_levels=(*CLEANED.few_levels, "weather_type"),
    many_levels=CLEANED.many_levels,
)
FEATURE_SETS = {features.name: features for features in (PROCESSED, CLEANED, EXTERNAL)}


@dataclass(frozen=True)
class Preparation:
    """Transforms processed trips into model inputs. ``zones`` is None only for ``PROCESSED``."""

    features: FeatureSet
    fill_values: Mapping[str, float | str | None]
    zones: BusyZones | None = None

    def apply(
        self, processed_df: DataFrame, external_lookups: Sequence[Lookup] = ()
    ) -> DataFrame:
        if self.zones:
            return Cleaner(self.zones, self.fill_values).apply(
                processed_df, external_lookups
            )
        double_cols = {
            name: F.col(name).cast("double") for name in self.features.numeric
        }
        return fill_missing(processed_df.withColumns(double_cols), self.fill_values)


@dataclass(frozen=True)
class LabelledDataset:
    """Trips with a valid duration: ``id``, the target, the feature columns and ``subset``.

    If ``build`` ran the cleaning, ``uncleaned`` holds the same trips for other models to score.
    """

    preparation: Preparation
    rows: DataFrame
    uncleaned: DataFrame | None = None

    @property
    def fit(self) -> DataFrame:
        return self.rows.filter(F.col(SUBSET) == FIT)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(F.col(SUBSET) == HOLDOUT)

    @classmethod
    def build(
        cls,
        processed_df: DataFrame,
        features: FeatureSet,
        settings: Settings,
        external_lookups: Sequence[Lookup] = (),
        keep: Sequence[str] = (),
    ) -> LabelledDataset:
        """Fit and apply preprocessing. ``keep`` lists extra columns to pass through.

        Cleaning is fitted on all trips, matching the cleaned table. The processed feature set
        computes its medians and modes from the fit subset only.
        """
        require_columns(processed_df, [TARGET], "The training data")
        keyed_df = with_trip_key(processed_df)
        columns = [*features.columns, *keep]
        if features is PROCESSED:
            labelled_df = split_usable(keyed_df, columns, settings)
            fit_df = labelled_df.filter(F.col(SUBSET) == FIT)
            modes = most_frequent_levels(
                count_levels(fit_df, features.categorical)
            ).collect()
            preparation = Preparation(
                features, fit_medians(fit_df, features.numeric) | dict(modes)
            )
            return cls(preparation, preparation.apply(labelled_df))
        steps = {
            "zones": lambda: BusyZones(
                find_busy_zones(processed_df, settings.busy_zone_quantile)
            ),
            "split": partial(_add_subset_column, keyed_df, keep, settings),
        }
        zones, split_df = run_concurrently(processed_df.sparkSession, steps).values()
        derived_df = derive_features(split_df, zones, external_lookups)
        unfilled_df = checkpoint_frame(
            derived_df.select("id", TARGET, *columns, SUBSET)
        )
        medians = fit_medians(unfilled_df, features.numeric)
        labelled_df = fill_features(unfilled_df.dropna(subset=SUBSET), medians)
        return cls(
            Preparation(features, medians, zones),
            labelled_df,
            split_df.dropna(subset=SUBSET),
        )

    @classmethod
    def for_backtest(
        cls, fit_df: DataFrame, holdout_df: DataFrame, settings: Settings
    ) -> LabelledDataset:
        """Fit on the earlier valid trips, including cleaning, and hold out the later ones."""
        zones = BusyZones(find_busy_zones(fit_df, settings.busy_zone_quantile))
        derived_df = derive_features(
            union_with_label({FIT: fit_df, HOLDOUT: holdout_df}, SUBSET), zones
        )
        labelled_df = checkpoint_frame(
            derived_df.select("id", TARGET, *CLEANED.columns, SUBSET)
        )
        medians = fit_medians(labelled_df.filter(F.col(SUBSET) == FIT), CLEANED.numeric)
        return cls(
            Preparation(CLEANED, medians, zones), fill_features(labelled_df, medians)
        )

    @classmethod
    def from_prepared(
        cls, prepared_df: DataFrame, preparation: Preparation, settings: Settings
    ) -> LabelledDataset:
        """Build a dataset from trips that already have feature columns and a ``trip_key``."""
        return cls(
            preparation,
            split_usable(prepared_df, preparation.features.columns, settings),
        )


def split_usable(
    trips_df: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    """Filter to trips with a finite duration and assign each to ``fit`` or ``holdout``."""
    require_columns(trips_df, [TARGET, *columns], "The training data")
    valid_df = trips_df.filter(F.isnotnull(finite_or_null(TARGET))).select(
        "id", TRIP_KEY, TARGET, *columns
    )
    return split_holdout(
        valid_df, TRIP_KEY, settings.holdout_share, settings.seed
    ).drop(TRIP_KEY)


def _add_subset_column(
    keyed: DataFrame, keep: Sequence[str], settings: Settings
) -> DataFrame:
    """Return all processed trips with a ``subset`` column, null where the duration is invalid.

    The split shuffles entire rows, so it runs on raw fields and derived columns are recomputed.
    """
    raw_cols = [name for name in keyed.columns if name in (*REQUEST_COLUMNS, *keep)]
    invalid_df = keyed.filter(F.isnull(finite_or_null(TARGET))).select(
        "id", TARGET, *raw_cols
    )
    trips_df = union_all([split_usable(keyed, raw_cols, settings), invalid_df])
    return add_date_parts(add_distance(trips_df))
