"""Training data preparation jobs: holdout split, scaling and encoding."""

from pyspark.sql import DataFrame, SparkSession

from tripclock.models.feature_sets import CLEANED, split_usable
from tripclock.operators import encoding
from tripclock.operators.cleaning import with_trip_key
from tripclock.operators.features import add_calendar_features, add_zones
from tripclock.operators.frames import union_with_label
from tripclock.operators.sampling import SUBSET
from tripclock.schema import COORDINATE_COLUMNS, TARGET, UNKNOWN
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.inputs import read_processed_trips, read_table
from tripclock.sources.requests import valid_requests
from tripclock.sources.tables import Workspace

_STANDARDISED_COLUMNS = (
    "vendor_id",
    "passenger_count",
    *COORDINATE_COLUMNS,
    "haversine_distance",
)


def holdout_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split trips with a valid duration 80/20, using the same split as all training jobs."""
    keyed_df = with_trip_key(read_processed_trips(spark, data_dir))
    split_df = split_usable(keyed_df, ["pickup_datetime"], settings)
    return split_df.select("id", "pickup_datetime", TARGET, SUBSET)


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the test set's numeric features using training set statistics."""
    standardiser = encoding.Standardiser.fit(
        _labelled_trips(spark, data_dir), _STANDARDISED_COLUMNS
    )
    scaled_df = standardiser.apply(read_processed_trips(spark, data_dir, "test"))
    return scaled_df.select("id", *(f"z_{name}" for name in _STANDARDISED_COLUMNS))


def category_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the full vocabulary of the categorical features, with one-hot indices."""
    trips_df = _add_categorical_features(_labelled_trips(spark, data_dir))
    vocabulary_df = encoding.fit_vocabulary(trips_df, CLEANED.categorical)
    return (
        Workspace.open(spark, out_dir).table("category_levels").replace(vocabulary_df)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the test set's categories as sparse vectors using the training vocabulary."""
    vocabulary_df = category_levels(spark, data_dir, out_dir)
    trips_df = _add_categorical_features(read_processed_trips(spark, data_dir, "test"))
    encoded_df = encoding.one_hot(trips_df, CLEANED.categorical, vocabulary_df)
    return encoded_df.select("id", "width", "active_positions")


def unseen_level_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often test trips and live requests have category levels unseen in training."""
    features = CLEANED.categorical
    train_levels_df = encoding.count_levels(
        _add_categorical_features(_labelled_trips(spark, data_dir)), features
    )
    sources = {
        "test": _add_categorical_features(
            read_processed_trips(spark, data_dir, "test")
        ),
        "requests": _add_categorical_features(
            valid_requests(read_table(spark, data_dir, "trip_requests"))
        ),
    }
    rates = {
        name: encoding.unseen_levels(df, features, train_levels_df)
        for name, df in sources.items()
    }
    return union_with_label(rates, "source")


def _labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_processed_trips(spark, data_dir).dropna(subset=[TARGET])


def _add_categorical_features(trips_df: DataFrame) -> DataFrame:
    features_df = add_zones(add_calendar_features(trips_df.drop("dropoff_datetime")))
    return features_df.fillna(UNKNOWN, CLEANED.categorical)
