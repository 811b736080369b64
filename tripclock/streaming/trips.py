"""Streaming jobs that clean incoming trips and maintain zone and data quality counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.operators.cleaning import derive_features, numeric_names
from tripclock.operators.features import process_trips
from tripclock.operators.frames import cached
from tripclock.operators.quality import daily_fault_counts
from tripclock.operators.zones import count_zone_visits, with_threshold
from tripclock.schema import CLEANED_FEATURES
from tripclock.settings import DEFAULTS, Settings
from tripclock.sources.cleaning_state import CleaningState
from tripclock.sources.inputs import read_processed_trips, stream_table
from tripclock.sources.tables import Workspace
from tripclock.streaming.runner import run_stream, upsert_aggregates

_CLEANED_COLUMNS = {
    "id": "string",
    "pickup_datetime": "timestamp_ntz",
    **CLEANED_FEATURES,
}


def stream_clean_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean incoming test trips with the saved zones and medians, and append them to a table.

    If ``out_dir`` has no saved zones and medians, they are first fitted on the training trips.
    """
    workspace = Workspace.open(spark, out_dir)
    state = CleaningState(workspace)
    table = workspace.table("cleaned_arrivals")
    if not state.exists():
        train = read_processed_trips(spark, data_dir)
        numeric_cols = numeric_names(CLEANED_FEATURES)
        state.fit_zones(train, settings.busy_zone_quantile)
        with cached(
            derive_features(train, state.zones()).select(*numeric_cols)
        ) as raw_features:
            state.fit_medians(raw_features, numeric_cols)
    cleaner = state.cleaner()

    def write_batch(trips: DataFrame, batch_name: str) -> None:
        table.append(
            cleaner.apply(process_trips(trips)).select(*_CLEANED_COLUMNS), batch_name
        )

    run_stream(
        stream_table(spark, data_dir, "trips_test"),
        workspace,
        "cleaned_arrivals",
        write_batch,
    )
    return table.read(or_empty=", ".join(map(" ".join, _CLEANED_COLUMNS.items())))


def stream_zone_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update pickup and dropoff counts per zone and flag high-traffic zones."""

    def flag_busy_zones(visits: DataFrame) -> DataFrame:
        zone_counts = with_threshold(visits, settings.busy_zone_quantile)
        return zone_counts.withColumn(
            "is_high_traffic", F.col("visits") >= F.col("threshold")
        )

    visits = count_zone_visits(stream_table(spark, data_dir, "trips_train"))
    df = upsert_aggregates(
        visits, ["zone"], Workspace.open(spark, out_dir), "zone_counts", flag_busy_zones
    )
    return df.select("zone", "pickups", "dropoffs", "is_high_traffic")


def stream_quality_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of trips and each data quality issue by pickup date, including late trips."""
    counts = daily_fault_counts(stream_table(spark, data_dir, "trips_train"))
    return upsert_aggregates(
        counts, ["pickup_date"], Workspace.open(spark, out_dir), "daily_faults"
    )
