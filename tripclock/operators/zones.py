"""Find the busiest grid zones and flag trips that start or end in them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.functions.numbers import indicator
from tripclock.operators.features import add_zones
from tripclock.operators.frames import checkpoint_frame, nullify_non_finite
from tripclock.operators.joins import Lookup
from tripclock.operators.quantiles import column_quantiles
from tripclock.schema import COORDINATE_COLUMNS

BUSY_ZONES_SCHEMA = "zone string, visits bigint, threshold double"


def count_zone_visits(trips: DataFrame) -> DataFrame:
    """Count ``pickups``, ``dropoffs`` and total ``visits`` per zone. Supports streaming input."""
    zoned_df = add_zones(nullify_non_finite(trips.select(*COORDINATE_COLUMNS)))
    endpoints_df = zoned_df.select(
        F.posexplode(F.array("pickup_zone", "dropoff_zone")).alias("end", "zone")
    )
    return (
        endpoints_df.filter(F.isnotnull("zone"))
        .groupBy("zone")
        .agg(
            F.count_if(F.col("end") == 0).alias("pickups"),
            F.count_if(F.col("end") == 1).alias("dropoffs"),
            F.count("*").alias("visits"),
        )
    )


def with_threshold(visits: DataFrame, quantile: float) -> DataFrame:
    """Add ``threshold``, the exact quantile of ``visits`` over all zones."""
    visits = checkpoint_frame(visits)
    threshold = column_quantiles(visits, ["visits"], [quantile])["visits"].quantile(
        quantile
    )
    return visits.withColumn("threshold", F.lit(threshold).cast("double"))


def find_busy_zones(trips: DataFrame, quantile: float) -> DataFrame:
    """Return the zones whose visit count is at or above the given quantile, including ties."""
    visits = with_threshold(count_zone_visits(trips).select("zone", "visits"), quantile)
    return visits.filter(F.col("visits") >= F.col("threshold"))


class BusyZones:
    """A lookup of high-traffic zones, used to flag trips."""

    def __init__(self, zones: DataFrame):
        self.zones = zones
        self._lookup = Lookup.of(
            zones.select("zone", F.lit(True).alias("busy")), ["zone"]
        )

    def flag(self, trips: DataFrame) -> DataFrame:
        """Add 0/1 flags for a busy pickup zone, a busy dropoff zone, and either of them."""
        flag_cols = {
            "pickup_zone": "pickup_high_traffic",
            "dropoff_zone": "dropoff_high_traffic",
        }
        if not flag_cols.keys() <= set(trips.columns):
            return trips
        for zone_col, flag_col in flag_cols.items():
            trips = self._lookup.renamed(zone=zone_col, busy=flag_col).attach(trips)
        flagged_df = trips.withColumns(
            {c: indicator(F.col(c)) for c in flag_cols.values()}
        )
        return flagged_df.withColumn(
            "high_traffic_route", F.greatest(*flag_cols.values())
        )
