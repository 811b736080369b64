"""Tests for caching training data between boosting passes."""

from tripclock.models.boosting import BoostedTrees, grow
from tripclock.models.feature_sets import FeatureSet
from tripclock.schema import TARGET
from tripclock.settings import BoostingSettings


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(spark):
    df = spark.range(500).selectExpr(
        "double(id % 50) AS km", f"double(id % 99) {TARGET}"
    )
    ensemble = BoostedTrees.begin(
        df, FeatureSet("toy", ["km"]), BoostingSettings(trees=1)
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    levels = []
    existing_ids = set(get_cached_rdds())

    def record_storage_levels():
        levels.extend(
            rdd.getStorageLevel()
            for rdd_id, rdd in get_cached_rdds().items()
            if rdd_id not in existing_ids
        )

    grow(df, [ensemble], after_pass=record_storage_levels)
    assert levels and all(level.deserialized() and level.useDisk() for level in levels)
