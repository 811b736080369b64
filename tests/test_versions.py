"""Test that a table's content version is computed during the write."""

from tests.support import make_trip, make_trips_df
from tripclock.operators.versions import content_version


def test_rows_are_hashed_before_observe(spark, workspace, monkeypatch):
    trips_df = make_trips_df(
        spark, make_trip(), make_trip(), make_trip(pickup_latitude=-0.0)
    )
    observed_exprs = []
    original_observe = type(trips_df).observe

    def observe_spy(df, observation, *aggregates):
        observed_exprs.extend(map(str, aggregates))
        return original_observe(df, observation, *aggregates)

    monkeypatch.setattr(type(trips_df), "observe", observe_spy)
    stored_df = workspace.table("trips").replace_versioned(trips_df)
    assert observed_exprs and "xxhash64" not in " ".join(observed_exprs)
    assert workspace.table("trips").note("version") == content_version(trips_df)
    assert spark.read.parquet(*stored_df.inputFiles()).columns == trips_df.columns
