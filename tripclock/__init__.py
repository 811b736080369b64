"""Trip-duration analytics on Spark: ingest, validate, profile, clean, train, score and monitor."""

from tripclock.session import build_session
from tripclock.settings import BoostingSettings, Settings

__all__ = ["BoostingSettings", "Settings", "build_session"]
