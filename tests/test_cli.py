import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tripclock import cli
from tripclock.plans.features import high_traffic_zones
from tripclock.session import ensure_checkpoint_dir
from tripclock.settings import DEFAULTS, BoostingSettings, Configuration, Settings


def test_job_reads_paths_and_settings_from_config(
    spark, small_dir, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    config = tmp_path / "config.toml"
    paths = f'[paths]\ndata_dir = "{small_dir}"\nout_dir = "{workspace.path}"\n'
    config.write_text(paths + "[settings]\nbusy_zone_quantile = 0.5\n")
    cli.main(
        [
            "high_traffic_zones",
            "--config",
            str(config),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected = high_traffic_zones(
        spark, small_dir, settings=Settings(busy_zone_quantile=0.5)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    assert_same_rows(workspace.table("high_traffic_zones").read(), expected)


def test_example_config_matches_defaults():
    example = Path(__file__).parents[1] / "tripclock.example.toml"
    assert Configuration.from_toml(example).settings == DEFAULTS


@pytest.mark.parametrize(
    "change", [{"loss": "absolute"}, {"max_depth": 9}, {"trees": 0}]
)
def test_invalid_boosting_settings_are_rejected(change):
    with pytest.raises(ValueError):
        BoostingSettings(**change)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
