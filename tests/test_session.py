import pytest

from newsmill.session import ObjectStoreConfig, configure
from newsmill.storage.scratch import materialize, scratch_folder

# Dummy endpoint and credentials for these tests.
STORE = ObjectStoreConfig("http://store.example:9000", "made-up-key", "made-up-secret")


def test_object_store_config_maps_endpoint_and_credentials_to_s3a_settings():
    assert STORE.settings() == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.access.key": "made-up-key",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    }


def test_no_default_credentials():
    assert ObjectStoreConfig().settings() == {}


def test_repr_omits_credentials():
    assert "made-up" not in repr(STORE)


def test_rejects_access_key_without_secret_key():
    with pytest.raises(ValueError, match="both"):
        ObjectStoreConfig(access_key="made-up-key")


def test_configure_preserves_session_tuning_but_overrides_time_zone(spark, settings):
    tuning_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    time_zone_key = "spark.sql.session.timeZone"
    settings({tuning_key: "false", time_zone_key: "Asia/Tokyo"})
    configure(spark)
    assert (spark.conf.get(tuning_key), spark.conf.get(time_zone_key)) == (
        "false",
        "UTC",
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            str(tmp_path)
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        ),
    )
    materialized = materialize(spark.range(3))
    assert materialized.count() == 3
    assert all(str(tmp_path) in file for file in materialized.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "table")
