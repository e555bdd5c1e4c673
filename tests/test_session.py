"""Session helpers: settings sized from input volume, and the checkpoint folder."""

from __future__ import annotations

from linemill.session import build_session, checkpoint_dir, scale_conf, session_with


def test_scale_conf_sizes_partitions_from_input():
    conf = scale_conf(input_bytes=100 * 2**40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 256 << 20
    assert conf["spark.sql.adaptive.enabled"] == "true"
    small = scale_conf(input_bytes=1 << 20, cores=16)
    assert int(small["spark.sql.shuffle.partitions"]) == 32


def test_checkpoint_dir_uses_the_session_setting(spark):
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()


def test_another_session_of_one_built_with_settings_of_the_application(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    try:
        changed = build_session(conf={"spark.checkpoint.dir": f"{folder}-2", "spark.sql.shuffle.partitions": "7"})
        other = session_with(changed, {"spark.sql.files.openCostInBytes": "5"})
        assert other.conf.get("spark.sql.shuffle.partitions") == "7"
        assert other.conf.get("spark.sql.files.openCostInBytes") == "5"
    finally:
        build_session(conf={"spark.checkpoint.dir": folder, "spark.sql.shuffle.partitions": "8"})
