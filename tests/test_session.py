import pytest

from afterclick.session import (
    shuffle_partitions,
    run_concurrently,
    apply_runtime_defaults,
    with_shuffle_partitions,
)


def test_runtime_defaults_skip_config_group_with_user_override(spark):
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    apply_runtime_defaults(custom_session)
    assert custom_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        custom_session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
        is None
    )
    assert (
        custom_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


@pytest.mark.parametrize(
    "setting, size",
    [
        ("files.maxPartitionBytes", "32MB"),
        ("adaptive.advisoryPartitionSizeInBytes", "16MB"),
    ],
)
def test_runtime_defaults_use_small_partitions_unless_overridden(spark, setting, size):
    default = spark.newSession()
    custom = spark.newSession()
    custom.conf.set(f"spark.sql.{setting}", "1GB")
    assert [
        apply_runtime_defaults(session).conf.get(f"spark.sql.{setting}")
        for session in (default, custom)
    ] == [size, "1GB"]


def test_with_shuffle_partitions_preserves_other_settings(spark, configure):
    configure(
        {"spark.sql.session.timeZone": "Asia/Kolkata", "fs.example.endpoint": "here"}
    )
    new_session = with_shuffle_partitions(spark, 3)
    assert (shuffle_partitions(new_session), shuffle_partitions(spark)) == (3, 8)
    assert new_session.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert new_session.conf.get("fs.example.endpoint") == "here"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
