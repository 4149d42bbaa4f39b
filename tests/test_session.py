"""Tests for session cloning and DataFrame checkpointing."""

from pyspark.sql import SparkSession

from keepstep.bounded import local_frame
from keepstep.session import checkpoint_frame, clone_session
from tests.support import as_multiset, create_test_table


def test_clone_prefers_parent_config_over_defaults_and_leaves_parent_unchanged(spark):
    parent = clone_session(spark, {"orc.compress.size": "1024"})
    clone = clone_session(
        parent,
        {"orc.stripe.size": "1"},
        {"orc.compress.size": "2", "orc.block.size": "3"},
    )

    assert [
        clone.conf.get(f"orc.{name}.size") for name in ("compress", "stripe", "block")
    ] == ["1024", "1", "3"]
    assert parent.conf.get("orc.stripe.size", None) is None


def test_clone_inherits_redacted_secrets(spark):
    # Dummy secret for testing.
    parent = clone_session(spark, {"fs.s3a.secret.key": "made-up"})
    assert clone_session(parent, {}).conf.get("fs.s3a.secret.key") == "made-up"


def test_clone_skips_static_config_set_after_startup(spark):
    parent = SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert clone_session(parent, {}).range(3).count() == 3


def test_checkpoint_survives_source_overwrite(spark, space):
    table = create_test_table(space, [(1,)], "id int")
    checkpointed_df = checkpoint_frame(table.read())
    table.overwrite_partitions(local_frame(spark, [(2,)], "id int"))
    assert as_multiset(checkpointed_df) == as_multiset([(1,)])
