"""The recommended settings are ones Spark accepts."""

from logweave.session import recommended_conf


def test_recommended_settings_are_accepted(spark):
    conf = recommended_conf(16)
    assert conf["spark.sql.shuffle.partitions"] == "16"
    before = dict(spark.conf.getAll)
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key in conf:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)
