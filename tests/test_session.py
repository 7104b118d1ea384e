"""Session settings: what the cluster or the caller has set stays."""

from __future__ import annotations

from shoplens.session import build_session


def test_given_settings_survive(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "17"
        asked = build_session(extra_conf={"spark.sql.shuffle.partitions": "40"})
        assert asked.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
