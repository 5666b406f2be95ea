"""Tests for scoped Spark session settings."""

import time
from concurrent.futures import ThreadPoolExecutor

from streamlens.session import scoped_settings

SETTING_KEY = "spark.streamlens.test.setting"


def test_default_is_overridden_by_session_but_not_by_other_thread_scope(spark):
    def get_setting_with_default():
        with scoped_settings(spark, {}, defaults={SETTING_KEY: "default"}):
            return spark.conf.get(SETTING_KEY, None)

    with ThreadPoolExecutor(1) as pool:
        with scoped_settings(spark, {SETTING_KEY: "mine"}):
            future = pool.submit(get_setting_with_default)
            time.sleep(0.2)
            assert get_setting_with_default() == "mine"
        assert future.result() == "default"
    assert spark.conf.get(SETTING_KEY, None) is None
