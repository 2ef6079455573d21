"""Test that Spark JVMs enable transparent huge pages where supported, without overriding other options."""

import os
import sys

from pyspark.sql import SparkSession

from epitherm.session import build_session

HUGE_PAGES_FLAG = "-XX:+UseTransparentHugePages"
EXECUTOR_OPTIONS = "spark.executorEnv.JDK_JAVA_OPTIONS"


def capture_session_settings(
    monkeypatch, platform: str, environment: dict, settings: dict | None = None
) -> dict:
    """Return the Spark config that ``build_session`` would use for the given platform and environment."""
    monkeypatch.setattr(sys, "platform", platform)
    monkeypatch.setattr(os, "environ", environment)
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    )
    return build_session(settings=settings)


def test_driver_jvm_enables_huge_pages_on_linux(spark):
    jvm_args = (
        spark._jvm.java.lang.management.ManagementFactory.getRuntimeMXBean().getInputArguments()
    )
    assert (HUGE_PAGES_FLAG in jvm_args) == (sys.platform == "linux")


def test_executors_enable_huge_pages_without_overriding_cluster_java_options(
    monkeypatch,
):
    conf = capture_session_settings(monkeypatch, "linux", {})
    assert conf[EXECUTOR_OPTIONS] == HUGE_PAGES_FLAG
    assert not [key for key in conf if key.endswith("JavaOptions")]


def test_user_jvm_options_are_preserved(monkeypatch):
    environment = {"JDK_JAVA_OPTIONS": "-Xss4m"}
    conf = capture_session_settings(
        monkeypatch, "linux", environment, {EXECUTOR_OPTIONS: "-Xss8m"}
    )
    assert (environment, conf[EXECUTOR_OPTIONS]) == (
        {"JDK_JAVA_OPTIONS": "-Xss4m"},
        "-Xss8m",
    )


def test_huge_pages_flag_is_omitted_on_unsupported_platforms(monkeypatch):
    environment = {}
    assert EXECUTOR_OPTIONS not in capture_session_settings(
        monkeypatch, "darwin", environment
    )
    assert not environment
