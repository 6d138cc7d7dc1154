"""Spark sessions for the CLI and for steps that need custom config. Jobs work with any session."""

import threading
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles a few hundred classes, and reuses most of them for each month or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[SparkSession] = Counter()
_applied_defaults: defaultdict[SparkSession, set[str]] = defaultdict(set)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the one from ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tripflow").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``; ``spark`` is unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items() - defaults.items():
        if name not in defaults or session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Apply a config default for the actions in the block, unless the session sets it explicitly.

    Blocks may overlap across threads; the last one to exit unsets the value.
    """
    with lasting_defaults(spark):
        with _settings_lock:
            if name in _applied_defaults[spark] or spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                _applied_defaults[spark].add(name)
        yield


@contextmanager
def lasting_defaults(spark: SparkSession) -> Iterator[None]:
    """Prevent any thread from unsetting a :func:`default_setting` value until this block exits.

    Partitioned writes need this: a write planned for concurrent file writers fails if the limit
    reverts to a single writer.
    """
    with _settings_lock:
        _settings_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[spark] -= 1
            if not _settings_ref_counts[spark]:
                del _settings_ref_counts[spark]
                for name in _applied_defaults.pop(spark, ()):
                    spark.conf.unset(name)
