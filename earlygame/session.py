"""Helpers for configuring a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance; the jobs give the same results in any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Orphaned logs share one match id, so splitting the skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen over the wide log can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression costs more than planning the wide tables does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Over TCP every Python task waits for a delayed ACK, which adds up in long training runs. Local
# mode only, because container paths on a cluster may exceed the Unix socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}
MAX_PARALLEL_ACTIONS = 16

_settings_lock = Lock()
# Maps (session, config key) to the original value, followed by each active override in order.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    app_name: str = "earlygame",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if master and master.partition("[")[0] == "local":
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block.

    Blocks may overlap, including across threads. The most recent active override takes precedence,
    and the original value is restored when the last block exits.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            original = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _active_overrides.setdefault((spark, key), {None: original})[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _active_overrides[spark, key]
    del overrides[token]
    *earlier, latest = overrides.values()
    if not earlier:
        del _active_overrides[spark, key]
    if latest is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its classes with cloudpickle, so each worker loads them only once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_in_parallel(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run `action` on each item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
