"""Set up the Spark session and the shared directory for checkpoints and default outputs."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen for line parsing or feature derivation exceeds HotSpot's JIT size limit.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Reduce per-query overhead, since jobs run many short queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session: the number of jobs using the override, and the stack that restores the original limit.
_method_limit_overrides: dict[SparkSession, tuple[int, ExitStack]] = {}
_method_limit_lock = threading.Lock()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Leave ``master`` unset under ``spark-submit``.

    Results do not depend on this configuration, so any other session also works.
    """
    builder = SparkSession.builder.appName("tripclock")
    builder = builder.config(map=_DEFAULT_OPTIONS | (options or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark options, restoring the caller's configuration on exit."""
    original_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_short_methods(job: Callable) -> Callable:
    """Decorate a job to cap its session's codegen method size at HotSpot's JIT compilation limit.

    Larger methods are interpreted, which takes about three times as long. The original setting is
    restored when the last concurrent job in the session finishes.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with _method_limit_lock:
            active_jobs, exit_stack = _method_limit_overrides.get(
                spark, (0, ExitStack())
            )
            if not active_jobs:
                overrides = {
                    HUGE_METHOD_LIMIT_KEY: _DEFAULT_OPTIONS[HUGE_METHOD_LIMIT_KEY]
                }
                exit_stack.enter_context(temporary_options(spark, overrides))
            _method_limit_overrides[spark] = active_jobs + 1, exit_stack
        try:
            return job(spark, *args, **kwargs)
        finally:
            with _method_limit_lock:
                active_jobs, _ = _method_limit_overrides.pop(spark)
                if active_jobs > 1:
                    _method_limit_overrides[spark] = active_jobs - 1, exit_stack
                else:
                    exit_stack.close()

    return wrapper


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripclock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
