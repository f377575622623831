"""Temporary storage shared by all executors, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from counthouse.sources.folder import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "early_removals", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "counthouse").path
    )
    return spark.sparkContext.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage, deleted by default when the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"counthouse-{purpose}")
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove_now)
    return folder.path


@contextmanager
def short_lived_work() -> Iterator[None]:
    """Delete this context's work folders on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads from it.

    This truncates lineage like a checkpoint. It also enables downstream column pruning and gives
    the optimizer accurate size statistics, whereas estimates grow with every join in a loop.
    """
    spark = rows.sparkSession
    path = f"{create_work_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Materializes each iteration's state, deleting the previous checkpoint once the new one is written."""

    def __init__(self):
        self._previous = ExitStack()
        if stack := _cleanup_stack.get():
            stack.callback(self.finish)

    def __call__(self, rows: DataFrame) -> DataFrame:
        current_stack = ExitStack()
        token = _cleanup_stack.set(current_stack)
        try:
            materialized_df = materialize(rows)
        finally:
            _cleanup_stack.reset(token)
        self.finish()
        self._previous = current_stack
        return materialized_df

    def finish(self) -> None:
        """Delete the most recent checkpoint."""
        self._previous.close()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
