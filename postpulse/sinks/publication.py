"""Publish a set of delimited datasets, recording progress so an interrupted job can resume."""

import logging
import threading
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from postpulse.session import create_local_df, run_concurrently
from postpulse.sinks.files import write_delimited, write_parquet
from postpulse.storage import Journal, get_storage_usage, scratch_scope

log = logging.getLogger(__name__)

type Audit = Callable[[str, str], None]

_LIKES_COLUMNS = ("likes", "total_likes")


class Publication:
    """Writes one job's datasets under ``output_dir`` and tracks their completion in a journal.

    ``inputs`` is any JSON document that changes when the job's inputs or settings do. If the last
    job in this directory had the same inputs and didn't finish, this one resumes it. Otherwise it
    starts over and overwrites everything.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, inputs: Mapping[str, Any]
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._lock = threading.Lock()
        self._journal = Journal(spark, f"{output_dir}/_journal")
        last_state = self._journal.latest
        is_resuming = last_state.get("inputs") == inputs and not last_state["finished"]
        completed = last_state["complete"] if is_resuming else {}
        self._state = {
            "inputs": inputs,
            "run": last_state["run"] + 1 if is_resuming else 1,
            "finished": False,
            "complete": {
                name: entry
                for name, entry in completed.items()
                if entry["size"] == self._size(name)
            },
        }
        self._journal.append(self._state)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive intermediate result to Parquet so a resumed run can reuse it."""
        path = f"{self._output_dir}/{name}"
        if name in self._state["complete"]:
            return self._spark.read.schema(df.schema).parquet(path)
        checkpointed_df = write_parquet(df, path)
        self._mark_complete(name, {})
        return checkpointed_df

    def publish(
        self,
        datasets: Mapping[str, Callable[[], DataFrame]],
        *,
        parallelism: int | None = None,
        single_file: bool = False,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Build and write the pending datasets, all at once or ``parallelism`` at a time.

        ``audit(name, path)`` is called after each dataset is written and before it is marked
        complete, and can abort the job by raising. Returns one row per dataset: ``row_count``,
        ``likes_sum`` as a control total, and the run that finished it.
        """
        completed = self._state["complete"]
        pending = [
            partial(self._publish_one, name, build_df, single_file, audit)
            for name, build_df in datasets.items()
            if name not in completed
        ]
        with scratch_scope(self._spark):
            run_concurrently(self._spark, pending, parallelism or len(datasets))
        self._journal.append(self._state | {"finished": True})
        return create_local_df(
            self._spark,
            [
                (name, *(completed[name][k] for k in ("rows", "likes", "run")))
                for name in datasets
            ],
            "dataset string, row_count bigint, likes_sum bigint, finished_in_run int",
        )

    def _publish_one(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        single_file: bool,
        audit: Audit | None,
    ) -> None:
        df = build_df()
        path = f"{self._output_dir}/{name}"
        observation = Observation()
        likes = next((col(c) for c in _LIKES_COLUMNS if c in df.columns), lit(None))
        observed_df = df.observe(
            observation,
            count("*").alias("rows"),
            F.sum(likes.cast("bigint")).alias("likes"),
        )
        write_delimited(observed_df, path, single_file=single_file)
        if audit:
            audit(name, path)
        self._mark_complete(name, observation.get)
        log.info("published %s with %d rows", path, observation.get["rows"])

    def _mark_complete(self, name: str, metrics: dict[str, Any]) -> None:
        entry = metrics | {"run": self._state["run"], "size": self._size(name)}
        with self._lock:
            self._state["complete"][name] = entry
            self._journal.append(self._state)

    def _size(self, name: str) -> dict[str, int] | None:
        return get_storage_usage(self._spark, f"{self._output_dir}/{name}")
