"""Tumbling windows of landing time as restartable streams that lose no record silently.

Spark's windowed aggregation drops records behind the watermark without a trace. These streams
keep them. Each micro-batch (``foreachBatch``) is processed as a batch job:

1. records whose window was closed by earlier micro-batches go to the late output;
2. the others are added to a log of records, one ``batch_id=N`` folder for each micro-batch;
3. windows that the watermark (largest landing time so far minus the delay) has now passed are
   aggregated from the part of the log that still holds open windows, and written.

Outputs, log and progress of a micro-batch are replaced when it is replayed after a failure.
``close`` writes the windows still open once the input is complete, and then reports late records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.records import one_per_seq
from tidemark.streaming.carried import LostState

PROGRESS = "watermark BIGINT, oldest BIGINT"


class LateRecords(RuntimeError):
    """Raised at the end of the input when records landed after their window had closed."""


def _end():
    return F.unix_micros("window_end")


@dataclass(frozen=True)
class LandingWindows:
    """Windows of ``size`` over records with ``seq`` and ``arrived_at``.

    ``totals`` aggregates records that carry ``window_start`` and ``window_end``; ``write`` takes its
    result and a micro-batch id, and must replace what it wrote for that id before. With ``copies``,
    records of equal ``seq`` are deliveries of one record, and count once.
    """

    size: str
    delay: str
    totals: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, int], None]
    late_dir: str
    checkpoint: str
    copies: bool = False

    def start(self, records: DataFrame, trigger: dict | None = None):
        """Start the stream; it resumes from its checkpoint."""
        return (
            records.writeStream.foreachBatch(self._each)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def close(self, spark: SparkSession) -> None:
        """Write the windows still open. Raises ``LateRecords`` afterwards if any record was late.

        If more input lands all the same, the next micro-batch replaces what this has written.
        """
        try:
            last = spark.read.parquet(f"{self.checkpoint}/progress").agg(F.max("batch_id")).first()[0]
        except AnalysisException:
            return
        watermark, oldest = self._progress(spark, last)
        self._write_closed(self._log(spark, oldest, last).where(self._after(watermark)), last + 1)
        late = spark.read.parquet(self.late_dir).where(F.col("batch_id") <= last)
        n = late.select("seq").distinct().count() if self.copies else late.count()
        if n:
            raise LateRecords(f"{n} records landed after their window had closed; see {self.late_dir}")

    def _each(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, oldest = self._progress(spark, batch_id - 1)
        window = F.window("arrived_at", self.size).alias("w")
        rows = batch.select("*", window).select(
            *batch.columns, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).persist()
        try:
            latest = F.max(F.unix_micros(F.col("arrived_at") - F.expr(f"INTERVAL '{self.delay}'")))
            watermark = max((w for w in (before, rows.agg(latest).first()[0]) if w is not None), default=None)
            rows.where(self._after(before)).write.mode("overwrite").parquet(f"{self._records}/batch_id={batch_id}")
            late = rows.where(~self._after(before))
            if self.copies and not late.isEmpty():
                late = self._not_copies(late, batch_id)
            late.write.mode("overwrite").parquet(f"{self.late_dir}/batch_id={batch_id}")
        finally:
            rows.unpersist()
        log = self._log(spark, oldest, batch_id).where(self._after(before))
        self._write_closed(log.where(~self._after(watermark)), batch_id)
        still_open = log.where(self._after(watermark)).agg(F.min("batch_id")).first()[0]
        progress = [(watermark, batch_id + 1 if still_open is None else still_open)]
        spark.createDataFrame(progress, PROGRESS).write.mode("overwrite").parquet(
            f"{self.checkpoint}/progress/batch_id={batch_id}")

    @property
    def _records(self) -> str:
        return f"{self.checkpoint}/records"

    def _after(self, watermark: int | None):
        """True for records of windows that end after ``watermark``."""
        return F.lit(True) if watermark is None else _end() > watermark

    def _write_closed(self, records: DataFrame, batch_id: int) -> None:
        records = records.drop("batch_id")
        self.write(self.totals(one_per_seq(records) if self.copies else records), batch_id)

    def _not_copies(self, late: DataFrame, batch_id: int) -> DataFrame:
        """Late records that aren't further deliveries of counted ones, which landed at the same time."""
        first, last = late.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        counted = self._log(late.sparkSession, 0, batch_id - 1).where(F.col("arrived_at").between(first, last))
        return one_per_seq(late).join(counted.select("seq"), "seq", "left_anti")

    def _log(self, spark: SparkSession, first: int, last: int) -> DataFrame:
        folders = [f"{self._records}/batch_id={n}" for n in range(min(first, last), last + 1)]
        return spark.read.option("basePath", self._records).parquet(*folders)

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int]:
        if batch_id < 0:
            return None, 0
        try:
            return tuple(spark.read.schema(PROGRESS).parquet(f"{self.checkpoint}/progress/batch_id={batch_id}").first())
        except AnalysisException as error:
            raise LostState(f"no progress of micro-batch {batch_id} in {self.checkpoint}") from error
