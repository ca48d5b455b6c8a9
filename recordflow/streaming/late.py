"""Records a watermarked stream-stream join drops as too late, and the repair of their pairs.

Spark drops a join input row whose event time is at or below the watermark and only counts it.
The watermark that a micro-batch is judged by stands in the checkpoint's offset log; the rows at or
below it are the dropped ones, each named once. By default it is the watermark of the micro-batch
before. Queries started with ``SEVERAL_STATEFUL`` off go by their own, which all earlier input has set.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.streaming import outputs as out

LATE = "late"
SEVERAL_STATEFUL = "spark.sql.streaming.statefulOperator.allowMultiple"


def late_threshold(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The time in milliseconds at or below which the rows of a micro-batch are too late."""
    judged_by = batch_id - 1 if spark.conf.get(SEVERAL_STATEFUL, "true") == "true" else batch_id
    if judged_by < 0:
        return 0
    lines = [row.value for row in spark.read.text(f"{checkpoint}/offsets/{judged_by}").collect()]
    return next(json.loads(line)["batchWatermarkMs"] for line in lines if "batchWatermarkMs" in line)


def write_late(inputs: DataFrame, attempt: out.BatchAttempt, checkpoint: str) -> None:
    """Write the late rows of one micro-batch of join inputs."""
    threshold = late_threshold(inputs.sparkSession, checkpoint, attempt.batch_id)
    attempt.write(inputs.where(F.unix_millis("ts") <= threshold), LATE)
