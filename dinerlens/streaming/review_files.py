"""Reviews as they arrive: stored once each, and scored by a saved model.

Both jobs run over a stream of reviews and go on after a stop where the last run ended. The
ids seen so far are part of the stream's checkpoint, so a copy is recognised however much
later it arrives, and stored files are never read again. The ids need room that grows with
the reviews: keep them on disk with the RocksDB state store, which ``build_session`` sets.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinerlens.operators.models import NEGATIVE, POSITIVE
from dinerlens.operators.usefulness import review_inputs, usefulness
from dinerlens.sources.files import REVIEW_SCHEMA


def review_stream(spark: SparkSession, folder: str, form: str = "json", files_per_batch: int = 1000) -> DataFrame:
    """Reviews of the files in ``folder`` as a stream; files that arrive later are read too.

    Records without a review_id are left out; undated reviews stay.
    """
    schema = REVIEW_SCHEMA.replace("TIMESTAMP_NTZ", "TIMESTAMP")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).format(form)
    return reader.load(folder).where("review_id IS NOT NULL")


def _start(rows: DataFrame, target: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start(target)


def store_reviews(reviews: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each review of a stream to the table ``target`` once, whenever its copies arrive.

    With ``trigger_once`` the query takes what is there in batches and stops.
    """
    return _start(reviews.dropDuplicates(["review_id"]), target, checkpoint, trigger_once)


def score_reviews(
    reviews: DataFrame, tables: tuple[DataFrame, DataFrame, DataFrame], model: PipelineModel, target: str,
    checkpoint: str, trigger_once: bool = True,
) -> StreamingQuery:
    """Append the model's verdict on each review of a stream to the table ``target``.

    ``tables`` are businesses, distinct reviewers and ZIP incomes. Nothing is fitted here.
    """
    scored = usefulness(model, review_inputs(reviews.dropDuplicates(["review_id"]), *tables))
    verdict = F.when(F.col("probability") > 0.5, POSITIVE).otherwise(NEGATIVE)
    return _start(scored.withColumn("prediction", verdict), target, checkpoint, trigger_once)
