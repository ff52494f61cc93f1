"""How many texts Python tasks are handed at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows per Arrow batch. Spark's default of 10,000 is meant for narrow rows; as many texts take
#: hundreds of megabytes in the executor and its Python workers.
TEXTS_PER_BATCH = "1000"


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same documents, after setting the session's batch size for tables of texts."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return documents
