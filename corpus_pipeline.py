"""From raw documents to token ids: the stages of corpus preparation.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns documents with their columns unchanged; the
last returns their encodings.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import bpe, decontaminate, near_duplicates, personal_data, quality
from ringledger.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the compression classifier takes for bad."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the text by its kind; n_chars follows the text."""
    redacted = docs.withColumn("text", personal_data.redact("text", personal_data.fit(docs)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_copies),
    ("benchmark", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.  What a stage
    returns is written to a new folder beside the session's checkpoints and
    read again by the next."""
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}")
        stage(spark, docs, root).write.parquet(path.toString())
        docs = spark.read.parquet(path.toString())
        if before is not None:  # the stage before it, written above, is no longer read
            before.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        before = path
    return docs
