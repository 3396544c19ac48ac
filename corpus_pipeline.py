"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` takes the ``documents`` table through all stages and
returns the packed pieces. Every stage's result is written as Parquet below
``spark.checkpoint.dir`` and read again by the next one, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clumps.llm import toxicity
from clumps.llm.decontamination import benchmark_overlap, contaminated
from clumps.llm.packing import pack
from clumps.llm.queries import table, word_tokenizer
from clumps.llm.secrets import find_secrets, redacted
from clumps.llm.simhash import near_duplicate_groups
from clumps.llm.text import labelled_sample, unused_name
from clumps.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.

    Null and empty texts have no toxic evidence and stay. Repeated rows are judged alike. Without
    labelled documents of both kinds, every document gets the share of toxic labels as its score.
    """
    name = unused_name(docs, "toxicity")
    sample = labelled_sample(docs, table(spark, sf_dir, "labels"), "toxic", F.lit(True), toxicity.SAMPLE_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample), name=name)
    return scored.where(F.col(name)["score"] < 0.5).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes are linked by 2 or fewer bits.

    The row that Spark reads first stays, also of rows that are equal in every column. Null and empty
    texts are alike, so one of them stays. A very long text is hashed as a whole.
    """
    name = unused_name(docs, "row")
    numbered = docs.withColumn(name, F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered.select(name, "text"), max_bits=2, shingle=3, key=name)
    kept = groups.where(F.col(name) == F.col("component_id")).select(name)
    return numbered.join(kept, name, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages.

    Documents without words hold none. With an empty benchmark all documents stay.
    """
    name = unused_name(docs, "overlap")
    return benchmark_overlap(docs, table(spark, sf_dir, "benchmark"), name=name).where(~contaminated(name)).drop(name)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay, repeated rows and null texts too.

    ``n_chars``, where the table has it, is counted again for texts that change.
    """
    name = unused_name(docs, "secrets")
    found = find_secrets(docs, name=name).withColumn("text", redacted(F.col("text"), F.col(name)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens.

    A null or empty text is only its end mark. Longer texts than a sequence are cut into pieces.
    """
    return pack(docs, word_tokenizer(), length=4096, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
