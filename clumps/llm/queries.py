"""Corpus analyses over a folder of tables, each a function of (spark, folder).

Every function applies one operator of this package to a whole table and
returns compact digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clumps.llm.chat import format_chats, gather_messages, read_turns, unescaped
from clumps.llm.decontamination import benchmark_overlap, contaminated
from clumps.llm.language_model import fit_language_model, score_texts
from clumps.llm.packing import pack
from clumps.llm.quality import SAMPLE_ROWS as QUALITY_ROWS
from clumps.llm.quality import fit_quality, score_quality
from clumps.llm.repeated_text import remove_repeats
from clumps.llm.secrets import find_secrets
from clumps.llm.simhash import near_duplicate_groups
from clumps.llm.site_style import extract_main_text
from clumps.llm.text import labelled_sample
from clumps.llm.toxicity import SAMPLE_ROWS as TOXICITY_ROWS
from clumps.llm.toxicity import fit_toxicity, score_toxicity
from clumps.llm.vector_neighbours import near_vectors
from clumps.llm.whitening import fit_whitening, identity_error, whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(n: int) -> Column:
    """The part, out of ``n``, that a document belongs to when models are fitted and tested."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def word_tokenizer() -> str:
    """Definition of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and whether it is contaminated."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    o = F.col("overlap")
    return benchmark_overlap(documents, table(spark, folder, "benchmark")).select(
        "doc_id",
        o["n_words"].alias("n_words"),
        o["n_hit"].alias("n_hit"),
        F.size(o["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", o["items"]).cast("binary"), 256).alias("items_sha256"),
        contaminated(o).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash in hex and the smallest document id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), max_bits=2, shingle=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences and a checksum of its token ids."""
    pieces = pack(table(spark, folder, "documents"), word_tokenizer(), length=4096, end_id=2)
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long").alias("offset")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its text is of good quality."""
    documents, held_out = table(spark, folder, "documents"), fold(5) == 0
    model = fit_quality(labelled_sample(documents, table(spark, folder, "labels"), "quality", ~held_out, QUALITY_ROWS))
    return score_quality(documents.select("doc_id", "text"), model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its text is toxic."""
    documents, held_out = table(spark, folder, "documents"), fold(5) == 0
    model = fit_toxicity(labelled_sample(documents, table(spark, folder, "labels"), "toxic", ~held_out, TOXICITY_ROWS))
    score = F.col("toxicity")["score"]
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under a class-based bigram model and under single-word frequencies."""
    documents, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold(7) == 2
    model = fit_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it has, and where all secrets are."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter(secrets, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(secrets).alias("spans")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the texts to learn, both read back from the formatted text."""
    chats = format_chats(gather_messages(conversations)).select("conv_id", "formatted", "loss_spans")
    formatted = F.col("formatted")
    learnt = F.transform("loss_spans", lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    read = chats.select("conv_id", "formatted", read_turns(formatted).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats in the corpus, and a digest of the rest."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many vectors of its label are close to it, and its near-duplicate group."""
    return near_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and strongest direction: its whitened coordinate, with measures of the fit."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=8)
    white = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(white, len(model.variances))).alias("identity_error"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article, without what surrounds it."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
