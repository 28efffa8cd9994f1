"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from propensia.llm import (
    divergence,
    embedding_dedup,
    histogram_packing,
    importance,
    language_model,
    mixing,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
    warc,
)
from propensia.llm.columns import words
from propensia.llm.scratch import new_folder, stored
from propensia.plans.store import location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measurements, failed rules, and whether the prose policy keeps it."""
    judged = _table(spark, folder, "documents").select("doc_id", quality_rules.ledger(F.col("text")).alias("ledger"))
    measured, failures = F.col("ledger.measured"), F.col("ledger.failures")
    return judged.select(
        "doc_id",
        *(measured[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality_rules.passes(failures, quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(failures, quality_rules.PROSE).alias("kept"),
        failures.alias("failures"),
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to seekable files, and check-sum what is read back."""
    files = token_files.write_token_files(
        _table(spark, folder, "documents"), new_folder(spark, "token-files"), _tokenizer("byte_bpe_50k.json"), end_id=2
    )
    index = token_files.read_index(files)
    ids = token_files.read_ids(*(F.col(name) for name in ("file", "frame_at", "frame_bytes", "checksum", "id_bytes")))
    return index.select("doc_id", "start", "n_tokens", token_files.crc32(ids).alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    )
    cache = location(spark, folder, "token_counts")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash of 4-word shingles and its group of near duplicates within 4 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier ones, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = substring_dedup.drop_duplicate_passages(docs, window=50, counts="counts")
    return cut.select("doc_id", "counts.n_words", "counts.n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    measured, parts = mixing.mix(_table(spark, folder, "documents"))
    taken = parts.groupBy("row").agg(F.sum("n").alias("taken"))
    return measured.join(taken, "row", "left").drop("row").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    pieces = packing.pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0, keep_ids=False)
    return packing.pack(pieces.drop("ids"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates by cosine, its group, and whether it stands for the group."""
    found = embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages"), new_folder(spark, "web-archives")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a language model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def full_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands when all training sequences of 2,048 tokens are full."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    packed = histogram_packing.pack(histogram_packing.encoded(docs, _tokenizer("word_bpe_49k.json"), end_id=1), room=2048)
    pieces = packed.select(
        "doc_id",
        (F.octet_length("ids") / histogram_packing.ID.itemsize).cast("long").alias("doc_tokens"),
        F.explode(F.arrays_zip("pieces", histogram_packing.checksums(F.col("ids"), F.col("pieces")).alias("ids_crc32"))).alias("found"),
    )
    return pieces.select(
        "doc_id", "found.pieces.start", "found.pieces.length", "found.ids_crc32", "doc_tokens", "found.pieces.sequence_id", "found.pieces.offset"
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    docs, target = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    scored = stored(importance.scored(docs, target).drop("text"), "importance")
    return importance.draw(scored, percent=5).select("doc_id", "importance.n_features", "importance.weight", "importance.score", "rank")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and each source's most telling words."""
    return divergence.audit(_table(spark, folder, "documents"))
