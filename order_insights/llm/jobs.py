"""The text operators over the tables of a folder, with production settings.

Every function takes a session and the folder that holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``, reads whole tables, and returns the full result. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import new_run_dir
from . import (
    exact_copies,
    infilling,
    language,
    license_scan,
    near_copies,
    packing,
    piece_counts,
    piece_transducer,
    secret_scan,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
)
from .shared import stored

#: Documents that score at least this count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a quarter of them by a hash of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    return toxicity.train(*toxicity.sample(docs, labels.where(~held_out(F.col("doc_id")))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3)."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    docs = _table(spark, tables_dir, "documents")
    texts, langs = language.sample(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, language.train(texts, langs) if texts else None)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, as counts and checksums, and whether decoding restores the text."""
    return piece_transducer.encode_pieces(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document."""
    return piece_counts.count_pieces(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key-like value in the documents with its score and verdict; values are given as hashes."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    found = secret_scan.scan(_table(spark, tables_dir, "documents"), model)
    return found.select("doc_id", "place", F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: a row for each piece of a document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_copies.near_copies(spark, _table(spark, tables_dir, "documents"), words_per_shingle=3, most_bits=3)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every vector whose id is divisible by 50."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compact files and list the documents as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read(spark, path)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_copies.exact_copies(spark, _table(spark, tables_dir, "documents"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it was cut, and hashes of the output and of the text restored from it."""
    found = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in every document, with labels joined by commas."""
    found = license_scan.scan(spark, _table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def vector_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable vector, its label's total error, and a hash of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.fit(vectors)
    numbers = ",".join(str(x) for part in codebooks or [] for entry in part for x in entry)
    codes = stored(spark, vector_codes.compress(vectors.select("vec_id", "embedding", "label"), codebooks), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
