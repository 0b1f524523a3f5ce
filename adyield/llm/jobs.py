"""The training-data jobs over a folder of tables, each taking ``(spark, folder)``.

``documents``, ``pages``, ``embeddings`` and ``labels`` are read from Parquet.
Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import (
    fingerprints,
    merkle,
    mixing,
    near_duplicate_groups,
    pieces,
    quality,
    repeated_text,
    surrogates,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
    warc,
)
from adyield.llm.frames import read_bytes, written
from adyield.llm.labels import held_out

END_ID = 2
TOXIC_SCORE = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    return read_bytes(os.path.join(os.environ["TOKENIZER_DIR"], name))


def surrogate_key() -> str:
    """The secret that surrogates depend on; a fixed one makes results repeatable where none is set."""
    return os.environ.get("SURROGATE_KEY", "adyield")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: each page's payload size, digest and reference."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and read them back: place, number and checksum of ids."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), END_ID, _partitions(spark))
    size = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(files).select("doc_id", "start", size, F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how they follow an edit."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"), _partitions(spark))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned outside the hold-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.col("n_pieces").alias("n_tokens"), F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from preference pairs outside the hold-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))
    score = F.col("quality_score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= quality.CUT_SCORE).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % similar."""
    return near_duplicate_groups.group_near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced; the key comes from SURROGATE_KEY."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as codes of four bytes, with their error and that of their label."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    codes = vector_codes.with_label_error(written(codes, "vector-codes"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return codes.select("vec_id", "code", "error", "label_error", digest)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which every third text changed its case."""
    docs = _table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(*others, F.col("text")).alias("leaf"), merkle.leaf_digest(*others, text).alias("found"))
    proofs = merkle.prove_leaves(leaves).withColumn("folded_root", merkle.fold(F.col("found"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier one holds."""
    left = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
