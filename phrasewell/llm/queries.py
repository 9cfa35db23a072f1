"""Jobs that run the training-data operators on a data directory; each takes (spark, data_dir)."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewell.llm.byte_bpe import decode_ids, encode_texts
from phrasewell.llm.corpus import text_or_empty
from phrasewell.llm.decontamination import find_benchmark_leaks
from phrasewell.llm.html_extraction import extract_main_text, train_extractor
from phrasewell.llm.language import identify_languages, train_language_models
from phrasewell.llm.near_dedup import group_near_duplicates
from phrasewell.llm.packing import pack_sequences, compute_sequence_costs
from phrasewell.llm.quality import COUNT_COLUMNS, apply_rules, calibrate_rules
from phrasewell.llm.spelling_variants import ascii_lower, group_spellings, letter_runs
from phrasewell.llm.substring_dedup import remove_repeated_substrings
from phrasewell.llm.token_counts import count_tokens
from phrasewell.llm.token_files import read_token_documents, write_token_files
from phrasewell.llm.tokenizer import resolve_tokenizer_path
from phrasewell.llm.vector_codes import compress_vectors
from phrasewell.plans.common import resolve_output_folder
from phrasewell.scale.columns import with_computed
from phrasewell.scale.snapshots import snapshot
from phrasewell.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by="doc_id",
)
PAGES = Table("pages", "page_id bigint, url string, html string", spread_by="page_id")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_TOKEN_ID = 1
CONTEXT_LENGTH = 2048
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
MIN_WORD_LENGTH = 7


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarise the result for each document."""
    deduplicated = remove_repeated_substrings(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = group_near_duplicates(DOCUMENTS.read(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 4,096 tokens."""
    return pack_documents(DOCUMENTS.read(spark, data_dir))


def pack_documents(
    docs: DataFrame,
    tokenizer: str = TOKENIZER_FILE,
    lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
) -> DataFrame:
    """Pack documents into sequences by token count, reserving one end token per document."""
    with_counts = count_tokens(docs, resolve_tokenizer_path(tokenizer))
    with_end_token = with_counts.select(
        "doc_id", (F.col("n_tokens") + 1).alias("n_tokens")
    )
    return pack_sequences(with_end_token, compute_sequence_costs(lengths))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to Arrow files, then read them back and checksum each document."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    docs = DOCUMENTS.read_in_place(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    write_token_files(
        docs, tokens_dir, tokenizer_path, END_TOKEN_ID, sequence_length=CONTEXT_LENGTH
    )
    stored_docs = read_token_documents(spark, tokens_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    with_counts = count_tokens(
        DOCUMENTS.read(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit")
    return with_counts.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of an item to be edited."""
    contamination = find_benchmark_leaks(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate quality rules per language on the labels and apply them to each document."""
    docs = DOCUMENTS.read(spark, data_dir)
    results = apply_rules(docs, calibrate_rules(docs, LABELS.read(spark, data_dir)))
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models on 75% of the documents and predict every document's language."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = PAGES.read(spark, data_dir)
    extracted = extract_main_text(pages, train_extractor(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents' long words, mapping rare variants to a much more frequent spelling."""
    return group_spellings(long_words(spark, data_dir), min_length=MIN_WORD_LENGTH)


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a long Latin-script ``word``, with its ``doc_id``."""
    raw_word = F.explode(letter_runs(text_or_empty("text"), MIN_WORD_LENGTH)).alias(
        "run"
    )
    raw_words = DOCUMENTS.read(spark, data_dir).select("doc_id", raw_word)
    return with_computed(raw_words, word=ascii_lower(F.col("run"))).drop("run")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to eight bytes and report its error and its label's total error."""
    compressed = compress_vectors(EMBEDDINGS.read(spark, data_dir))
    by_label = compressed.rows.groupBy(F.col("label").alias("group"))
    label_errors = snapshot(by_label.agg(F.try_sum("error").alias("label_error")))
    codebooks_csv = ",".join(map(str, compressed.codebooks.ravel()))
    return compressed.rows.join(
        label_errors.lookup, F.equal_null("label", "group")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    ranks_file = resolve_tokenizer_path(BYTE_RANKS_FILE)
    encoded = encode_texts(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), ranks_file
    )
    return decode_ids(encoded.drop("text"), ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    id_arrays = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string())


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


JOBS = [
    page_texts,
    document_languages,
    quality_verdicts,
    repeated_substrings,
    near_duplicates,
    benchmark_leaks,
    token_counts,
    packed_sequences,
    token_files,
    byte_tokens,
    spelling_variants,
    vector_codes,
]
