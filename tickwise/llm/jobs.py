"""Language-model data jobs on a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import leaks, mixing, quality_classifier, quality_rules, repeats, secret_scan, set_join, token_counts, token_files, url_rules, warc, whitening
from tickwise.llm.tokens import tokenizer_file
from tickwise.session import materialize, read_table, work_path

#: Hosts and path beginnings of web pages that are blocked, and exceptions that are allowed.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make every record readable alone, and read them back."""
    path = work_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), f"{path}/whole")
    return warc.read_records(warc.split_members(spark, f"{path}/whole", f"{path}/split"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, by a network fitted to the labels."""
    docs = read_table(spark, folder, "documents")
    return quality_classifier.score_documents(docs, quality_classifier.fit_classifier(docs, read_table(spark, folder, "labels")))


def count_document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, also with up to 15 percent of the words edited."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 85 percent the same."""
    return set_join.link_documents(read_table(spark, folder, "documents"), size=4, percent=85)


def write_document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files in document order, and read them back: each document's place, length and checksum."""
    path = work_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer), path)
    return token_files.read_token_files(spark, path)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 1, 2, 3 takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop every document by its text statistics."""
    counts = materialize(quality_rules.document_counts(read_table(spark, folder, "documents")), work_path(spark, "text_counts"))
    return quality_rules.judge_documents(counts, quality_rules.fit_rules(counts, read_table(spark, folder, "labels")))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 13 or more words of an earlier one, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading principal components of every embedding, each with variance one."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and the places of all kinds."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), work_path(spark, "secret_ledger"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda s: s.kind.isin(kinds))
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))
