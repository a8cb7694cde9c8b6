"""Corpus reports: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (
    decontaminate, fair_mixing, jump_sharding, language_profiles, license_templates, quality_rules, repeated_passages,
    simhash, source_divergence, token_files, toxicity, url_filter, whitening,
)
from lakeward.session import new_run_folder
from lakeward.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, with labels learned from four of five folds."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the rule table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(quality_rules.measure(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into a shard that follows from its id and the number of shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return jump_sharding.assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in a mix of all sources that keeps their weights throughout."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return fair_mixing.mix(docs).select("position", "doc_id", "source", "n_chars")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, with profiles learned from three of four folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles.learn_profiles(docs.where(fold("doc_id", 4) != 2))
    found = language_profiles.predict_language(F.col("text"), profiles)
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                    tokenizer: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Write every document's token ids to flat files and report what those files hold.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = new_run_folder(spark, "tokens")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        contents = file.read()
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, contents, end_id)
    return token_files.read_token_files(files, folder)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licenses that every document mentions or grants."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", license_templates.scan_licenses(F.col("text")).alias("f")).select("doc_id", "f.*")

    def names(*findings: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.flatten(F.array(*[F.col(f"{f}.label") for f in findings])))), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        names("phrases").alias("base_labels"), names("phrases", "notices").alias("labels"), "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what every document shares with the benchmark, word for word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what is left of every document once passages of 100 bytes that came before are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ends = F.transform("removed", lambda edge, i: F.when(i % 2 == 1, edge).otherwise(-edge))
    return repeated_passages.remove_repeats(docs).select(
        F.col("doc").alias("doc_id"), "n_bytes", F.aggregate(ends, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Whiten every usable embedding: one row for each vector and leading component."""
    vectors = whitening.usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(vectors, components)
    if model is None or not len(model.values):
        return vectors.where("false").selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    white, found = whitening.whiten(vectors, model), len(model.values)
    explained = F.array(*[F.lit(float(value / model.trace)) for value in model.values])
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(white, found)).alias("identity_error"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own terms by their difference."""
    return source_divergence.divergence(read_table(spark, tables_dir, "documents").select("text", "lang", "source"))
