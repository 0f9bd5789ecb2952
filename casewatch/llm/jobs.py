"""Ready-to-run corpus jobs: each takes (spark, data_dir), reads whole tables
and returns what its operator found, with digests in place of bulky outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    filter_audit,
    kneser_ney,
    line_dedup,
    main_text,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
    vector_forest,
)
from casewatch.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of byte-level BPE tokens, and SHA-256 digests of
    the ids and of the text decoded from them.  A digest of the decoded text
    equal to that of the stored text shows that nothing was lost."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(spark, F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint over three-word shingles, and the
    smallest id among all documents within reach by steps of three bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in 13-word passages of benchmark
    items, which items those are, and whether they make up a twentieth of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("found")).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules, the classifier's
    probability, and whether the document is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(quality.labelled_documents(docs, read_table(spark, data_dir, "labels")))
    rating = F.col("rating")
    return quality.rate(docs, model).select(
        "doc_id",
        *(rating[name].alias(name) for name in quality.COUNTS),
        quality.base_failed(rating).alias("base_failed"),
        quality.kept(rating).alias("kept"),
        rating["probability"].alias("probability"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without runs of lines that stand earlier in the
    corpus, and how many lines went."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, and the word pieces they split into."""
    counts = token_counts.count_tokens(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, data_dir, "documents").select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that stand in an earlier one:
    the passages, how many words they have, and where they were found."""
    found = suffix_dedup.repeated_passages(read_table(spark, data_dir, "documents"))
    size = F.aggregate("passages", F.lit(0).cast("long"), lambda total, passage: total + passage["end"] - passage["start"])
    return found.select("doc_id", size.alias("n_repeated_words"), "passages", "sources")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log probability under a model of the corpus.  One in seven
    documents is held out from training, to show how the model does on new text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of its characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text.extract(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it was cut for fill-in-the-middle training, and digests of
    the example and of the text rebuilt from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    example = F.col("example")
    return fill_in_middle.rearrange(docs, into="example").select(
        "doc_id",
        example["n_units"].alias("n"),
        example["form"].alias("form"),
        example["prefix_units"].alias("prefix_chars"),
        example["middle_units"].alias("middle_chars"),
        F.sha2(example["output"].cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(example["output"], example["form"]).cast("binary"), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, order of five filters and step: what the filter removes there, and
    what it shares with the others.  A: under 50 words; B: under 65 % of words
    differ; C: over 5 % capitals; D: a symbol of markup or code; E: a copy."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n_words, n_different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    failures = [n_words < 50, 100 * n_different < 65 * n_words, 100 * capitals > 5 * F.char_length("text"), F.col("text").rlike("[#$%&*|]")]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return filter_audit.audit(filter_audit.document_failures(docs, failures, read_table(spark, data_dir, "labels")), "ABCDE")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are near-duplicates (cosine 0.9 or more), and the
    smallest id within reach through them."""
    return vector_forest.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)
