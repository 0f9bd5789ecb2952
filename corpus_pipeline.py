"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir), works on every document the one before
it kept, and returns documents with the same columns; the last returns tokens.  A
null text counts as empty, and an empty one has too few words for the quality
rules.  Documents without an id are kept like others and come last where order
decides.  Rows alike in id and text are one document, of which the near-duplicate
stage leaves one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from casewatch.llm.jobs import tokenizer_file
from casewatch.sources.tables import read_table
from casewatch.staging import staged


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a new text, and its length where they hold that."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality counts or the classifier, which is
    fitted on the labelled documents."""
    model = quality.fit(quality.labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return quality.rate(docs, model, into="rating").where(quality.kept(F.col("rating"))).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus, and drop documents of
    which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs)
    return _with_text(cut.where("n_dropped_lines = 0 OR trim(replace(text, '\\n')) != ''"), F.col("text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text, and cut
    benchmark passages out of the others."""
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"), into="found")
    clean = found.where(~decontamination.contaminated(F.col("found")))
    hit = F.size("found.words") > 0
    text = F.when(hit, decontamination.without_words(F.when(hit, F.col("text")), F.col("found.words"))).otherwise(F.col("text"))
    return _with_text(clean, text, docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (unsigned 32-bit integers in a row), and whether
    they decode to its text."""
    encoded = docs.select("doc_id", byte_bpe.encode_checked(spark, F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("encoded"))
    return encoded.select("doc_id", (F.octet_length("encoded.token_ids") / 4).cast("long").alias("n_tokens"), "encoded.token_ids", "encoded.restored")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing what each returns to the
    shared work folder, so that a lost executor never costs more than one stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
