"""Prepare a corpus for training: keep texts in a known language, one of each group
of near duplicates, without personal data, mixed to target weights, as piece ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import language, mixing, personal_data, pieces, simhash
from feedworks.llm.shared import discard, saved, shared_folder, tokenizer_file

MODEL = "piece_bpe_32k.model"
TOKENS = "n_tokens of text"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told."""
    found = language.identify(docs, language.fit(docs), declared=F.col("lang"), host=F.col("source"))
    return found.where("accepted").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash."""
    return simhash.keep_one_of_each(docs, width=4, distance=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Raise sources of few tokens: every document is used at least once, those of
    small sources up to twice. The files and their rows are in the order of the mix."""
    ids = pieces.encode(docs, tokenizer_file(MODEL), ids=TOKENS, keep=docs.columns)
    sized = saved(ids.withColumn(TOKENS, pieces.count(TOKENS)))
    mixed = mixing.mix(sized, F.col("source"), F.col(TOKENS), repeats=mixing.REPEATS)
    # Positions run from 0 to 1, with equally many tokens in every stretch.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = mixed.repartitionById(parts, F.floor(F.col("position") * parts).cast("int"))
    return ordered.sortWithinPartitions("position").select(docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each text of the mix, with their number."""
    ids = pieces.encode(docs, tokenizer_file(MODEL), keep=["doc_id", "lang", "source"])
    return ids.withColumn("n_tokens", pieces.count("ids"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it.

    The table of a stage is removed once the next one is written, so no text
    from before redaction is left behind by the stages."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        path = shared_folder(spark)
        docs = saved(stage(spark, docs, sf_dir), path)
        if before is not None:
            discard(spark, before)
        before = path
    return docs
