"""Language of texts by Bayesian evidence fusion.

The likelihood of the text under byte trigrams of each language is combined
with the language its markup declares and with a prior for its host. Host
priors lean on those of the address suffix, and these on the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from feedworks.llm import html_text
from feedworks.llm.shared import add_columns, saved

SLOTS = 1 << 16
#: Texts of each language that its model is fitted on, at most.
SAMPLE = 256
#: Overlapping trigrams repeat evidence; their log-likelihood counts by this factor.
TEXT_WEIGHT = 1 / 3
#: Probability that a declared language is right, and documents that a parent prior counts for.
TRUST, PARENT = 0.9, 20.0
#: A text is rejected when its best language is less probable than this.
LEAST = 0.6
CHUNK = 1 << 20
#: Log-likelihoods that are looked up at once.
LOOKUPS = 1 << 22


def _trigrams(text: str):
    """Hashed byte trigrams of the lower-cased text, in chunks of bounded size."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    for at in range(0, max(0, len(data) - 2), CHUNK):
        b = data[at:at + CHUNK + 2].astype(np.uint32)
        yield ((b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))) >> np.uint32(16)


class LanguageModel:
    """Trigram log-likelihoods, one column for each of the languages."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    def likelihoods(self, text: str) -> list[float] | None:
        """Log-likelihood under each language less the largest; none for texts without letters."""
        if not any(map(str.isalpha, text)):
            return None
        total = np.zeros(len(self.languages))
        step = max(1, LOOKUPS // len(self.languages))
        for codes in _trigrams(text):
            for at in range(0, len(codes), step):
                total += self.table[codes[at:at + step]].sum(0, dtype=float)
        return (total - total.max()).tolist()


def language_name(declared: Column | str) -> Column:
    """A declared language without its region or script: ``en`` for en-US and en_gb. Private names (x-...) stay whole.

    Language codes have two or three letters; anything else declares nothing and gives an empty name.
    """
    name = F.lower(F.trim(declared))
    return F.when(name.rlike("^[ix][-_]"), name).otherwise(F.regexp_extract(name, "^([a-z]{2,3})(?:[-_].*)?$", 1))


def fit(docs: DataFrame, text: str = "text", declared: str = "lang") -> LanguageModel:
    """Trigram models of all declared languages, from at most SAMPLE texts of each."""
    name, by = language_name(declared), F.xxhash64(text)
    known = docs.where((name != "") & F.col(text).isNotNull())
    slots = known.groupBy(name.alias("language"), F.pmod(by, F.lit(SAMPLE)).alias("slot")).agg(F.min(by).alias("hash"))
    chosen = F.broadcast(slots.select("language", "hash"))  # SAMPLE rows a language
    texts = known.select(name.alias("language"), by.alias("hash"), F.col(text).alias("text")).join(chosen, ["language", "hash"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SLOTS)
        for t in rows["text"]:
            for codes in _trigrams(t):
                counts += np.bincount(codes, minlength=SLOTS)
        return pd.DataFrame({"language": rows["language"].iloc[:1], "counts": [counts.tobytes()]})

    one = texts.groupBy("language", "hash").agg(F.first("text").alias("text"))  # copies count once
    rows = sorted(one.groupBy("language").applyInPandas(count, "language string, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts) for r in rows]).reshape(len(rows), SLOTS) + 0.1
    return LanguageModel([r.language for r in rows], np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32).copy())


def host_priors(scored: DataFrame, host: Column, suffix: Column, n: int) -> DataFrame:
    """Per host (with its address suffix) the ``prior`` of each of n languages, from the likelihoods of its texts.

    Each text counts by its own probabilities. Null hosts and suffixes are groups of their own.
    """
    powers = F.transform("likelihoods", lambda x: F.exp(x * TEXT_WEIGHT))
    known = scored.where("likelihoods is not null").select(host.alias("host"), suffix.alias("suffix"), powers.alias("powers"))
    known = known.withColumn("whole", F.aggregate("powers", F.lit(0.0), lambda a, x: a + x))
    sums = lambda arrays: vector_to_array(Summarizer.sum(array_to_vector(arrays))).alias("counts")
    hosts = saved(known.groupBy("host", "suffix").agg(sums(F.transform("powers", lambda x: x / F.col("whole"))), F.count("*").alias("size")))
    size = hosts.agg(F.sum("size")).first()[0] or 0
    counts = dict(hosts.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col")).collect())  # a row per language
    overall = F.lit([(counts.get(i, 0.0) + 1) / (size + n) for i in range(n)])
    smooth = lambda parent: F.zip_with("counts", parent, lambda c, p: (c + PARENT * p) / (F.col("size") + PARENT))
    suffixes = hosts.groupBy("suffix").agg(sums("counts"), F.sum("size").alias("size")).select(F.col("suffix").alias("parent"), smooth(overall).alias("above"))
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("parent")))
    return joined.select("host", "suffix", smooth(F.col("above")).alias("prior"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", declared: Column | None = None,
             host: Column | None = None, suffix: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``language``, its probability ``confidence``, and ``accepted``.

    ``declared`` is the language that the markup names, ``host`` and ``suffix``
    say where the text is from; each may be left out or null. Texts without
    letters, and nulls, have no language and are not accepted; nor are texts
    below the probability LEAST. Columns of these names are replaced.
    """
    n = len(model.languages)
    none = F.lit(None).cast("string")
    declared, host, suffix = (none if x is None else x.cast("string") for x in (declared, host, suffix))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("language", "confidence", "accepted")]
    if not n:
        return docs.select(*kept, none.alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([model.likelihoods(t.as_py() or "") for t in texts], pa.list_(pa.float64()))]

    evidence = F.struct(language_name(declared).alias("declared"), host.alias("host"), suffix.alias("suffix")).alias("evidence")
    packed = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), evidence)
    field = StructField("likelihoods", ArrayType(DoubleType()))
    scored = add_columns(packed, ["text"], [field], compute, ["row", "evidence"])
    if keep is not None and text not in keep:
        scored = saved(scored)  # small without the texts, and read twice
    slim = scored if keep is not None and text not in keep else add_columns(packed.select("text", "evidence"), ["text"], [field], compute, ["evidence"])
    priors = saved(host_priors(slim, F.col("evidence.host"), F.col("evidence.suffix"), n))
    joined = scored.join(priors, F.col("evidence.host").eqNullSafe(F.col("host")) & F.col("evidence.suffix").eqNullSafe(F.col("suffix")), "left")
    names = F.array(*map(F.lit, model.languages))
    bonus = float(np.log(TRUST) - np.log((1 - TRUST) / max(1, n - 1)))  # of the declared language over each other one
    fused = F.zip_with("likelihoods", "prior", lambda x, p: x * TEXT_WEIGHT + F.log(p))
    logs = joined.select("row", fused.alias("logs"), F.array_position(names, F.col("evidence.declared")).alias("said"))
    logs = logs.withColumn("logs", F.transform("logs", lambda x, i: x + F.when(i + 1 == F.col("said"), bonus).otherwise(0.0)))
    best = logs.withColumn("most", F.array_max("logs"))
    sure = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    named = F.element_at(names, F.array_position("logs", F.col("most")).cast("int"))
    found = best.select("row", F.when(F.col("logs").isNotNull(), named).alias("language"),
                        F.coalesce(sure, F.lit(0.0)).alias("confidence"))
    return found.select("row.*", "language", "confidence", (F.col("confidence") >= LEAST).alias("accepted"))


#: The language in the start tag of a page, past any other attributes.
PAGE_LANGUAGE = (r"""(?i)<html(?=[\s/])(?:[\s/]*+(?!lang\s*=)[^\s=<>/"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'<>]*+))?+)*+"""
                 r"""[\s/]*+lang\s*=\s*["']?\s*([a-z]+)""")


def page_evidence(url: str = "url", html: str = "html") -> dict[str, Column]:
    """What a web page says of its language besides its text, as arguments of :func:`identify`."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/:?#]+)", 1))
    return {"declared": F.regexp_extract(html, PAGE_LANGUAGE, 1), "host": host,
            "suffix": F.substring_index(host, ".", -1)}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and per web page: its language, how sure that is, and whether it is accepted.

    A row has either a ``doc_id`` or a ``page_id``. Pages are judged by their
    main text, the language of their markup, their host and its suffix.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages = pages.select("page_id", "url", "html", *(c.alias(name) for name, c in page_evidence().items()))
    texts = saved(html_text.extract(pages, keep=["page_id", "declared", "host", "suffix"]))
    rows = docs.unionByName(texts, allowMissingColumns=True)
    return identify(rows, fit(rows, declared="declared"), declared=F.col("declared"), host=F.col("host"), suffix=F.col("suffix"),
                    keep=["doc_id", "page_id"])
