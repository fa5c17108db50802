"""Quality rules as a ledger: every rule is evaluated once per text and leaves a
failure bit beside the measurements; policies and ablations read the bits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedworks.llm.shared import add_columns

WHITE = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted"]


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    code = np.fromiter(map({}.setdefault, words, range(n)), np.int64, n)
    pair = code[:-2] * n + code[1:-1]
    if n >= 1 << 21:  # three codes would not fit 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair * n + code[2:]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    starts = np.zeros(n, bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The MEASURES of one text."""
    raw = text.encode()
    words = raw.split()  # on ASCII white space alone
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        len(words), len(text) - sum(map(text.count, WHITE)), sum(map(raw.count, b"#*$%&|<>")), len(lines) - len(set(lines)),
        _repeated(words), len(lines), raw.count(b"!!"),
    )


def _share(part: str, whole: str, most: float) -> Column:
    return F.col(part) > most * F.col(whole)


def rules() -> dict[str, Column]:
    """Failure conditions by rule. The place of a rule is its bit, so new rules go to the end."""
    return {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": _share("n_symbols", "n_words", 0.3),
        "repeated_lines": _share("n_dup_lines", "n_lines", 0.4),
        "long_words": F.col("word_chars") > 20 * F.col("n_words"),
        "shouting": _share("n_shouted", "n_words", 0.3),
    }


BASE = ("few_words", "repeated_words")
#: Rules that reject a text, by version of the policy.
POLICIES: dict[str, Sequence[str]] = {
    "v1": BASE,
    "v2": (*BASE, "symbols", "repeated_lines", "long_words", "shouting"),
}


def bits(names: Sequence[str]) -> int:
    places = list(rules())
    return sum(1 << places.index(n) for n in names)


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the MEASURES of each text and ``failed``, a bit for each rule it breaks.

    Null texts count as empty. Columns of these names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [measure(t.as_py() or "") for t in texts]
        return [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(MEASURES))]

    measured = add_columns(docs, [text], [StructField(m, LongType()) for m in MEASURES], compute, keep)
    failed = [F.when(rule, F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules().values())]
    return measured.withColumn("failed", sum(failed[1:], failed[0]))


def passes(policy: str) -> Column:
    """Whether a row of the ledger breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long")) == 0


def ablations(rows: DataFrame, policy: str, by: Sequence[str] = ()) -> DataFrame:
    """Per rule of the policy: texts that break it, and texts that would be kept without it.

    Reads the failure bits only; ``by`` adds grouping columns. An empty ledger gives no rows.
    """
    broken = F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy])).cast("long"))
    masks = rows.groupBy(*by, broken.alias("broken")).count()  # at most a row per set of rules
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(bits([n])).cast("long").alias("bit")) for n in POLICIES[policy])))
    hits = masks.select(*by, "broken", "count", each.alias("r"))
    share = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return hits.groupBy(*by, F.col("r.rule").alias("rule")).agg(
        share(F.col("broken").bitwiseAND(F.col("r.bit")) != 0).alias("n_broken"), share(F.col("broken") == F.col("r.bit")).alias("n_only"))


def quality_ledger(spark: SparkSession, data_dir: str, policy: str = "v2") -> DataFrame:
    """Per document: its measurements, failure bits and the policy's verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = F.col("failed").bitwiseAND(F.lit(bits(BASE)).cast("long")) != 0
    return ledger(docs, keep=["doc_id"]).select("doc_id", *MEASURES[:5], base.alias("base_failed"), passes(policy).alias("kept"), "failed")
