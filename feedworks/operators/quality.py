"""Rules on rows and between rows, valid/rejected split and the quality gate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named row rule: a SQL predicate; a NULL result fails the rule."""

    name: str
    predicate: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The sales entity's rules: amounts are not negative and every sale has a time.
NON_NEGATIVE_AMOUNT = Rule("non_negative_amount", "sales_amount >= 0")
HAS_TRANSACTION_DATE = Rule("has_transaction_date", "transaction_date IS NOT NULL")


@dataclass(frozen=True)
class Unique:
    """No two rows agree on ``columns``. All rows of a repeated value fail, and so
    do those whose last column is NULL or empty."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class References:
    """Some row of ``known`` has the same ``columns``. Rows whose last column is NULL or empty fail."""

    name: str
    columns: Sequence[str]
    known: DataFrame


def check_between_rows(df: DataFrame, rules: Sequence[Unique | References]) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that a row fails, in rule order.

    Each rule is one aggregation and one join. A uniqueness rule joins the
    repeated values alone, and a reference rule the distinct known values. So a
    value that much of the table shares is a single row on the other side, and
    adaptive execution can split the rows that look for it.
    """
    passed = [f"_rule{i}" for i in range(len(rules))]
    for rule, flag in zip(rules, passed):
        keys = list(rule.columns)
        if isinstance(rule, Unique):
            found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        else:
            found = rule.known.select(*keys).distinct()
        df = df.join(found.withColumn(flag, F.lit(True)), keys, "left")
        good = F.col(flag).isNull() if isinstance(rule, Unique) else F.col(flag).isNotNull()
        df = df.withColumn(flag, good & F.coalesce(F.col(keys[-1]) != "", F.lit(False)))
    names = F.array(*[F.when(~F.col(flag), F.lit(r.name)) for r, flag in zip(rules, passed)]).cast("array<string>")
    return df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull())).drop(*passed)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, in rule order (empty when none)."""
    names = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules]) if rules else F.array()
    return F.filter(names.cast("array<string>"), lambda x: x.isNotNull())


def with_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``valid`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "valid", F.size("failed_rules") == 0
    )


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Valid rows (rule columns dropped) and rejected rows with their failed rules."""
    checked = with_rule_results(df, rules)
    valid = checked.where(F.col("valid")).drop("failed_rules", "valid")
    rejected = checked.where(~F.col("valid")).drop("valid")
    return valid, rejected


def gate(df: DataFrame, rules: Sequence[Rule], threshold: float | None, entity_name: str) -> DataFrame:
    """One row: total, passed, ratio (NULL for no rows), threshold and a
    verdict, PASS when there are no rows or ratio >= threshold.  One pass;
    the counts are combined map-side."""
    ok = F.lit(True)
    for r in rules:
        ok = ok & r.passes()
    stats = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("passed"),
    )
    ratio = F.try_divide(F.col("passed").cast("double"), F.col("total").cast("double"))
    thr = F.lit(threshold).cast("double")
    verdict = F.when((F.col("total") == 0) | (ratio >= thr), "PASS").otherwise("FAIL")
    return stats.select(
        F.lit(entity_name).alias("entity_name"),
        "total",
        "passed",
        ratio.alias("ratio"),
        thr.alias("threshold"),
        verdict.alias("verdict"),
    )
