"""Personal data in texts: patterns propose spans, checksums confirm them and
words nearby adjust their score. All of it is built from Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Kind(NamedTuple):
    name: str
    pattern: str
    score: float  # of a confirmed span without any of the words
    words: str  # within CONTEXT characters before the span, these raise it by RAISE


# Runs of characters are taken whole (++), so that time grows with the length
# of a text; lookbehinds keep the places where such a run may start.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.8, "phone|tel|call|fax|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.7, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![+0-9A-Za-z.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])", 0.3, "phone|tel|call|fax|mobile"),
]
CONTEXT, RAISE, LEAST_SCORE = 40, 0.3, 0.5
#: No more matches than this lie within CONTEXT characters.
BEFORE = 8
NO_SPANS = "array<struct<start:int,order:int,kind:string,end:int,score:double>>"


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a number is its Luhn check digit."""
    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces leaves 1 modulo 97, its first four characters read last."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        char = F.substring(moved, place, F.lit(1))
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + char.cast("int")) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return passes_mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _no_spans() -> Column:
    return F.array().cast(NO_SPANS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _groups(items: Column) -> Column:
    """An array as arrays of about the square root of its length.

    Spark copies an array to add an element. So totals are carried from group to
    group, and elements are added within one, which keeps texts with very many
    matches fast."""
    size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size), lambda first: F.slice(items, first, size))


def _carried(totals: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What has been carried to each of ``totals``, from 0, and beyond the last."""
    start = F.array(F.lit(0))
    return F.aggregate(totals, start, lambda sums, x: F.concat(sums, F.array(step(F.element_at(sums, -1), x))))


def _spans(text: Column, found: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind; ``found`` holds all matches of its pattern in order."""
    pairs = F.zip_with(found, F.split(text, kind.pattern, -1), lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))

    def score(all_of_them: Column, x: Column, i: Column) -> Column:
        earlier = [F.get(all_of_them, i - back) for back in range(BEFORE, 0, -1)]  # null before the first
        before = F.concat_ws("", *(part for y in earlier for part in (F.right(y["gap"], F.lit(CONTEXT)), y["match"])))
        near = F.right(F.concat(before, F.right(x["gap"], F.lit(CONTEXT))), F.lit(CONTEXT))
        return F.least(F.lit(kind.score) + F.when(near.rlike(f"(?i){kind.words}"), RAISE).otherwise(0.0), F.lit(1.0))

    def scored(matches: Column) -> Column:
        return F.transform(matches, lambda x, i: F.struct(
            F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("width"),
            F.when(_confirmed(kind.name, x["match"]), score(matches, x, i)).alias("score")))

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["width"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), end.alias("end"), x["score"].alias("score"))
        spans = F.when(x["score"] >= LEAST_SCORE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def placed(groups: Column) -> Column:
        lengths = F.transform(groups, lambda group: F.aggregate(group, F.lit(0), lambda total, x: total + x["gap"] + x["width"]))
        inside = lambda group, at: F.aggregate(group, F.struct(at.alias("at"), _no_spans().alias("spans")), place, lambda state: state["spans"])
        return F.flatten(F.zip_with(groups, F.slice(_carried(lengths, lambda a, b: a + b), F.lit(1), F.size(groups)), inside))

    return _let(_let(F.filter(pairs, lambda x: x["match"].isNotNull()), scored), lambda x: _let(_groups(x), placed))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the personal data of each text as an array of spans.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``order`` (place of the kind in KINDS) and ``score``; spans are sorted by
    start and kind, and those of different kinds may overlap. Null and empty
    texts have none. A column named ``spans`` is replaced.
    """
    prefix = "_" * (1 + max(map(len, docs.columns)))  # no column of docs starts like this
    whole = F.coalesce(F.col(text), F.lit(""))
    need = {"email": F.contains(whole, F.lit("@"))}
    found = {k.name: F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0)) for k in KINDS}
    rows = docs.withColumns({prefix + n: F.when(need.get(n, F.lit(True)), x).otherwise(F.array().cast("array<string>")) for n, x in found.items()})
    parts = [F.when(F.size(prefix + k.name) > 0, _spans(whole, F.col(prefix + k.name), i, k)).otherwise(_no_spans()) for i, k in enumerate(KINDS)]
    return rows.withColumn(spans, F.sort_array(F.concat(*parts))).drop(*(prefix + k.name for k in KINDS))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle
    brackets, as ``<EMAIL>``; of overlapping spans the first names the place."""
    prefix = "_" * (1 + max(map(len, docs.columns)))

    def cut(state: Column, span: Column) -> Column:
        label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        before = F.substring(state["text"], state["at"] + 1, span["start"] - state["first"] - state["at"])
        fresh = span["start"] - state["first"] >= state["at"]
        return F.struct(state["text"].alias("text"), state["first"].alias("first"), F.greatest(state["at"], span["end"] - state["first"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(before, label))).otherwise(state["parts"]).alias("parts"))

    def cleaned(groups: Column) -> Column:
        last = F.transform(groups, lambda group: F.array_max(F.transform(group, lambda span: span["end"])))

        def whole(ends: Column) -> Column:
            def piece(group: Column, i: Column) -> Column:
                first, end = F.get(ends, i), F.get(ends, i + 1)
                state = F.struct(F.substring(text, first + 1, end - first).alias("text"), first.alias("first"), F.lit(0).alias("at"),
                                 F.array().cast("array<string>").alias("parts"))
                return F.aggregate(group, state, cut, lambda s: F.array_join(s["parts"], ""))

            end = F.element_at(ends, -1)
            return F.concat(F.array_join(F.transform(groups, piece), ""), F.substring(text, end + 1, F.length(text)))

        return _let(_carried(last, F.greatest), whole)

    clean = _let(F.col(prefix), lambda spans: F.when(F.size(spans) > 0, _let(_groups(spans), cleaned)).otherwise(F.col(text)))
    return find_personal_data(docs, text, prefix).withColumn(text, clean).drop(prefix)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of e-mail and IP addresses, card and phone numbers, and all spans found."""
    base = [k.name for k in KINDS[:4]]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["order"] < len(base))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
