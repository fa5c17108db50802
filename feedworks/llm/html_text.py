"""Main text of web pages by consensus of their host.

Pages of one host share a layout. Every page scores its containers by the text
they hold outside links; the scores are added up per host and generalised path
of tags and classes. The best path is widened to the outermost container that adds
only parts of the article, such as its heading, and the host's pages are read through it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedworks.llm.shared import add_columns, saved

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>\"']*+(?:\"[^\"]*\"[^>\"']*+|'[^']*'[^>\"']*+)*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template textarea select svg math iframe object title head".split())
#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around an article rather than of it.
AROUND = frozenset("nav footer aside form menu dialog button".split())
LEFT_OUT = SILENT | AROUND
#: Elements that hold the whole text, whatever their classes say.
WHOLE = frozenset("html body article main".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Words in a class or id that mark such parts.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice overlay popup promo promoted recommended "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of what such a part holds.
PLAIN_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content header icon icons inner item items left link links list "
    "main module page panel post posts region right row section site slot stories story text title top unit wrap wrapper".split()
)
#: Those of them whose parts may hold more text than the article.
TALK_WORDS = frozenset("comment comments disqus replies respond".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article body div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a new one ends: an item ends the item before it, a block ends a paragraph.
ENDS = {"li": ("li", "p"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("table ul ol dl article section div main body".split())


def _around(tag: str, attributes: str) -> str:
    """How its attributes mark an element as no part of the text: ``surely``, by words of
    its class or id (``talk`` for readers' comments, else ``words``), or not at all.
    The sign is ``weak`` if all such names have other words too, as ``social-history``
    has, or if they belong to a heading or paragraph."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if found.get("role", "").lower() in AROUND_ROLES or found.get("aria-hidden", "").lower() == "true":
        return "surely"
    if re.search(r"display\s*:\s*none", found.get("style", "")) or re.search(r"\shidden(?=[\s/=]|$)", " " + attributes):
        return "surely"
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", found.get("class", "") + " " + found.get("id", ""))
    named = [set(re.findall("[a-z]+", name)) for name in names.lower().split()]
    words = AROUND_WORDS.intersection(set().union(*named))
    if not words or not words - TALK_WORDS:
        return "talk" if words else ""
    clear = any(name & AROUND_WORDS and name <= AROUND_WORDS | PLAIN_WORDS for name in named)
    return "words" if clear and tag != "p" and tag not in HEADINGS else "weak"


def _step(tag: str, attributes: str) -> str:
    """One part of a generalised path: the tag with its classes, digits as #."""
    found = next((m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes) if m[1].lower() == "class"), "")
    return ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in found.split()})])


def blocks(html: str) -> list[tuple[str, str, int, str]]:
    """The text blocks of a page in order: path of the containers around each, text, characters of it in links,
    and whether it is a ``heading``, in the header of the ``site``, or neither.

    Menus, adverts, forms, comments and the like are left out. An element that
    only its class or id marks as such stays if it holds the article, or if the sign
    is weak and it lies in the article and is not mostly links. White space is collapsed and character references are decoded.
    """
    parts: list[tuple[str, tuple[int, ...]]] = []
    found = list(_all_blocks(html, parts))
    beside = {i for i, (kind, _) in enumerate(parts) if kind != "article"}
    if not beside:
        return [b[:4] for b in found]
    held, linked, whole, plain = [0] * len(parts), [0] * len(parts), 0, 0
    talk = {i for i, (kind, _) in enumerate(parts) if kind == "talk"}
    for _, text, links, _, around in found:
        size = max(0, len(text) - links)
        whole += size
        plain += size * beside.isdisjoint(around)
        for i in around:
            held[i] += size
            linked[i] += min(links, len(text))
    # The article with most text, unless it is a small card or a reader's comment beside the text.
    articles = [i for i, (kind, around) in enumerate(parts)
                if kind == "article" and held[i] and held[i] * (4 if talk.isdisjoint(around) else 1) >= plain]
    article = max(articles, key=lambda i: (held[i], i), default=None)
    stays = set() if article is None else {article, *parts[article][1]}
    for i, (kind, around) in enumerate(parts):
        inside = article in around
        large = kind in ("words", "weak") and 2 * held[i] > whole and (article is None or inside)
        if kind == "article" or large or kind == "weak" and inside and held[i] >= linked[i]:
            stays.add(i)
    for left in (stays, stays | talk, range(len(parts))):  # a page does not lose all its text
        if kept := [b[:4] for b in found if all(i in left for i in b[4])]:
            return kept
    return []


def _all_blocks(html: str, marked: list[tuple[str, tuple[int, ...]]]) -> Iterator[tuple[str, str, int, str, tuple[int, ...]]]:
    """The blocks with those that classes and ids mark as no part of the text.

    Elements so marked, and articles, are added to ``marked``: their kind and the
    places there of those around them. Each block ends with the places around it.
    """
    open_: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, left out, places in marked
    parts: list[str] = []
    linked, at, end = 0, 0, len(html)
    path, out, links = "", False, False

    def flush():
        nonlocal parts, linked
        text, in_links = " ".join(unescape("".join(parts)).split()), linked
        parts, linked = [], 0
        if text:
            tags = [x[0] for x in open_]
            outer = next((t for t in tags if t in ("header", "article", "main")), "")
            kind = "site" if outer == "header" else "" if HEADINGS.isdisjoint(tags) else "heading"
            yield path, text, in_links, kind, open_[-1][3] if open_ else ()

    while at < end:
        tag = MARKUP.search(html, at)
        stop = tag.start() if tag else end
        if not out and stop > at:
            parts.append(html[at:stop])
            if links:
                linked += stop - at
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS and parts:
            yield from flush()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
        elif name not in VOID:
            if name in BLOCKS:
                ended = ENDS.get(name, ("p",))
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] in ended:
                        del open_[i:]
                        break
                    if open_[i][0] in SCOPES:
                        break
                out = bool(open_) and open_[-1][2]
            around = out or name in LEFT_OUT or (name == "header" and not any(x[0] in WHOLE for x in open_))
            above, places = (open_[-1][1], open_[-1][3]) if open_ else ("", ())
            kind = _around(name, tag[3]) if len(tag[3]) > 1 and not around else ""
            if name in WHOLE:
                kind = "article" if name in ("article", "main") and not kind else ""
            if kind == "surely":
                around = True
            elif kind and not around:
                marked.append((kind, places))
                places = (*places, len(marked) - 1)
            open_.append((name, f"{above}/{_step(name, tag[3])}" if name in CONTAINERS else above, around, places))
            if name in RAW:
                close = re.compile(f"</{name}", re.I).search(html, at)
                at = close.start() if close else end
        path, out = (open_[-1][1], open_[-1][2]) if open_ else ("", False)
        links = not out and any(x[0] == "a" for x in open_)
    yield from flush()


def container_scores(found: list[tuple[str, str, int, str]]) -> dict[str, float]:
    """For each container path of a page's blocks, the share of the page's text that it holds, favouring the innermost.

    Text in links counts against a container.
    """
    scores: dict[str, float] = {}
    held: dict[str, int] = {}
    for path, text, links, _ in found:
        held[path] = held.get(path, 0) + len(text) - 2 * links
    for path, weight in held.items():
        steps = path.split("/")
        for depth in range(len(steps), 1, -1):
            key = "/".join(steps[:depth])
            named = 1.5 if steps[depth - 1].split(".")[0] in ("article", "main") else 1.0
            scores[key] = scores.get(key, 0.0) + weight * named * 0.9 ** (len(steps) - depth)
    whole = sum(abs(s) for s in scores.values()) or 1.0
    return {k: s / whole for k, s in scores.items()}


def own_texts(found: list[tuple[str, str, int, str]]) -> dict[str, tuple[int, bool, bool]]:
    """For each path with text of its own: a checksum of that text, whether it is all
    headings, and whether it is no part of an article (mostly links, or the site's header)."""
    own: dict[str, list[tuple[str, str, int, str]]] = {}
    for block in found:
        own.setdefault(block[0], []).append(block)
    return {
        path: (crc32("\n".join(b[1] for b in held).encode("utf-8", "replace")), all(b[3] == "heading" for b in held),
               any(b[3] == "site" for b in held) or 2 * sum(b[2] for b in held) > sum(len(b[1]) for b in held))
        for path, held in own.items()
    }


def widened(path: str, found: list[tuple[str, str, int, str]]) -> str:
    """The outermost container around ``path`` that adds only parts of the article, as far as one page shows it:
    no links, no site header, and directly in the body only headings."""
    steps, least = path.split("/"), 1
    for other, (_, heading, foreign) in own_texts(found).items():
        shared = len(commonprefix([steps, other.split("/")]))
        if shared < len(steps) and (foreign or not heading and steps[shared - 1].split(".")[0] in ("", "body")):
            least = max(least, shared + 1)
    return "/".join(steps[:least])


def main_text(html: str, path: str | None) -> str:
    """The blocks within the container ``path`` (empty: the whole page); where the page has no such container, within its own best one."""
    found = blocks(html)
    within = lambda p: "\n".join(t for where, t, *_ in found if where == p or where.startswith(p + "/"))
    text = within(path) if path is not None else ""
    if not text and found:
        scores = container_scores(found)
        text = within(widened(max(scores, key=scores.get), found) if scores else "")
    return text


def host_paths(votes: DataFrame) -> DataFrame:
    """Per ``host`` the container ``path`` with the best score, widened by the parts of the article around it.

    ``votes`` has a row per page and path: ``score``, and of the path's own text ``sum``, ``heading`` and
    ``foreign`` as in :func:`own_texts`. Text that stays the same while the host's pages differ is no part
    of an article; nor is text in the body that is not seen to differ, unless it is a heading. Paths on
    less than a twentieth of the pages do not hold the others back.
    """
    paths = saved(votes.groupBy("host", "path").agg(
        F.sum("score").alias("score"), F.count("sum").alias("n"), (F.min("sum") != F.max("sum")).alias("differs"),
        F.min("heading").alias("heading"), (F.avg(F.col("foreign").cast("int")) > 0.5).alias("foreign")))
    best = paths.groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("best"), F.max("differs").alias("differ"), F.max("n").alias("pages"))
    steps = F.split("best", "/")
    shared = F.array_position(F.zip_with(steps, F.split("path", "/"), lambda a, b: a.eqNullSafe(b)), False).cast("int") - 1
    # Paths that leave the best one before its end; for the others nothing is shared in this sense.
    around = paths.join(best, "host").withColumn("shared", F.when((shared > 0) & (shared < F.size(steps)), shared))
    in_body = F.element_at(steps, F.col("shared")).rlike(r"^(body)?(\.|$)")
    same = ~F.col("differs") & ((F.col("differ") & (F.col("n") > 1)) | (in_body & ~F.col("heading")))
    stops = (F.col("n") * 20 >= F.col("pages")) & (F.col("n") > 0) & (F.col("foreign") | same)
    least = F.coalesce(F.max(F.when(stops, F.col("shared") + 1)), F.lit(1))
    return around.groupBy("host", "best").agg(least.alias("least")).select("host", F.array_join(F.slice(steps, 1, F.col("least")), "/").alias("path"))


def extract(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with their main ``text``, read through the container path that their host's pages agree on.

    Pages without a host vote among themselves. Null and empty pages have an
    empty text. A column named ``text`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit(""))
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    vote = StructType.fromDDL("path string, score double, sum long, heading boolean, foreign boolean")

    def page_votes(page: str) -> list[dict]:
        found = blocks(page)
        scores, own = container_scores(found), own_texts(found)
        none = (None, None, None)
        return [dict(zip(vote.names, (p, scores.get(p), *own.get(p, none)))) for p in {**scores, **own}] if scores else []

    def count(column: pa.Array) -> list[pa.Array]:
        return [pa.array([page_votes(x.as_py() or "") for x in column], to_arrow_type(ArrayType(vote)))]

    scored = add_columns(pages.select(host.alias("host"), F.col(html).alias("html")), ["html"], [StructField("votes", ArrayType(vote))], count, ["host"])
    best = saved(host_paths(scored.select("host", F.inline("votes"))))
    packed = pages.select(F.struct(*kept).alias("row"), host.alias("host"), F.col(html).alias("html")).join(best, "host", "left")

    def read(column: pa.Array, paths: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(x.as_py() or "", p.as_py()) for x, p in zip(column, paths)], pa.string())]

    return add_columns(packed, ["html", "path"], [StructField("text", StringType())], read, ["row"]).select("row.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the length of it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
