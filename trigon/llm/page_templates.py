"""Main text of web pages, with the template of each host deduced from its pages.

Pages of one host come from the same template. Its parts show in how often
each token occurs on each page: tokens with the same vector of counts over the
host's pages form an equivalence class. Here the tokens are places in the page
(the path of elements around a text) and texts at such places. A text whose
vector equals that of its place stands there on every page that has the place:
it nests in the class of the place and belongs to the template. Places whose
text changes are slots, and what fills them is the page's own.

Vectors are never written out. Equal vectors have equal exclusive-ors of the
hashes of their entries, which partial sums combine before the shuffle, so a
host with very many pages is no burden to any one task.

An article element says where the main text is, and the slots in it are taken
whatever they repeat; elsewhere the template decides. Menus, notices and the
like are left out by the names of their elements.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import in_batches, read_corpus_table
from trigon.session import stored

#: A class needs this many pages before it counts as a template.
MIN_PAGES = 5
#: A table of templates for up to this many hosts is broadcast; a larger one is joined by shuffle.
BROADCAST_HOSTS = 10_000

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b[^>]*/>
    |<(?P<raw>script|style|noscript|template|title|textarea|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>
    |<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent|notice"
    r"|alert|popup|modal|newsletter|subscribe|login|search|share|social|related|recommend\w*|comments?|replies|disqus|widget|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
_ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header", "head"}
_MAIN = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())


def _area(name: str, names: str, around: str) -> str:
    """The part of the page that an element is in, given its class names and the part around it.

    A tag or a whole class name such as ``comments`` settles that an element and
    all in it are aside. Where only part of a class name says so, as in
    ``with-sidebar``, the element may be a frame around the page, and an article
    in it still counts.
    """
    if around == "aside" or name in _ASIDE and not (name == "header" and around == "main"):
        return "aside"
    if name in ("html", "body"):
        return around
    if name != "main" and any(map(_ASIDE_NAMES.fullmatch, names.split())):
        return "aside"
    if name in _MAIN:
        return "main"
    return "frame" if _ASIDE_NAMES.search(names) else around


def page_blocks(html: str | None) -> list[tuple[bool, str, str]]:
    """``(in_article, path, text)`` of each block of text outside menus, notices and the like, in page order."""
    html = html or ""
    blocks: list[tuple[bool, str, str]] = []
    # Open elements with the part of the page that each one is in: "" for the page at large, "main", "aside" or "frame".
    around: list[tuple[str, str, str]] = []
    parts: list[str] = []

    def finish() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        area = around[-1][2] if around else ""
        if text and area not in ("aside", "frame"):
            blocks.append((area == "main", "/".join(path for _, path, _ in around if path), text))

    at = 0
    for tag in _TAG.finditer(html):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if not name or name in _INLINE or name == "br":
            continue
        finish()
        if tag["end"]:
            for depth in range(len(around) - 1, -1, -1):
                if around[depth][0] == name:
                    del around[depth:]
                    break
        elif name not in _VOID:
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") and around and around[-1][0] == name:
                around.pop()
            area = around[-1][2] if around else ""
            names = " ".join("".join(m) for m in _NAMED.findall(tag["more"] or ""))
            area = _area(name, names, area)
            around.append((name, f"{name}.{names}" if names else name, area))
    parts.append(html[at:])
    finish()
    return blocks


def _token(*parts: str) -> int:
    value = xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "surrogatepass"))
    return value - 2**64 if value >= 2**63 else value


def _blocks(html: Column) -> Column:
    """Each page's blocks, and its tokens with their places and counts, as parallel arrays."""

    def of_page(page: str | None) -> tuple:
        blocks = page_blocks(page)
        places = [_token(path) for _, path, _ in blocks]
        texts = [_token(path, text) for _, path, text in blocks]
        counts = Counter(zip(places, places)) + Counter(zip(texts, places))
        return (
            [main for main, *_ in blocks], texts, [text for *_, text in blocks],
            [t for t, _ in counts], [p for _, p in counts], list(counts.values()),
        )

    names = {"main": "boolean", "token": "long", "text": "string", "tokens": "long", "places": "long", "counts": "long"}

    @F.pandas_udf(", ".join(f"{k} array<{v}>" for k, v in names.items()))
    def of_batch(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of_page(p) for part in in_batches(pages) for p in part], columns=list(names), dtype=object)

    return of_batch(html)


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, template)``: the tokens of the texts that belong to each host's template.

    ``pages`` has ``host``, ``page`` (any value that tells pages apart) and
    the arrays ``tokens``, ``places`` and ``counts``.
    """
    entries = pages.select("host", "page", F.explode(F.arrays_zip("tokens", "places", "counts")).alias("t")).select("host", "page", "t.*")
    vectors = stored(
        entries.groupBy("host", F.col("tokens").alias("token"), F.col("places").alias("place")).agg(
            F.count("*").alias("n_pages"), F.bit_xor(F.xxhash64("page", "counts")).alias("vector")
        ),
        "token_vectors",
    )
    valid = vectors.where(F.col("n_pages") >= min_pages)
    places = valid.where("token = place").select("host", "place", "n_pages", "vector")
    nested = valid.where("token != place").join(places, ["host", "place", "n_pages", "vector"])
    return nested.groupBy("host").agg(F.collect_set("token").alias("template"))


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; the text is empty where there is none.

    White space within a block becomes one space, and blocks are joined by
    line feeds in page order. Without an article or main element, the texts of
    the host's template are left out: those that always fill a place of their
    own, told by its elements and their class names. A null page is read as empty, and pages without
    an address share a host of their own. Of rows that repeat a page, each
    gets its text. Other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    parsed = stored(
        pages.select("page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("page"), _blocks(F.col("html")).alias("b")).select(
            "page_id", "url", "host", "page", "b.*"
        ),
        "page_blocks",
    )
    templates = stored(host_templates(parsed, min_pages), "host_templates")
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)
    blocks = F.arrays_zip("main", "token", "text")
    own = F.when(F.exists("main", lambda m: m), F.filter(blocks, lambda b: b["main"])).otherwise(
        F.filter(blocks, lambda b: ~F.coalesce(F.array_contains("template", b["token"]), F.lit(False)))
    )
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return parsed.join(templates, "host", "left").select("page_id", "url", text.alias("text"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its main text and the length of it."""
    texts = main_texts(read_corpus_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
