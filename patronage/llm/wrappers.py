"""The main text of web pages, read through a wrapper inferred for each host.

A wrapper is a union-free regular expression over the tokens of a host's pages: tags, text slots,
repeated groups ``(...)+`` and optional parts ``(...)?``. Pages are aligned with it one by one, and
each mismatch makes a part optional or a constant text a slot. What the aligned pages have in
common tells template text from content.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored
from patronage.llm.url_filter import url_host
from patronage.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.I | re.S,
)
_LABEL = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article, and words in a class, id or role that mark such blocks.
_ASIDE = frozenset("nav header footer aside form dialog menu button select option fieldset object canvas audio video".split())
_ASIDE_LABEL = re.compile(
    r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|aside|complementary|footer|header|masthead|"
    r"notices?|alert|cookies?|consent|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommend\w*|comments?|commentlist|disqus|repl(?:y|ies)|respond|discussion|contentinfo)"
)
_MAIN = frozenset({"article", "main"})
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: Elements that may lie around the whole article although they are listed above.
_AROUND = frozenset("form dialog fieldset".split())
_APART = _ASIDE - _AROUND
#: Longest repeated group in tokens, and pages that must agree before a text counts as template.
GROUP_TOKENS, TEMPLATE_PAGES = 12, 3
#: Parts into which the page shapes of one host are dealt before their wrappers are merged.
PARTS = 16
BROADCAST_BYTES = 32 << 20


def _walk(page: str) -> Iterator[tuple[str, str, str]]:
    """``(path, tag, text)`` of every tag and text; the path names the open elements.

    A block beside the article adds ``!`` to the path, ``!!`` if no article of the page can lie in it. The
    article itself is never marked, nor is what it lies in by its labels: it is the first one, or
    ``<main>``. Missing end tags of paragraphs, list items
    and table cells are supplied, stray ones ignored.
    """
    open_elements: list[str] = []
    seen = False
    for match in _TOKEN.finditer(page):
        _, closing, name, attributes, text = match.groups()
        if text:
            if not text.isspace():
                yield "/".join(open_elements), "", text
            continue
        if not name:
            continue
        name = name.lower()
        if closing:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i].rstrip("!") == name:
                    del open_elements[i:]
                    break
            yield "/".join(open_elements), "/" + name, ""
            continue
        if name not in _INLINE and name not in _EMPTY:
            for i in range(len(open_elements) - 1, -1, -1):
                above = open_elements[i].rstrip("!")
                if above == "p" or (above == name and name in ("li", "td", "th", "tr", "dt", "dd", "option")):
                    del open_elements[i:]
                    break
                if above not in _INLINE:
                    break
        yield "/".join(open_elements), name, ""
        if name not in _EMPTY:
            if name in _MAIN and (name == "main" or not seen) and not any(e.endswith("!!") for e in open_elements):
                seen = True
                open_elements = [*(e.rstrip("!") for e in open_elements), name]
                continue
            labels = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)).lower() if attributes else ""
            beside = name in _AROUND or (labels and name not in ("html", "body") and any(map(_ASIDE_LABEL.fullmatch, labels.split())))
            open_elements.append(name + ("!!" if name in _APART else "!" if beside else ""))


def _fold(tokens: list) -> list:
    """Replace a group of tokens that follows itself by one repeated group."""
    out: list = []
    for token in tokens:
        out.append(token)
        size = 1
        while size <= min(GROUP_TOKENS, len(out) - 1):
            group = tuple(out[-size:])
            if out[-size - 1] == ("+", group):
                del out[-size:]
                size = 1
            elif tuple(out[-2 * size : -size]) == group:
                out[-2 * size :] = [("+", group)]
                size = 1
            else:
                size += 1
    return out


def _shape(page: str) -> str:
    """A page as one line per token: tags, and texts by path and digest, repeated groups folded.

    Within a repeated group texts are slots from the start.
    """
    walked = list(_walk(page))
    tokens = [tag or f"#{path}" for path, tag, _ in walked]
    texts: dict[str, set[int]] = {}
    for path, tag, text in walked:
        if not tag:
            texts.setdefault(f"#{path}", set()).add(zlib.crc32(" ".join(text.split()).encode()))
    return "\n".join([_show(t) + (f"\t{min(texts[t])}" if isinstance(t, str) and t in texts and len(texts[t]) == 1 else "") for t in _fold(tokens)])


def _show(token: object) -> str:
    return token if isinstance(token, str) else "(" + " ".join(map(_show, token[1])) + ")+"


def align(wrapper: list[tuple[str, str, bool]], page: list[tuple[str, str, bool]]) -> list[tuple[str, str, bool]]:
    """Generalise ``wrapper`` so that it also matches ``page``; both are (token, text, optional).

    Tokens that only one side has become optional; where texts differ, the constant becomes a slot.
    A group that one page repeats and another shows once is repeated in the result.
    """
    single = lambda token: token[1:-2] if token.endswith(")+") else token
    out: list[tuple[str, str, bool]] = []
    matcher = SequenceMatcher(None, [single(t[0]) for t in wrapper], [single(t[0]) for t in page], autojunk=False)
    for what, a, b, c, d in matcher.get_opcodes():
        if what == "equal":
            for old, new in zip(wrapper[a:b], page[c:d]):
                out.append((max(old[0], new[0], key=len), old[1] if old[1] == new[1] else "", old[2] or new[2]))
        else:
            out += [(token, text, True) for token, text, _ in [*wrapper[a:b], *page[c:d]]]
    return out


def _parse(shape: str) -> list[tuple[str, str, bool]]:
    rows = [line.split("\t") for line in shape.split("\n")]
    return [(r[0].removesuffix("?"), r[1] if len(r) > 1 else "", r[0].endswith("?")) for r in rows]


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from all shapes or wrappers of a group, most frequent first."""
    group = group.sort_values(["pages", "wrapper"], ascending=[False, True])
    wrapper: list[tuple[str, str, bool]] = []
    for i, shape in enumerate(group["wrapper"]):
        wrapper = align(wrapper, _parse(shape)) if i else _parse(shape)
    text = "\n".join(token + "?" * optional + (f"\t{constant}" if constant else "") for token, constant, optional in wrapper)
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [text], "pages": [group["pages"].sum()]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` and ``pages`` (the number of different ones) for every host of ``pages``.

    Of all pages of one shape the least and the greatest digest are taken at every text, so a
    constant text is told from a slot. The shapes of a host are aligned in parts, then the
    parts' wrappers with each other, so no task holds all pages of a large host.
    """

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            html_texts = [page or "" for page in part.column("html").to_pylist()]
            lines = [[line.partition("\t") for line in _shape(page).split("\n")] for page in html_texts]
            bare = ["\n".join(token for token, _, _ in page) for page in lines]
            digests = [[int(digest or -1) for _, _, digest in page] for page in lines]
            columns = [pa.array([zlib.crc32(x.encode()) for x in texts], pa.int64()) for texts in (bare, html_texts)]
            yield pa.RecordBatch.from_arrays([part.column("host"), *columns, pa.array(bare, pa.string()), pa.array(digests, pa.list_(pa.int64()))], ["host", "shape", "page", "bare", "digests"])

    found = pages.select("host", "html").mapInArrow(shapes, "host string, shape long, page long, bare string, digests array<long>")
    found = stored(found.withColumn("host", F.coalesce("host", F.lit(""))), "page-shapes")
    kinds = found.groupBy("host", "shape").agg(F.first("bare").alias("bare"), F.count_distinct("page").alias("pages"))
    ends = found.select("host", "shape", F.posexplode("digests").alias("at", "digest")).groupBy("host", "shape", "at").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    constant = F.when((F.col("low") == F.col("high")) & (F.col("low") >= 0), F.concat(F.lit("\t"), F.col("low"))).otherwise("")
    texts = ends.groupBy("host", "shape").agg(F.sort_array(F.collect_list(F.struct("at", constant.alias("text")))).alias("texts"))
    filled = F.array_join(F.zip_with(F.split("bare", "\n"), F.col("texts.text"), lambda token, text: F.concat(token, text)), "\n")
    schema = "host string, wrapper string, pages long"
    wrappers = kinds.join(texts, ["host", "shape"]).select("host", F.pmod("shape", F.lit(PARTS)).alias("part"), filled.alias("wrapper"), "pages")
    parts = wrappers.groupBy("host", "part").applyInPandas(_merge, schema)
    return parts.groupBy("host").applyInPandas(_merge, schema)


def _template_texts(wrapper: str, pages: int) -> tuple[bool, set[tuple[str, str]]]:
    """Whether the host marks its articles, and the texts that all of its pages share."""
    tokens = _parse(wrapper)
    marked = any(_MAIN & {e for e in token[1:].split("/")} for token, _, _ in tokens if token.startswith("#")) or any("article" in t[0].split() or "main" in t[0].split() for t in tokens)
    return marked, {(token, text) for token, text, optional in tokens if text and not optional} if pages >= TEMPLATE_PAGES else set()


def main_text(page: str, marked: bool, template: set[tuple[str, str]]) -> str:
    """The blocks of the article, joined by empty lines.

    Where the host marks articles and the page has one, only text inside counts. Elsewhere all text
    of the body does, but for blocks that are nothing but links. Template texts never count, except
    headings of an article: a daily report is called the same every day.
    """
    blocks: list[tuple[bool, str]] = []
    words: list[str] = []
    inside = linked = False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text and (inside or not linked):
            blocks.append((inside, text))
        words.clear()
        linked = False

    for path, tag, text in _walk(page):
        if tag:
            if tag.lstrip("/") not in _INLINE:
                close()
            elif tag == "br":
                words.append(" ")
            continue
        if "!" in path:
            continue
        elements = path.split("/")
        now = not _MAIN.isdisjoint(elements)
        heading = now and not _HEADINGS.isdisjoint(elements)
        if template and not heading and (f"#{path}", str(zlib.crc32(" ".join(text.split()).encode()))) in template:
            continue
        linked = "a" in elements and (linked or not "".join(words).strip())
        inside = now
        words.append(html.unescape(text))
    close()
    if marked and any(within for within, _ in blocks):
        blocks = [b for b in blocks if b[0]]
    return "\n\n".join(text for _, text in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page: its article as plain text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader
    comments are left out, character references decoded, white space inside a block made one blank.
    Pages without main text, empty and null ones give an empty text. Pages with a null or odd url
    count as one host.

    Wrappers are short; they are broadcast if their total length allows it, else joined by a shuffle.
    """
    with_host = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    wrappers = stored(infer_wrappers(with_host), "wrappers")
    size = wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0
    known = wrappers.withColumnRenamed("pages", "host_pages")
    joined = with_host.join(F.broadcast(known) if size <= BROADCAST_BYTES else known, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str, tuple[bool, set]] = {}
        for part in slices(batches, "html"):
            texts = []
            for host, page, wrapper, n in zip(*(part.column(c).to_pylist() for c in ("host", "html", "wrapper", "host_pages"))):
                if host not in read:
                    if len(read) >= 10_000:
                        read.clear()
                    read[host] = _template_texts(wrapper or "", n or 0)
                texts.append(main_text(page or "", *read[host]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return joined.select("page_id", "url", "html", "host", "wrapper", "host_pages").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
