"""Main text of web pages, with a style tree for each host.

Pages of a host share their frame: the same branches with the same few texts and layouts. All pages of
a host are merged into one tree of element paths. What a branch says and how it is laid out is rated
by entropy: 1 where every page has its own, 0 where all pages agree. Copies of a page count once, as
they say nothing about what is frame. Branches of low importance are
cut from each page, besides those that name themselves as menus, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.parallel import broadcast_if_small
from quarry.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose contents are no text of the page.
UNSEEN = frozenset("script style template noscript iframe object svg math canvas audio video select datalist head title textarea".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var br wbr img".split())
#: Elements that frame the main text, and names that pages give to such elements.
FRAME = frozenset("nav footer aside form button menu dialog".split())
FRAME_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login share sharing social related recommended "
    "comment comments disqus reply replies respond search toolbar pager pagination copyright complementary contentinfo".split()
)
#: Elements that hold the main text where a page has them, and those of which it is made.
MAIN = frozenset(("article", "main"))
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figure figcaption article main header body html".split())
#: A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

LEAST_IMPORTANCE = 0.3
LEAST_PROSE_IMPORTANCE = 0.02
#: A branch counts as important on so many further pages: few pages prove little.
DOUBT = 10


class Block(NamedTuple):
    path: str  # of the elements around it
    text: str
    main: bool  # in an article
    frame: bool  # in an element that frames the main text
    prose: bool  # in none but usual elements of running text


def _names(attributes: str) -> set[str]:
    return {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()) if w}


def blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page, in order. Unclosed, misplaced and cut-off tags are tolerated."""
    stack: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, True)]
    found: list[Block] = []
    parts: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, main, frame, prose = stack[-1]
            found.append(Block(path, text, main, frame, prose))

    while at < len(page):
        tag = MARKUP.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag[1] or tag[4]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if name in ("script", "style") else at
            continue
        if name in EMPTY:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in ENDS.get(name, ()):
            stack.pop()
        _, path, main, frame, prose = stack[-1]
        names = _names(tag[3] or tag[6] or "") if name not in ("html", "body", "article", "main") else set()
        frame = frame or name in FRAME or bool(names & FRAME_NAMES) or (not main and (name == "header" or "header" in names))
        label = name + "".join(f".{n}" for n in sorted(names) if not n.isdigit())
        stack.append((name, f"{path}/{label}", main or name in MAIN, frame, prose and name in PROSE))
    close()
    return found


def _style_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its texts by path, the layout of each path, and one row for the page itself. All
    have a hash of the page's blocks, the same for its copies."""
    for batch in batches:
        rows: list[tuple] = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            blocks = blocks_of(page or "")
            layout: dict[str, int] = {}
            for block in blocks:
                layout[block.path] = layout.get(block.path, 0) + 1
            same = int.from_bytes(blake2b("\n".join(f"{b.path}\n{b.text}" for b in blocks).encode(), digest_size=8).digest(), "little", signed=True)
            rows.append((host, "", "page", same))
            rows += {(host, b.path, "text " + b.text, same) for b in blocks}
            rows += [(host, path, f"layout {n}", same) for path, n in layout.items()]
        columns = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))], names=["host", "path", "feature", "same"])


def low_branches(pages: DataFrame) -> DataFrame:
    """``host, low``: for each host a map from element paths to their importance, where that is low.

    The entropy of a path's texts and of its layouts is measured to the base of the number of different pages;
    the larger of the two importances counts, drawn towards 1 on small hosts. ``pages`` has ``host`` and ``html``.
    """
    rows = pages.select("host", "html").dropna().mapInArrow(_style_rows, "host string, path string, feature string, same long")
    kind = F.substring_index("feature", " ", 1).alias("kind")
    once = rows.select("host", "path", kind, F.xxhash64("feature").alias("feature"), "same").distinct()
    seen = once.groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("pages"))
    hosts = seen.filter("kind = 'page'").select("host", F.col("pages").alias("size"))
    common = F.sum(F.col("pages") * F.log("pages")) / F.sum("pages") / F.log(F.greatest(F.first("size"), F.lit(2)))
    rated = seen.filter("kind != 'page'").join(hosts, "host").groupBy("host", "path", "kind").agg((1 - common * F.first("size") / (F.first("size") + DOUBT)).alias("importance"))
    branches = rated.groupBy("host", "path").agg(F.max("importance").alias("importance")).filter(F.col("importance") < LEAST_IMPORTANCE)
    return branches.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("path", "importance"))).alias("low"))


def main_text(page: str, low: dict[str, float]) -> str:
    """The blocks of a page that belong to its main text, one on a line."""
    blocks = blocks_of(page)
    inside = any(b.main for b in blocks)

    def stays(block: Block) -> bool:
        least = LEAST_PROSE_IMPORTANCE if block.prose else LEAST_IMPORTANCE
        return not block.frame and (block.main or not inside) and low.get(block.path, 1.0) >= least

    return "\n".join(b.text for b in blocks if stays(b))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of ``pages`` (``page_id``, ``url``, ``html``).

    White space inside a block becomes one space and blocks are joined by line ends. Null and empty
    pages, and pages with nothing but frame, give an empty text. Pages without a host in their url are
    judged by their elements alone. Repeated rows all stay; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)).alias("host"))
    pages = pages.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    known = pages.join(broadcast_if_small(low_branches(pages)), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", dict(low or [])) for page, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return known.select("page_id", "url", "html", "low").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
