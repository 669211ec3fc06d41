"""Extract the main text of web pages with a style tree for each site.

The pages of a host are merged by element path. A branch whose contents recur on most of its pages,
in the same layout, carries little information: its entropy-based importance is low and it is
removed from every page, besides the elements that never hold an article's text. Copies of a page count
once, and headings and paragraphs of an article stay even if they recur.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonbook.llm.flat import map_columns
from carbonbook.llm.tables import stored

#: Elements whose text is never part of an article.
NEVER_TEXT = frozenset("nav header footer aside form button select option label fieldset dialog menu head title noscript "
                       "template iframe object canvas svg audio video".split())
#: Elements whose content is not markup, up to their end tag.
RAW = frozenset(["script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"])
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that hold an article's own words.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: A new element of the key closes an open one of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = PROSE - {"p"}
#: Elements that hold the whole page or article, whatever their names say about its parts.
WHOLE = frozenset("html body main article".split())
#: A class, id or role marks a menu, notice, advert or reader comments if it is made of such words, alone or
#: with words for a place or container: "site-footer" does, "has-sidebar" and "social-policy" do not.
_CHROME_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu|modal|"
                r"nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|skip|social|"
                r"sponsor\w*|subscribe|toolbar|widget)")
_PLACE_WORD = (r"(?:area|bar|block|bottom|box|container|content|inner|item|left|links?|list|main|outer|page|post|primary|right|row|"
               r"secondary|section|site|slot|top|wrap|wrapper|\d+)")
CHROME = re.compile(rf"(?:^|\s)(?:{_PLACE_WORD}[_-]+)*{_CHROME_WORD}(?:[_-]+(?:{_PLACE_WORD}|{_CHROME_WORD}))*(?:$|\s)", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>", re.S)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


#: Within an article's own header only headings are text, not dates or buttons.
ARTICLE_HEADER = "header"


@dataclass
class Block:
    """A run of text between block elements: its element and path, whether its place rules it out, its text."""

    element: str
    path: str
    chrome: bool | str
    article: bool
    text: str


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool | str, bool]] = [("", "", False, False)]
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append(Block(*stack[-1], text))

    def close(k: int) -> None:
        end_block()
        del stack[k:]

    at = 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            parts.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        if tag[2] is None:
            continue
        name, attributes = tag[2].lower(), tag[3]
        if name in INLINE and not (attributes and not tag[1] and CHROME.search(" ".join("".join(m[1:]) for m in _NAMED.findall(attributes)))):
            if not tag[1] or not any(s[0] == name for s in stack[1:]):
                continue
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    close(k)
                    break
            else:
                end_block()
            continue
        end_block()
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or attributes.endswith("/") and name not in ("p", "div", "article"):
            continue
        if name not in INLINE and stack[-1][0] == "p":
            close(len(stack) - 1)
        if stack[-1][0] in CLOSES.get(name, ()):
            close(len(stack) - 1)
        marks = " ".join("".join(m[1:]) for m in _NAMED.findall(attributes)) if attributes else ""
        _, path, chrome, article = stack[-1]
        step = f"{path}/{name}.{marks}" if marks else f"{path}/{name}"
        if name == "header" and article and not chrome:
            chrome = ARTICLE_HEADER
        elif name in HEADINGS and chrome == ARTICLE_HEADER:
            chrome = False
        elif name in NEVER_TEXT or marks and name not in WHOLE and CHROME.search(marks):
            chrome = True
        stack.append((name, step, chrome, article or name in ("article", "main")))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    end_block()
    return blocks


def branch(path: str) -> int:
    return xxhash.xxh64_intdigest(path) - 2**63


def content_node(path: str, text: str) -> int:
    return branch(f"{path}\n{text}")


def host_of(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) for each element path of each host, and for its recurring texts.

    A text's importance is 1 less its entropy over the pages: 0 if it stands on all of them. Content importance is 1 less the mean entropy of the branch's distinct texts over its pages, in
    base of the number of pages: 0 if each text stands on every page. Presentation importance is the
    entropy of the number of blocks that pages have there. The branch has the larger of both. Pages of
    a host that are equal outside menus and the like count as one.
    """
    def parse(batch: pa.RecordBatch):
        rows = {"host": [], "page": [], "branch": [], "content": [], "blocks": []}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found: dict[str, list[str]] = {}
            blocks = [b for b in page_blocks(page or "") if not b.chrome]
            for block in blocks:
                found.setdefault(block.path, []).append(block.text)
            at = [(branch(path), content_node(path, content), len(texts) if content == texts[0] else 0)
                  for path, texts in found.items() for content in dict.fromkeys(texts)]
            rows["host"].append(host)
            rows["page"].append(branch("\n".join(f"{b.path}\n{b.text}" for b in blocks)))
            for k, name in enumerate(("branch", "content", "blocks")):
                rows[name].append([x[k] for x in at])
        yield pa.record_batch(rows, schema=pa.schema([("host", pa.string()), ("page", pa.int64()), ("branch", pa.list_(pa.int64())),
                                                      ("content", pa.list_(pa.int64())), ("blocks", pa.list_(pa.int32()))]))

    parsed = map_columns(pages.select(host_of("url").alias("host"), "html"), parse, ["host", "html"],
                         "host string, page long, branch array<long>, content array<long>, blocks array<int>")
    rows = (parsed.dropDuplicates(["host", "page"]).select("host", F.explode(F.arrays_zip("branch", "content", "blocks")).alias("at"))
            .select("host", "at.branch", "at.content", "at.blocks"))
    # One row for each text of a branch, and one for each number of blocks, before both are summed.
    counted = rows.groupBy("host", "branch", "content", "blocks").count()
    texts = counted.groupBy("host", "branch", "content").agg(F.sum("count").alias("n"))
    layouts = counted.where("blocks > 0").groupBy("host", "branch", "blocks").agg(F.sum("count").alias("n"))
    content = texts.groupBy("host", "branch").agg(F.avg(F.log("n")).alias("spread"))
    layout = layouts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    base = F.log(F.greatest("pages", F.lit(2)))
    importance = F.greatest(1 - F.col("spread") / base, (F.log("pages") - F.col("nlogn") / F.col("pages")) / base)
    branches = content.join(layout, ["host", "branch"]).select("host", F.col("branch").alias("node"), "pages", importance.alias("importance"))
    recurring = texts.where("n > 1").join(layout, ["host", "branch"])
    return branches.unionByName(recurring.select("host", F.col("content").alias("node"), "pages", (1 - F.log("n") / base).alias("importance")))


def main_texts(pages: DataFrame, least_importance: float = 0.2, least_pages: int = 10) -> DataFrame:
    """(page_id, url, text) of every page: its article's blocks, joined by blanks.

    Drops elements that never hold article text, and branches and texts below ``least_importance`` on hosts
    with at least ``least_pages`` different pages of that branch. Headings and paragraphs stay even if their
    text recurs, and always inside an article or main element. If a page has an article or main element,
    only text inside counts. A null page has an empty text; pages without a host form one site.
    """
    # Once written, its size is known: small, it is broadcast and no page is shuffled by its host.
    low = stored(style_tree(pages).where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages))
                 .groupBy("host").agg(F.collect_list("node").alias("low")), "style-tree")
    joined = pages.select("page_id", "url", "html", host_of("url").alias("host")).join(low, "host", "left")

    def is_low(block: Block, low: set[int]) -> bool:
        if block.element in PROSE:
            return not block.article and branch(block.path) in low
        return branch(block.path) in low or content_node(block.path, block.text) in low

    def extract(batch: pa.RecordBatch):
        texts = []
        for page, low_branches in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            blocks, low_set = page_blocks(page or ""), set(low_branches or ())
            inside = any(b.article for b in blocks)
            texts.append(" ".join(b.text for b in blocks if not b.chrome and b.article == inside
                                  and not (low_set and is_low(b, low_set))))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return map_columns(joined, extract, ["page_id", "url", "html", "low"], "page_id long, url string, text string")
