"""Main text of web pages, after removal of each site's template.

Pages of one site repeat the same menus, notices and boxes. The subtree of every element
outside the article is hashed, and Spark counts on how many pages of its host each one
occurs. Subtrees that recur are template and go, whatever they are called. Parts that occur
once go only if they name their role as something else than the article, such as a menu or a form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsheet.session import materialize
from fieldsheet.sources import read_table

#: Elements whose content is no text for readers.
NOT_SHOWN = set("head title script style noscript template svg iframe object".split())
#: Elements that stand beside the main text.
NOT_MAIN = set("nav footer aside form button select textarea menu dialog".split())
#: Words in a class, id or role that name a part beside the main text.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|"
    r"notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|search|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header "
    "hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul aside form".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Within these an open item is not closed from inside.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "html", "main", "td", "th"}


class _Page(HTMLParser):
    """Text blocks of a page, None for one beside the main text, and the subtrees that may be template."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[list] = []  # tag, beside, in main text, subtree content, index of its first block, holds main text
        self.blocks: list[str | None] = []
        self.trees: list[tuple[int, int, int]] = []  # hash, first block, block after the last
        self.piece: list[str] = []
        self.aside = False  # text beside the main text since the last block

    def _end_block(self) -> None:
        text = " ".join("".join(self.piece).split())
        if text or self.aside:
            self.blocks.append(text or None)
        self.piece, self.aside = [], False

    def _close(self) -> None:
        tag, beside, main, content, first, holds = self.open.pop()
        if tag in BLOCKS:
            self._end_block()
        own = xxhash.xxh64_intdigest("\x1f".join([tag, *content])) & (1 << 63) - 1
        if self.open:
            self.open[-1][3].append(str(own))
            self.open[-1][5] |= holds or (main and not beside)
        # an article's own paragraphs may be quoted on other pages, and what encloses an article
        # recurs with every copy of it; neither is template
        if tag in BLOCKS and not main and not holds and len(self.blocks) > first:
            self.trees.append((own, first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if any(o[0] == "p" for o in self.open[-4:]) and tag != "html":
                while any(o[0] == "p" for o in self.open):
                    self._close()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in CLOSES.get(tag, ()):
                while len(self.open) > at:
                    self._close()
                break
            if self.open[at][0] in SCOPES:
                break
        if tag in VOID:
            self.piece.append(" " if tag == "br" else "")
            return
        up_beside, up_main = (self.open[-1][1], self.open[-1][2]) if self.open else (False, False)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        main = up_main or tag in ("article", "main")
        beside = up_beside or tag in NOT_SHOWN or tag in NOT_MAIN or (tag == "header" and not up_main)
        beside = beside or (tag not in ("html", "body", "article", "main") and bool(BESIDE.search(named)))
        self.open.append([tag, beside, main, [named], len(self.blocks), False])

    def handle_endtag(self, tag: str) -> None:
        if any(o[0] == tag for o in self.open):
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[-1][3].append(data)
        if not (self.open and self.open[-1][1]):
            self.piece.append(data)
        elif not data.isspace() and not any(o[0] in NOT_SHOWN for o in self.open):
            self.aside = True


def parse_page(html: str | None) -> tuple[list[str | None], list[tuple[int, int, int]]]:
    """Text blocks of a page in order, None for those beside the main text, and the hash and
    blocks of each subtree that may turn out to be template."""
    page = _Page()
    page.feed(html or "")
    page.close()
    while page.open:
        page._close()
    page._end_block()
    return page.blocks, page.trees


def extract_main_text(pages: DataFrame, html: str, url: str, key: str, least_share: float = 0.3, most_needed: int = 10) -> DataFrame:
    """Return ``id``, ``url`` and ``text`` of every row.

    White space inside a block becomes one space, and blocks are joined by an empty line.
    An element is template if its whole subtree occurs on ``least_share`` of its host's pages
    or on ``most_needed`` of them, and on two at least. Pages with the same main text, such as one
    page under several addresses, count once. Articles, what lies in them and what encloses
    them are never taken for template, so copied articles stay. NULL or empty pages, and
    pages without main text, give an empty text.
    """

    @F.pandas_udf("blocks array<string>, trees array<struct<tree: long, first: int, after: int>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([parse_page(h) for h in batch], columns=["blocks", "trees"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    # equal rows share a template, so a hash of the row can stand for it
    row = F.xxhash64(key, url, html).alias("row")
    parsed = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.xxhash64(host).alias("host"), row, parse(html).alias("page"))
    # only hashes are written; parsing once more for the text takes less than storing and moving all texts twice
    content = F.xxhash64(F.filter("page.blocks", lambda b: b.isNotNull())).alias("content")
    hashed = materialize(parsed.select("row", "host", content, "page.trees"), "page-subtrees")
    subtrees = hashed.select("row", "host", "content", F.inline("trees"))
    sizes = hashed.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    needed = F.greatest(F.lit(2), F.least(F.lit(most_needed), F.ceil(least_share * F.col("pages"))))
    seen = subtrees.groupBy("host", "tree").agg(F.count_distinct("content").alias("n")).where("n > 1")
    recurring = materialize(seen.join(sizes, "host").where(F.col("n") >= needed).select("host", "tree"), "templates")
    template = subtrees.join(recurring, ["host", "tree"]).groupBy("row").agg(F.collect_set(F.struct("first", "after")).alias("template"))

    within = lambda i: F.exists("template", lambda t: (t["first"] <= i) & (i < t["after"]))
    kept = F.filter("blocks", lambda b, i: b.isNotNull() & ~F.coalesce(within(i), F.lit(False)))
    texts = parsed.select("id", "url", "row", "page.blocks").join(template, "row", "left")
    return texts.select("id", "url", F.array_join(kept, "\n\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"), "html", "url", "page_id")
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
