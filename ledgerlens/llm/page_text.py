"""Main text of web pages by wrapper induction over the pages of a host.

Every page's tree of block elements is aligned with that of a reference page
of the same host and layout by simple tree matching: the most nodes that can be
paired while keeping labels, ancestors and order.  Like siblings in a row (list
items, paragraphs) count as one repeated slot.  Text that stands in the same
slot on nearly all pages of a layout, although the pages otherwise differ, is
part of the template; the text of varying slots is content.

Slots that vary but hold no article text (menus, adverts, notices, reader
comments) are told by their element, role or a class that names them.  A class
name that only contains such a word ('no-sidebar', 'comments-open') is a hint: it
counts for blocks with a small part of the page's text.  If a page marks its
article, text outside it is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read, saved

# Elements that flow within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
             "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose whole content is no text of the page.
OPAQUE = "script|style|noscript|template|svg|iframe|object|textarea|select|button|title|math|canvas|audio|video"
# An open element on the left ends when one on the right begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
FURNITURE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu",
                   "alertdialog", "menubar", "toolbar", "form"}
FURNITURE_NAMES = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                      "comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
                      "navigation newsletter notice notices popup promo promotion related replies reply respond "
                      "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({OPAQUE})\b(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)

HEADER_NAMES = {"header", "masthead", "banner"}
# The elements whose presence, with the first class of each div, tells a site's layouts apart.
LAYOUT = r"""(?i)<(?:(?:nav|header|main|section|article|aside|footer|form|table)\b|div[^>]*?\bclass=["']?[a-z]+)"""

SMALL_PART = 0.3   # of a page's text that a block may hold to be left out on a hint
SAME_SHARE = 0.9   # of the compared pages that must repeat a text for it to be template
MIN_COMPARED = 5   # compared pages of a layout below which nothing is called template
REMEMBERED = 200   # reference pages, and tree shapes of each, that a task keeps
SALTS = 16         # parts into which a host's pages are dealt for the join with its reference page


SURE, HINT, HEADER = 1, 2, 3


class Page:
    """A page's block elements and its texts in order; a text knows its element."""

    def __init__(self, source: str) -> None:
        self.labels, self.children, self.inside = ["page"], [[]], [False]
        marks, parents, articles, titled = [0], [0], [], {0}
        self.texts: list[tuple[int, str]] = []
        tags, path, pending, at = ["page"], [0], [], 0

        def end_text() -> None:
            text = " ".join(html.unescape("".join(pending)).split())
            if text:
                self.texts.append((path[-1], text))
            pending.clear()

        for token in TOKEN.finditer(source):
            pending.append(source[at: token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if not tag:
                continue
            if tag in INLINE:
                if tag == "br":
                    pending.append(" ")
                continue
            end_text()
            if token[2]:
                if tag in tags[1:]:
                    keep = len(tags) - 1 - tags[::-1].index(tag)
                    del tags[keep:], path[keep:]
                continue
            while tags[-1] in ENDED_BY and (ENDED_BY[tags[-1]] is None or tag in ENDED_BY[tags[-1]]):
                tags.pop()
                path.pop()
            given = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(token[4])} if token[4] else {}
            tokens = f"{given.get('class', '')} {given.get('id', '')}".split()
            names = re.findall(r"[a-z]+", " ".join(tokens))
            parent, node = path[-1], len(self.labels)
            article = tag in ("article", "main") or given.get("role") in ("main", "article")
            hidden = ("hidden" in given or given.get("aria-hidden") == "true"
                      or "display:none" in given.get("style", "").replace(" ", ""))
            marks.append(SURE if hidden else self._mark(tag, given.get("role"), tokens, names, self.inside[parent]))
            if tag in ("h1", "h2"):
                titled.update(path)
            self.labels.append(tag if tag in ("html", "body") else ".".join([tag, *names]))
            self.children.append([])
            self.children[parent].append(node)
            parents.append(parent)
            self.inside.append(self.inside[parent] or article)
            if article:
                articles.append(node)
            if tag not in VOID:
                tags.append(tag)
                path.append(node)
        pending.append(source[at:])
        end_text()
        held = [0] * len(parents)
        for node, text in self.texts:
            held[node] += len(text)
        for node in range(len(parents) - 1, 0, -1):
            held[parents[node]] += held[node]
        skipped = [False]
        for node in range(1, len(parents)):
            left_out = marks[node] == SURE or marks[node] == HINT and held[node] <= SMALL_PART * held[0] \
                or marks[node] == HEADER and node not in titled
            skipped.append(skipped[parents[node]] or left_out)
        has_article = any(held[n] and not skipped[n] for n in articles)
        self.content = [not skipped[n] and (self.inside[n] or not has_article) for n, _ in self.texts]

    @staticmethod
    def _mark(tag: str, role: str | None, tokens: list[str], names: list[str], inside: bool) -> int:
        """What an element's tag, role and class names say about it."""
        if tag in FURNITURE_ELEMENTS or role in FURNITURE_ROLES:
            return SURE
        if tag in ("body", "html", "article", "main"):
            return 0
        whole = FURNITURE_NAMES.intersection(tokens)
        if whole - HEADER_NAMES:
            return SURE
        if tag == "header" or whole:
            return 0 if inside else HEADER  # the head of an article, or one with a title, is no site's header
        return HINT if FURNITURE_NAMES.difference(HEADER_NAMES).intersection(names) else 0

    def slots(self) -> tuple[tuple, list[int]]:
        """The tree with like siblings in a row merged, as (label, number, children), and each element's slot."""
        slot, count = [0] * len(self.labels), 0

        def merged(label: str, nodes: list[int]) -> tuple:
            nonlocal count
            number, runs = count, []
            count += 1
            for node in nodes:
                slot[node] = number
                for child in self.children[node]:
                    if runs and runs[-1][0] == self.labels[child]:
                        runs[-1][1].append(child)
                    else:
                        runs.append((self.labels[child], [child]))
            return label, number, tuple(merged(*run) for run in runs)

        return merged("page", [0]), slot


def tree_matching(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size and pairs of the largest alignment of two trees of (label, number, children)."""
    if a[0] != b[0]:
        return 0, []
    one, two = a[2], b[2]
    best = [[(0, None)] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i, x in enumerate(one, 1):
        for j, y in enumerate(two, 1):
            size, pairs = tree_matching(x, y)
            best[i][j] = max((best[i - 1][j][0], None), (best[i][j - 1][0], None),
                             (best[i - 1][j - 1][0] + size, pairs if size else None), key=lambda c: c[0])
    i, j, pairs = len(one), len(two), [(a[1], b[1])]
    while i and j:
        size, own = best[i][j]
        if size == best[i - 1][j][0]:
            i -= 1
        elif size == best[i][j - 1][0]:
            j -= 1
        else:
            pairs += own
            i, j = i - 1, j - 1
    return 1 + best[-1][-1][0], pairs


BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("same", pa.int32())]))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict = {}  # of each reference page lately met: its tree, its texts by slot, alignments by tree
    for batch in batches:
        blocks, compared = [], []
        for own, page_html, other, other_html in zip(*(batch.column(c).to_pylist()
                                                       for c in ("page_id", "html", "reference_id", "reference"))):
            if other not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                reference = Page(other_html or "")
                reference_tree, slot = reference.slots()
                known[other] = (reference_tree, {(slot[n], t): k for k, (n, t) in
                                                 reversed(list(enumerate(reference.texts)))}, {})
            reference_tree, standing, alignments = known[other]
            page = Page(page_html or "")
            tree, slot = page.slots()
            if tree not in alignments:
                if len(alignments) >= REMEMBERED:
                    alignments.clear()
                alignments[tree] = dict(tree_matching(tree, reference_tree)[1])
            pairs = alignments[tree]
            same = [standing.get((pairs.get(slot[n]), t), -1) for n, t in page.texts]
            kept = [(t, k) for (_, t), k, content in zip(page.texts, same, page.content) if content]
            blocks.append([{"text": t, "same": k} for t, k in kept])
            shared = sum(len(t) for t, k in kept if k >= 0)
            compared.append(own != other and 2 * shared < sum(len(t) for t, _ in kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("reference_id"), pa.array(blocks, BLOCKS),
             pa.array(compared, pa.bool_())], ["page_id", "url", "reference_id", "blocks", "compared"])


def extract_main_text(pages: DataFrame, min_compared: int = MIN_COMPARED) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks of text are joined by line breaks in page order, with white space
    turned into single spaces and character references decoded.  Pages whose
    text mostly equals the reference page's say nothing about the template, so
    copies of one article keep it, and repeated rows each get their text.  A
    layout with fewer than ``min_compared`` other pages is compared with the
    host's commonest one; where that has too few as well, nothing is called
    template.  A null or empty html gives an empty text, pages without a url
    form one host, no rows give none, and other columns are ignored.
    """
    structure = F.regexp_extract_all("html", F.lit(LAYOUT), F.lit(0))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html",
        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.\-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.xxhash64(F.array_sort(F.array_distinct(structure))).alias("layout"),
        F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int").alias("salt"))
    salted = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    # Written tables have a known size: the planner sends small ones to all tasks and shuffles for large ones.
    references = saved(
        rows.groupBy("host", "layout").agg(F.count("*").alias("n"), F.min_by(
            F.struct("page_id", "html"), F.xxhash64("page_id")).alias("r"))
        .select("host", "layout", "n", F.col("r.page_id").alias("reference_id"), F.col("r.html").alias("reference")),
        "reference-pages")
    commonest = references.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("commonest"))
    compared_with = saved(references.select("host", "layout", "n").join(commonest, "host").select(
        "host", "layout", F.when(F.col("n") > min_compared, F.col("layout")).otherwise(F.col("commonest")).alias("group")),
        "page-layouts")
    paired = rows.join(compared_with.select("*", salted), ["host", "layout", "salt"]).join(
        references.select("host", F.col("layout").alias("group"), "reference_id", "reference", salted), ["host", "group", "salt"])
    aligned = saved(paired.select("page_id", "url", "reference_id", "html", "reference").mapInArrow(
        _align, "page_id long, url string, reference_id long, blocks array<struct<text: string, same: int>>, "
                "compared boolean"), "aligned-pages")
    seen = aligned.filter("compared").select("reference_id", F.explode(F.array_distinct(
        F.concat(F.array(F.lit(-1)), F.col("blocks.same")))).alias("same"))
    counts = seen.groupBy("reference_id", "same").count()
    pages_compared = counts.filter("same = -1").select("reference_id", F.col("count").alias("compared_pages"))
    template = saved(
        counts.filter("same >= 0").join(pages_compared, "reference_id")
        .filter((F.col("compared_pages") >= min_compared)
                & (F.col("count") >= SAME_SHARE * F.col("compared_pages")))
        .groupBy("reference_id").agg(F.collect_list("same").alias("template")), "page-templates")
    content = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["same"]), F.lit(False)))
    return aligned.join(template, "reference_id", "left").select(
        "page_id", "url", F.array_join(content["text"], "\n").alias("text"))


def page_articles(spark, folder: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    return extract_main_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
