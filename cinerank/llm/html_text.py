"""Main text of web pages, found by a vote among the pages of a host.

Every page scores its containers by the text they hold and votes for the one that encloses
its article. A vote goes to the container's path, written in general form (tags and class
names without digits), and votes are summed per host. Each page is then extracted again from
the path with most votes that fits it, so a page with an odd balance of text still follows
the template, and a host may use several.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.config import fresh_folder

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template svg math nav footer aside form button select textarea iframe object"
    " canvas audio video dialog menu".split()
)
#: Words in class names, ids and roles that mark menus, notices, adverts, reader comments and the like.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary"
    " contentinfo cookie cookies consent disclaimer discussion disqus footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice notices notification popup promo promotion recommended related replies reply"
    " respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar"
    " tracking widget".split()
)
#: Those of them that also name parts of an article: such an element only goes if it is short or mostly links.
DOUBTFUL = frozenset("recommended related replies reply respond search share sharing skip social".split())
#: Elements of a page's head; any other one begins the page itself.
HEAD = frozenset("head title base link meta style script noscript template".split())
#: Names of the part of a page that holds the article.
ARTICLE = re.compile(r"article|post|entry|story|content")
CONTAINERS = frozenset("body article main section div td".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that an opening tag of the same kind closes.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())

#: A container encloses the article if it holds this part of the page's text outside links.
MOST_TEXT = 0.8
#: A page follows a path of its host that holds this part of its text.
FITTING = 0.5
#: Characters outside links that a doubtful element must have to stay.
LEAST_PLAIN = 60


class Blocks(HTMLParser):
    """The text blocks of a page in order: (container path, text, characters outside links, is a title)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Per open element: tag, whether it is left out, path of the nearest container, whether it is part of an
        # article, and the marked elements around it.
        self.open: list[tuple[str, bool, str, bool, tuple[int, ...]]] = []
        self.blocks: list[tuple[str, str, int, bool, tuple[int, ...]]] = []
        self.marked: list[list] = []  # doubtful, characters, those outside links, holds a title
        self.parts: list[str] = []
        self.plain, self.links = 0, 0
        self.feed(html)
        self.close()
        self.end_block()
        total = sum(len(text) for _, text, *_ in self.blocks)
        out = {i for i, m in enumerate(self.marked) if self.is_surrounding(*m, total)}
        self.found = [b[:4] for b in self.blocks if not out.intersection(b[4])]

    @staticmethod
    def is_surrounding(doubtful: bool, size: int, plain: int, title: bool, total: int) -> bool:
        """Whether a marked element is what its name says. One that holds the title or nearly all
        text is a wrapper named after something else, such as "no-sidebar"."""
        if title or size > 0.9 * total:
            return False
        return not (doubtful and plain >= max(LEAST_PLAIN, 0.8 * size))

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path, marked = (self.open[-1][2], self.open[-1][4]) if self.open else ("", ())
            title = any(tag == "h1" for tag, *_ in self.open)
            self.blocks.append((path, text, self.plain, title, marked))
            for i in marked:
                self.marked[i][1] += len(text)
                self.marked[i][2] += min(self.plain, len(text))
                self.marked[i][3] |= title
        self.parts, self.plain = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and any(t == "head" for t, *_ in self.open):
            self.leave("head", among=frozenset())
        if tag not in INLINE:
            self.end_block()
            if tag in ENDS_ITSELF and any(t == tag for t, *_ in self.open):
                self.leave(tag, among=CONTAINERS | {"ul", "ol", "dl", "table"} - {tag})
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, skipped, path, article, marked = self.open[-1] if self.open else ("", False, "", False, ())
        given = {k: v for k, v in attrs if v}
        if tag in CONTAINERS:
            names = sorted(re.sub(r"\d+", "", c) for c in given.get("class", "").split())
            path = "/".join(filter(None, (path, ".".join([tag, *filter(None, names)]))))
        skipped |= tag in SKIPPED or tag == "header" and not article
        if tag not in ("html", "body", "article", "main", "header"):
            skipped |= any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            named = " ".join(given.get(k, "") for k in ("class", "id", "role"))
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
            skipped |= "header" in words and not article
            if words & MARKS:
                self.marked.append([words & MARKS <= DOUBTFUL, 0, 0, False])
                marked = (*marked, len(self.marked) - 1)
        inside = tag in ("article", "main") or given.get("id") in ("main", "content", "article")
        article |= inside or tag in CONTAINERS and bool(ARTICLE.search(given.get("class", "")))
        self.open.append((tag, skipped, path, article, marked))
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag, among=CONTAINERS if tag in INLINE or tag in ENDS_ITSELF else frozenset())

    def leave(self, tag: str, among: frozenset[str]) -> None:
        """Close the innermost open ``tag`` and all within it, unless an element of ``among`` lies between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.links -= sum(t == "a" for t, *_ in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in among:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.parts.append(data)
            self.plain += 0 if self.links else len(data)


def below(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/") or not container


def enclosing(found: list[tuple[str, str, int, bool]]) -> str:
    """The innermost container with most text outside links and the page's title."""
    sums: dict[str, int] = {"": 0}
    for path, _, plain, _ in found:
        names = path.split("/")
        for outer in {"/".join(names[:i]) for i in range(len(names) + 1)}:
            sums[outer] = sums.get(outer, 0) + plain
    titles = [path for path, _, _, title in found if title]
    fits = [p for p, n in sums.items() if n >= MOST_TEXT * sums[""] and (not titles or any(below(t, p) for t in titles))]
    return max(fits, key=lambda p: (p.count("/") + bool(p), p))


def main_text(html: str | None, paths: list[str] | None) -> str:
    """The page's blocks in the first of the given paths that fits it, else in its own choice."""
    found = Blocks(html or "").found
    total = sum(plain for _, _, plain, _ in found)
    inside = lambda p: sum(plain for path, _, plain, _ in found if below(path, p))
    titles = [path for path, _, _, title in found if title]
    fits = (p for p in paths or () if inside(p) > FITTING * total and (not titles or any(below(t, p) for t in titles)))
    chosen = next(fits, None)
    chosen = enclosing(found) if chosen is None else chosen
    return " ".join(text for path, text, *_ in found if below(path, chosen))


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host the paths that several pages voted for, most votes first, from rows of host
    and html. A page that finds none of them takes the one it voted for itself."""

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = Counter(zip(batch.column(0).to_pylist(), (enclosing(Blocks(h or "").found) for h in batch.column(1).to_pylist()), strict=True))
            hosts, paths = zip(*sums, strict=True) if sums else ((), ())
            columns = [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(sums.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "votes"])

    counted = pages.select("host", "html").mapInArrow(voted, "host string, path string, votes long")
    counted = counted.groupBy("host", "path").agg(F.sum("votes").alias("votes")).where("votes > 1")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path")))
    return counted.groupBy("host").agg(F.transform(ordered, lambda e: e["path"]).alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (the article, empty if there is none) and n_chars.

    Character references are decoded, white space within a block is one blank, blocks are
    joined by one. A null page is empty; pages without a usable url share one vote;
    repeated rows give repeated results; other columns are not read.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, p) for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    # Once written, the table of paths has a known size: where it is small, the pages stay where they are.
    folder = fresh_folder(spark, "host_paths")
    host_paths(pages).write.parquet(folder)
    joined = pages.join(spark.read.parquet(folder), "host", "left").select("page_id", "url", "html", "paths")
    texts = joined.mapInArrow(extracted, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def html_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
