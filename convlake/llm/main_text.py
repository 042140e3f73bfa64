"""Main text of web pages, with the pages of a host agreeing on where it is.

Each page's containers are scored by the text that lies directly in them, and the page votes for the path of its best
one. A path is made of tags and classes without their numbers, so that `div.post-17` and `div.post-18` count together.
A host may have several kinds of pages, so a page goes by the votes of those pages of its host that also have text in its
own best container. Spark adds these up. Pages that lack the path that won keep their own best container; those with hardly
any text there keep both.

An article is often more than one container, so the best one is widened: to the outermost main or article around it, or
else to the outermost container in the page's body. Text directly in the elements around that belongs to it as well, and so
do sections and articles beside it, but not other divisions of the body. Outside articles, lists of links are menus.

Left out everywhere: menus, headers, footers, sidebars, notices, adverts, forms, comments by readers, scripts and styles.
A null or empty page, or one with nothing else on it, has an empty text. A null URL counts as a host without a name.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convlake.llm.url_rules import url_host
from convlake.session import fresh_dir

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"\s*([^"\s]*)|'\s*([^'\s]*)|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true""", re.I)

#: Elements whose content is not markup, and void elements, which have no content.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "noembed"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold blocks, and elements that are blocks themselves.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "details", "figure"}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "table", "thead", "tbody", "tfoot",
          "tr", "th", "caption", "figcaption", "address", "hr", "summary", "head", "legend"}
#: Elements that hold text of the article wherever they are; divisions and table cells are used for anything.
PARTS = {"main", "article", "section", "figure", "details"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements and class, id or role words of what surrounds an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
               "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "cookie", "cookies", "consent", "notice", "popup", "modal",
               "newsletter", "subscribe", "share", "sharing", "social", "related", "comment", "comments", "disqus", "respond", "complementary",
               "contentinfo", "search", "toolbar", "pagination", "login", "alert"}
#: An opening tag of the first kind ends an open element of the second.
ENDS_PARAGRAPH = CONTAINERS | BLOCKS | ASIDE

#: The host's choice stands alone if it has at least one part in so many of the text that the page's own choice has.
FAIR_SHARE = 10

#: Elements whose class, id or role may tell that they surround an article. Headings, paragraphs and what is inside them never do.
JUDGED = CONTAINERS - {"html", "body", "main", "article"} | {"ul", "ol", "dl", "table"}

Block = tuple[str, str, int, bool]  # path of the container, text, characters outside links, whether it is a heading


def _is_aside(tag: str, attributes: str) -> bool:
    """Whether an element surrounds an article by what it is, or is hidden."""
    return tag in ASIDE or bool(attributes and tag not in ("html", "body", "main", "article") and _HIDDEN.search(attributes))


def _is_named_aside(tag: str, attributes: str) -> bool:
    """Whether a container surrounds an article by its name."""
    for found in _LABELS.finditer(attributes) if attributes and tag in JUDGED else ():
        words = re.split(r"[-_\s]+", (found[1] or found[2] or found[3] or "").lower())
        if any(w in ASIDE_WORDS and (i == 0 or words[i - 1] not in ("has", "with", "no")) for i, w in enumerate(words)):
            return True
    return False


def _step(tag: str, attributes: str) -> str:
    found = _CLASS.search(attributes) if attributes else None
    name = re.sub(r"\d+", "", (found[1] or found[2] or found[3] or "").lower()) if found else ""
    return f"{tag}.{name}" if name else tag


def blocks(page: str, kept: frozenset[int] = frozenset()) -> list[Block]:
    """The page's blocks of text in order, without what surrounds an article. White space within a block is one space.

    A container whose name tells that it surrounds an article, but which leaves next to no text outside, is the page itself
    and stays, as `kept` says for those found so far by where they begin.
    """
    out: list[Block] = []
    stack: list[tuple[str, str, int]] = []  # open elements: tag, path, and where the container begins that is left out (1: by its tag; 0: none)
    left_out: dict[int, int] = defaultdict(int)  # characters in containers that are left out by name
    buffer: list[str] = []
    linked = 0
    at = 0

    def close_block() -> None:
        nonlocal linked
        if buffer:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                out.append((stack[-1][1] if stack else "", text, max(0, len(text) - linked), any(s[0] in HEADINGS for s in stack[-3:])))
            buffer.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if stack and stack[-1][2]:
            left_out[stack[-1][2]] += len(text) - text.count(" ")
        elif text:
            buffer.append(text)
            if any(s[0] == "a" for s in stack[-3:]):
                linked += len(text)

    while found := _MARKUP.search(page, at):
        take(page[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        attributes = found[3] or found[6] or ""
        wide = tag in ENDS_PARAGRAPH
        if found[1] or found[4]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if wide:
                close_block()
            if depth is not None and (wide or not any(s[0] in ENDS_PARAGRAPH for s in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if wide:
            close_block()
            # an open paragraph, with the inline elements left open in it, ends where the next block begins
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ENDS_PARAGRAPH), None)
            if depth is not None and stack[depth][0] == "p":
                del stack[depth:]
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end and not attributes.endswith("/") else at if attributes.endswith("/") else len(page)
            continue
        if tag == "br":
            take(" ")
        if tag in VOID:
            continue
        path, hidden = (stack[-1][1], stack[-1][2]) if stack else ("", 0)
        hidden = hidden or int(_is_aside(tag, attributes)) or (at if at not in kept and _is_named_aside(tag, attributes) else 0)
        stack.append((tag, f"{path}/{_step(tag, attributes)}" if tag in CONTAINERS else path, hidden))
    take(page[at:])
    close_block()
    left_out.pop(1, None)
    largest = max(left_out, key=left_out.get, default=0)
    if left_out[largest] > FAIR_SHARE * sum(len(text) for _, text, _, _ in out):
        return blocks(page, kept | {largest})
    return out


def best_path(found: list[Block]) -> str | None:
    """Path of the container with the most text outside links. A container also gets half of what its children have."""
    scores: dict[str, float] = defaultdict(float)
    for path, _, own, _ in found:
        scores[path] += own
        scores[path.rpartition("/")[0]] += own / 2
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def _within(own: str, path: str) -> bool:
    return own == path or own.startswith(f"{path}/")


def _tag(step: str) -> str:
    return step.partition(".")[0]


def widen(path: str) -> str:
    """Path of the outermost main or article around a container, or else of the outermost container in the body."""
    steps = path.split("/")
    tags = [_tag(s) for s in steps]
    end = next((i for t in ("main", "article") for i, x in enumerate(tags) if x == t), None)
    if end is None:
        end = next((i for i, x in enumerate(tags) if x not in ("", "html", "body")), len(steps) - 1)
    return "/".join(steps[: end + 1])


def article(found: list[Block], path: str) -> list[bool]:
    """Which blocks are of the article that has its text in the containers of this path."""
    root = widen(path)
    around = root.split("/")
    plain: dict[str, int] = defaultdict(int)  # characters outside links less those in links, without headings
    for own, text, free, heading in found:
        plain[own] += 0 if heading else 2 * free - len(text)

    def belongs(own: str, text: str, free: int, heading: bool) -> bool:
        if _within(own, path):
            return True
        steps = own.split("/")
        if not _within(own, root):
            if _tag(around[-1]) == "main":
                return False
            shared = next((i for i, (a, b) in enumerate(zip(steps, around)) if a != b), len(steps))
            if shared < len(steps) and _tag(steps[shared]) not in PARTS:
                return False
        if any(_tag(s) == "article" for s in steps):
            return True
        return heading or 2 * free >= len(text) if _within(path, own) else plain[own] >= 0

    return [belongs(*block) for block in found]


def text_at(found: list[Block], path: str | None) -> str:
    """The article in the containers of this path, with an empty line between blocks. The one in the page's best container
    takes its place if the page lacks the path, and is added if there is hardly any text."""
    best = best_path(found)
    if best is None:
        return ""
    chosen = article(found, best)
    if path not in (None, best) and any(_within(block[0], path) for block in found):
        voted = article(found, path)
        size, own = (sum(block[2] for block, inside in zip(found, which) if inside) for which in (voted, chosen))
        chosen = voted if FAIR_SHARE * size >= own else [a or b for a, b in zip(voted, chosen)]
    return "\n\n".join(block[1] for block, inside in zip(found, chosen) if inside)


def _vote(pages: pa.Array) -> pa.Array:
    out = []
    for page in pages.to_pylist():
        found = blocks(page) if page else []
        best = best_path(found)
        out.append({"path": best, "containers": sorted({best, *(block[0] for block in found)}) if found else []})
    return pa.array(out, pa.struct([("path", pa.string()), ("containers", pa.list_(pa.string()))]))


def _read(pages: pa.Array) -> pa.Array:
    found = [blocks(p) if p else [] for p in pages.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([best_path(f) for f in found], pa.string()), pa.array([text_at(f, None) for f in found], pa.string())], ["path", "text"])


def _read_at(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, paths in batches:
        yield pa.array([text_at(blocks(p), path) if p else None for p, path in zip(pages.to_pylist(), paths.to_pylist())], pa.string())


def host_paths(df: DataFrame, page: str = "html", host: Column | None = None) -> DataFrame:
    """Where a host's pages overrule the best container of some: columns host, own (the path of that container) and path.

    The path has the most votes among the host's pages with text in that container (the first by name of equal ones).
    """
    votes = df.select((url_host(F.col("url")) if host is None else host).alias("host"), F.arrow_udf(_vote, "struct<path: string, containers: array<string>>")(F.col(page)).alias("vote"))
    counts = votes.select("host", F.explode("vote.containers").alias("own"), "vote.path").groupBy("host", "own", "path").agg(F.count("*").alias("n"))
    won = counts.groupBy("host", "own").agg(F.min_by("path", F.struct(-F.col("n"), "path")).alias("path"), F.bool_or(F.col("own") == F.col("path")).alias("wanted"))
    return won.where("wanted and own != path").drop("wanted")


def extract(df: DataFrame, page: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """Add the main text of each page, replacing a column of that name.

    The winning paths are written to the shared work folder first. Spark then knows their size, and sends them to all
    tasks only if they are small.
    """
    at = fresh_dir(df.sparkSession, "host-paths")
    host_paths(df, page, url_host(F.col(url))).select(F.col("host").alias("host_of_path"), "own", F.col("path").alias("host_path")).write.mode("overwrite").parquet(at)
    paths = df.sparkSession.read.parquet(at)
    rows = df.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)]).alias("row"), url_host(F.col(url)).alias("host_of_page"),
                     F.arrow_udf(_read, "struct<path: string, text: string>")(F.col(page)).alias("found"))
    joined = rows.join(paths, (F.col("host_of_page") == F.col("host_of_path")) & (F.col("found.path") == F.col("own")), "left")
    overruled = F.when(F.col("host_path").isNotNull(), F.col(f"row.c{df.columns.index(page)}"))
    whole = joined.withColumn("text_at_path", F.arrow_udf(_read_at, "string")(overruled, F.col("host_path")))
    return whole.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(df.columns) if c != text], F.coalesce("text_at_path", "found.text").alias(text))
