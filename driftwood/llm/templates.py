"""Extract the main text of web pages by deducing the template of their host.

Pages of one host are filled from a template.  Its markup tokens occur equally
often on the same pages, so tokens that share an occurrence vector over a host's
pages form an equivalence class.  Classes on enough pages, whose tokens keep
their order and nest in one another, make up the template; the text between
its tokens are the slots.  A slot that has the same text all over the host is
part of the template too; the others, or those in an element for main content
if there is one, are the page's text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that structure a page; others only mark up text, and are often left open.
AREAS = frozenset("html head body header nav main article section aside footer div form table ul ol dl figure dialog".split())
#: Elements that begin a new block of text.
BLOCKS = AREAS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address hr figcaption details summary fieldset option title".split())
#: Elements whose content is no text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|title"
CONTENT, ASIDE = frozenset(("main", "article")), frozenset("head header nav aside footer form dialog".split())
#: Whole class, id and role names of something beside the main text: a word, also with where it is or what part of it.
_WORDS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|share|social"
    r"|comments?|replies|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|login|search|complementary|contentinfo"
)
_WHERE = r"site|page|main|global|top|bottom|left|right|primary|secondary|mobile"
_PART = r"area|bar|box|wrap|wrapper|container|inner|section|list|links|buttons|icons|form|posts|articles|slot|unit|thread|\d+"
ASIDE_NAME = re.compile(rf"(?:^|(?<=\s))(?:(?:{_WHERE})[_-])*(?:{_WORDS})(?:[_-](?:{_WORDS}|{_WHERE}|{_PART}))*(?=$|\s)", re.IGNORECASE)
#: Those of them that hold articles of their own; any other may be around the main one.
GATHERING = re.compile(r"(?:^|[\s_-])(?:ads?|advert|sponsor|promo|sidebar|widget|related|comments?|replies|disqus|complementary)", re.IGNORECASE)
#: Elements around or of the main text, whose names say nothing about what is in them.
UNNAMED = frozenset("html body main article".split())
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|</?[a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _shared(kind: str, name: str) -> bool:
    """Whether a class, id or role may be the same on other pages; ids and numbered names mostly are a page's own."""
    return bool(ASIDE_NAME.search(name)) or (kind.lower() != "id" and not re.search(r"\d", name))


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Split a page into steps: ``("text", ...)``, ``("break", "")``, and ``("area", path)`` where an area begins or ends.

    A path names the open areas from the outermost in, each with its classes, role and id
    as far as pages share them, unless it is one of ``UNNAMED``.
    """
    path, at = [], 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "text", page[at : found.start()]
        at = found.end()
        name = (found[3] or "").lower()
        if name in AREAS:
            if not found[2]:
                named = () if name in UNNAMED else (x for kind, *given in _NAMED.findall(found[4]) for x in "".join(given).split() if _shared(kind, x))
                path.append(" ".join((name, *named)).replace("/", "|"))
            elif depth := next((i for i in range(len(path), 0, -1) if path[i - 1].split(" ")[0] == name), 0):
                del path[depth - 1 :]
            yield "area", "/".join(path)
        elif name in BLOCKS:
            yield "break", ""
        elif name == "br" or name in _EMPTY:
            yield "text", " "
    if at < len(page):
        yield "text", page[at:]


def beside(path: str) -> bool:
    """Whether an area, or one around it, holds something other than main text.

    What is around a ``main`` element is not asked, and what is around an article
    only whether it gathers articles, as comments do.
    """
    parts = [part.partition(" ") for part in path.split("/")]
    parts = parts[max((i + 1 for i, part in enumerate(parts) if part[0] == "main"), default=0) :]
    article = next((i for i, part in enumerate(parts) if part[0] == "article"), 0)
    for i, (name, _, named) in enumerate(parts):
        found = ASIDE_NAME.search(named)
        if name in ASIDE or (found and (i >= article or GATHERING.search(found[0]))):
            return True
    return False


def within_content(path: str) -> bool:
    """Whether an area is, or lies in, an element for main content."""
    return any(part.split(" ")[0] in CONTENT for part in path.split("/"))


def slots(page: str) -> list[tuple[str, str]]:
    """The path and text of every slot, the stretch from one area token to the next: its blocks, one to a line."""
    out, blocks, block, path = [], [], [], ""
    for kind, value in [*tokens(page), ("area", "")]:
        if kind == "text":
            block.append(value)
            continue
        if text := " ".join(html.unescape("".join(block)).split()):
            blocks.append(text)
        block = []
        if kind == "area":
            out.append((path, "\n".join(blocks)))
            blocks, path = [], value
    return out


def slot_key(path: str, text: str) -> str:
    """A short name for a slot's place and text."""
    return hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=12).hexdigest()


def main_text(page: str, fixed: frozenset[str]) -> str:
    """The text in the content slots of a page, in page order.

    On a page with an element for main content these are the slots in it.  On any
    other they are all that are neither beside the main text nor ``fixed``, which
    has the keys of the template's own texts; if that leaves nothing, fixed ones count.
    """
    found = slots(page)
    wanted = {path: not beside(path) for path in {path for path, _ in found}}
    content = {path for path, good in wanted.items() if good and within_content(path)}
    kept = [(path, text) for path, text in found if text and (path in content if content else wanted[path])]
    if fixed and not content:
        kept = [x for x in kept if slot_key(*x) not in fixed] or kept
    return "\n".join(text for _, text in kept)


def open_slots(page: Column) -> Column:
    """Column: path and key of the slots of a page that are neither beside the main text nor in an element for it."""

    @F.arrow_udf("array<struct<path: string, key: string>>")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for text in column:
            found = {(p, t) for p, t in slots(text.as_py() or "") if t and not within_content(p) and not beside(p)}
            out.append([{"path": p, "key": slot_key(p, t)} for p, t in found])
        return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("key", pa.string())])))

    return run(page)


def area_tokens(page: Column) -> Column:
    """Column: how often each area begins or ends on a page, and in which place it comes first."""

    @F.arrow_udf("array<struct<path: string, count: int, first: int>>")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for text in column:
            seen: dict[str, list[int]] = {}
            for kind, path in tokens(text.as_py() or ""):
                if kind == "area":
                    seen.setdefault(path, [0, len(seen)])[0] += 1
            out.append([{"path": p, "count": n, "first": i} for p, (n, i) in seen.items()])
        return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("count", pa.int32()), ("first", pa.int32())])))

    return run(page)


def host_of(url: Column) -> Column:
    """Column: the lower-case host of a URL, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame, share: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``(host, template, fixed)``: the area paths of each host's template, from the outermost in, and its texts.

    The occurrence vector of a path over a host's pages is kept as a sum of
    hashed page ids and counts, which tasks combine before the shuffle; equal
    sums mean equal vectors.  A class is valid if it is on at least ``share`` of
    the host's pages, and its paths nest: each one's surrounding path belongs to
    a valid class too.  ``fixed`` has the keys of slots in the template whose text is
    the same on at least ``share`` of the host's addresses, and on three or more:
    copies of one page say nothing about the others.
    """
    steps = pages.select(host_of(F.col(url_col)).alias("host"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(area_tokens(F.col(html_col))).alias("t"))
    vector = F.pmod(F.xxhash64("id", "t.count"), F.lit(2**31 - 1))
    paths = steps.groupBy("host", "t.path").agg(F.count("*").alias("pages"), F.sum(vector).alias("vector"), F.avg("t.first").alias("place")).checkpoint()
    classes = paths.groupBy("host", "pages", "vector").agg(F.collect_list(F.struct("place", "path")).alias("members"))
    most = paths.groupBy("host").agg(F.max("pages").alias("_all"))
    valid = classes.join(most, "host").where(F.col("pages") >= share * F.col("_all"))
    listed = valid.groupBy("host").agg(F.flatten(F.collect_list("members")).alias("members"))
    names = F.transform(F.array_sort("members"), lambda m: m["path"])
    around = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    templates = listed.select("host", names.alias("_paths")).select("host", F.filter("_paths", lambda p: (around(p) == "") | F.array_contains("_paths", around(p))).alias("template"))

    address = F.coalesce(F.col(url_col), F.col(id_col).cast("string")).alias("address")
    texts = pages.select(host_of(F.col(url_col)).alias("host"), address, F.explode(open_slots(F.col(html_col))).alias("s")).groupBy("host", "s.path", "s.key").agg(F.count_distinct("address").alias("seen"))
    sizes = pages.select(host_of(F.col(url_col)).alias("host"), address).groupBy("host").agg(F.count_distinct("address").alias("_all"))
    common = texts.where("seen >= 3").join(sizes, "host").where(F.col("seen") >= share * F.col("_all")).groupBy("host").agg(F.collect_list(F.struct("path", "key")).alias("_texts"))
    inside = F.filter("_texts", lambda t: (t["path"] == "") | F.array_contains("template", t["path"]))
    return templates.join(common, "host", "left").select("host", "template", F.coalesce(F.transform(inside, lambda t: t["key"]), F.array().cast("array<string>")).alias("fixed"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to its id and URL.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line feed.  A null, empty or text-free page
    has an empty text; pages without a host share a template; repeated rows are
    all kept; an empty table gives an empty result; other columns are ignored.
    """
    templates = deduce_templates(pages, id_col=id_col, url_col=url_col, html_col=html_col).checkpoint()  # read apart, a join can divide a large host

    @F.arrow_udf("string")
    def run(column: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", frozenset(t.as_py() or ())) for x, t in zip(column, fixed, strict=True)], pa.string())

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col), host_of(F.col(url_col)).alias("_host"))
    return rows.join(templates, F.col("_host") == templates.host, "left").select(id_col, url_col, run(F.col(html_col), F.col("fixed")).alias("text"))
