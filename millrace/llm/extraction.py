"""Main text of web pages through wrappers inferred per template.

Pages of one host whose layout elements stand at the same paths share a template. Their token streams are
aligned one after another into its wrapper, a regular expression without alternatives: where streams
differ, an element that some pages lack becomes optional, a run that comes round again becomes a repeated
group, and text that differs becomes a slot. Wrappers are aligned with each other in the same way, so a
template's pages are spread over many tasks, whose wrappers meet in two steps.

The element that holds the article is chosen in the wrapper, not in a single page, so a page with a short
article and a long menu is read as its neighbours are. Text that all pages of a template share helps to
tell surroundings from the article there. Inside the article all text is kept, however many pages repeat it.

Text is returned block by block: character references decoded, white space within a block as one
blank, one line per block. NULL, empty and text-free pages give an empty text. NULL and repeated page ids
are kept, each row with its own text, and further columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from millrace.llm.text_arrays import portions

BROADCAST_TEMPLATES = 20_000
# Text is taken for the template's own if at least so many pages have it and none has another there.
TEMPLATE_PAGES = 3
# The wrappers of a template's pages meet in so many groups first.
MERGE_GROUPS = 64
# The share of the variable text from which on an element counts as holding nearly all of it.
SIMILAR = 0.9
# An aside by name is main text if it holds more than so many times the text outside all asides.
MOST = 3

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.I | re.S)
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the kinds named, up to the nearest container.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table tbody thead body html article section main div td blockquote".split())
# Elements of running text; the others make up a page's layout.
TEXT_TAGS = frozenset("""p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption colgroup thead tbody tfoot tr td th pre
blockquote figure figcaption picture video audio object canvas map address details summary label legend option""".split())
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog fieldset".split())
NEVER_MAIN = frozenset("nav header footer aside button menu".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[-_ ])(?:nav|navigation|navbar|menu|footer|sidebar|aside|ads?|advert\w*|banner|promo\w*|sponsor\w*"
    r"|cookies?|consent|notices?|alert|newsletter|subscribe|subscription|share|sharing|social|related|recommended|comments?"
    r"|respond|reply|replies|disqus|breadcrumbs?|pagination|pager|login|signup|popup|modal|overlay|widget|copyright"
    r"|contentinfo|complementary|search)(?:$|[-_ ])", re.I)
HEADER_WORDS = re.compile(r"(?:^|[-_ ])(?:header|masthead)(?:$|[-_ ])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = re.compile(r"(?:^|[-_ ])(?:article|post|entry|story)(?:$|[-_ ])", re.I)
MAIN_WORDS = re.compile(r"(?:^|[-_ ])(?:article|content|post|entry|story|main|body|text)(?:$|[-_ ])", re.I)


@lru_cache(maxsize=20_000)
def label_of(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's label, and whether its tag or names say that it is not main text.

    The label is the tag and the names without digits; elements of running text need no names.
    """
    names = " ".join("".join(m) for m in ATTRIBUTES.findall(attributes)) if attributes else ""
    names = " ".join(sorted({re.sub(r"\d+", "", n) for n in names.lower().split()}))
    named = ASIDE_WORDS.search(names) or tag not in HEADINGS and HEADER_WORDS.search(names)
    aside = tag in ASIDE_TAGS or tag not in ("html", "body") and bool(named)
    return f"{tag}.{names}" if names and (aside or tag not in TEXT_TAGS) else tag, aside


def events(html: str) -> Iterator[tuple[str, str | bool, bool]]:
    """Opening (label, aside), closing and text events of a page, with missing end tags supplied."""
    stack: list[str] = []
    for raw, end, tag, attributes, text in TOKEN.findall(html):
        if text:
            yield "text", text, False
            continue
        tag = tag.lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            yield "text", " ", False
            continue
        if end:
            if tag in stack:
                while stack.pop() != tag:
                    yield "close", "", False
                yield "close", "", False
            continue
        ends = CLOSES.get(tag, {"p"})
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth] in ends:
                for _ in range(len(stack) - depth):
                    yield "close", "", False
                del stack[depth:]
            elif stack[depth] in CONTAINERS:
                break
        stack.append(tag)
        yield "open", *label_of(tag, attributes)
    for _ in stack:
        yield "close", "", False


TEXT = "#text"


@dataclass
class Element:
    """What pages have at one path of labels.

    ``parts`` is the sequence of its children: labels that follow each other, and whether they come round
    again. ``text`` is None where pages differ.
    """

    parent: int
    label: str
    depth: int
    aside: bool
    layout: bool
    heading: bool = False
    text: str | None = ""
    chars: int = 0
    pages: int = 1
    parts: list[tuple[list[str], bool]] = field(default_factory=list)

    def align(self, labels: list[str]) -> None:
        """Fit one more sequence of children into the parts.

        A label that no part has is put in where it stands. One that an earlier part has starts another
        round, so all parts since then are one repeated group.
        """
        if [label for part, _ in self.parts for label in part] == labels:
            return
        where = {label: part for part in self.parts for label in part[0]}
        after = 0
        for label in labels:
            part = where.get(label)
            if part is None:
                where[label] = part = ([label], False)
                self.parts.insert(after, part)
                after += 1
                continue
            if after and part is self.parts[after - 1] and part[1]:
                continue
            at = next(i for i, p in enumerate(self.parts) if p is part)
            if at < after:
                group = ([one for p, _ in self.parts[at:after] for one in p], True)
                self.parts[at:after] = [group]
                where.update(dict.fromkeys(group[0], group))
            after = at + 1

    def add(self, other: Element) -> None:
        """Take in what other pages have at the same path."""
        self.align([label for part, repeated in other.parts for label in part * (1 + repeated)])
        self.text = self.text if self.text == other.text else None
        self.heading |= other.heading
        self.chars += other.chars
        self.pages += other.pages


@lru_cache(maxsize=100_000)
def path_id(parent: int, label: str) -> int:
    """A number for the path that leads through ``parent`` to ``label``, the same in every process."""
    return int.from_bytes(blake2b(f"{parent} {label}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


ROOT = path_id(0, "page")


def read_page(html: str) -> tuple[list[tuple[int, str]], dict[int, Element]]:
    """A page's text blocks, each with the path it stands at, and its own wrapper: the elements at all paths."""
    elements = {ROOT: Element(0, "page", 0, False, True)}
    stack: list[tuple[int, list[str]]] = [(ROOT, [])]
    blocks: list[tuple[int, str]] = []
    texts: dict[int, list[str]] = {}
    line: list[str] = []
    for kind, value, aside in [*events(html), ("close", "", False)]:
        if kind == "text":
            line.append(value)
            continue
        at, children = stack[-1]
        text = " ".join(unescape("".join(line)).split()) if line else ""
        line = []
        if text:
            blocks.append((at, text))
            texts.setdefault(at, []).append(text)
            children.append(TEXT)
        if kind == "close":
            elements[at].align(children)
            stack.pop()
            continue
        children.append(value)
        path = path_id(at, value)
        if path not in elements:
            above = elements[at]
            layout = above.layout and value.partition(".")[0] not in TEXT_TAGS | NEVER_MAIN
            elements[path] = Element(at, value, above.depth + 1, aside, layout)
        stack.append((path, []))
        if value.partition(".")[0] in HEADINGS:
            for path, _ in stack:
                elements[path].heading = True
    for path, found in texts.items():
        whole = "\n".join(found)
        elements[path].chars = len(whole)
        # Long texts are compared by their beginning and a digest.
        elements[path].text = whole if len(whole) <= 80 else (
            whole[:40] + blake2b(whole.encode("utf-8", "replace"), digest_size=8).hexdigest())
    return blocks, elements


def skeleton_of(elements: dict[int, Element]) -> int:
    """A number for the set of paths at which a page has layout elements."""
    total = sum(path for path, e in elements.items() if e.layout) & (1 << 64) - 1
    return total - (1 << 64) if total >> 63 else total


class Wrapper:
    """The aligned pages of a template: its elements by path."""

    def __init__(self, elements: dict[int, Element]):
        self.elements = elements
        self.order = sorted(elements, key=lambda path: elements[path].depth)
        self.fixed: set[int] = set()
        self.hidden = {path for path, e in elements.items() if e.aside}
        everything = self.sizes(self.hidden)[ROOT]
        self.fixed = {path for path, e in elements.items() if e.chars and e.text is not None and e.pages >= TEMPLATE_PAGES}
        # Pages that mostly share their text, as copies do, tell nothing about surroundings.
        if 2 * self.sizes(self.hidden)[ROOT] < everything:
            self.fixed = set()
        self.hidden = self.asides() - self.titles()

    def sizes(self, hidden: set[int]) -> dict[int, int]:
        """Characters of variable text in and below each element, without what is in ``hidden`` elements below it."""
        found = {path: 0 if path in self.fixed else e.chars for path, e in self.elements.items()}
        for path in reversed(self.order[1:]):
            if path not in hidden:
                found[self.elements[path].parent] += found[path]
        return found

    def asides(self) -> set[int]:
        """The elements that are not main text.

        An element that only its name or a form tag makes an aside is none if it holds most of the text,
        as a page-wide form or a wrapper named after its fixed header does.
        """
        hidden = {path for path, e in self.elements.items() if e.aside}
        certain = {path for path in hidden if self.elements[path].label.partition(".")[0] in NEVER_MAIN}
        whole = self.sizes(certain)
        for path in sorted(hidden - certain, key=lambda p: (-whole[p], self.elements[p].depth)):
            if whole[path] <= MOST * self.sizes(hidden)[ROOT]:
                break
            hidden.remove(path)
        return hidden

    def titles(self) -> set[int]:
        """Headers with a heading inside an article: they hold its title."""
        inside: set[int] = set()
        for path in self.order:
            parent = self.elements[path].parent
            if parent in inside or parent and is_article(self.elements[parent].label):
                inside.add(path)
        return {path for path in inside if self.elements[path].heading and is_header(self.elements[path].label)}

    def visible(self, top: int) -> set[int]:
        """``top`` and what is below it outside asides."""
        found = {top}
        for path in self.order:
            if self.elements[path].parent in found and path not in self.hidden:
                found.add(path)
        return found

    def main(self) -> int:
        """The path of the element that holds the article.

        That is the smallest layout element with all variable text outside asides. A name decides only
        between elements that hold nearly as much.
        """
        sizes = self.sizes(self.hidden)
        found = [path for path in self.visible(ROOT) if self.elements[path].layout and sizes[path] >= SIMILAR * sizes[ROOT]]
        named = max(found, key=lambda p: (name_rank(self.elements[p].label), sizes[p], self.elements[p].depth))
        if name_rank(self.elements[named].label):
            return named
        return max((p for p in found if sizes[p] == sizes[ROOT]), key=lambda p: self.elements[p].depth)

    def slots(self) -> list[int]:
        """The paths whose text is the pages' main text."""
        return [path for path in self.visible(self.main()) if self.elements[path].chars]

    def expression(self) -> str:
        """The wrapper as a regular expression over tags and text slots."""

        def write(path: int, label: str, repeated: bool) -> str:
            e = self.elements[path]
            if label == TEXT:
                text = TEXT if e.text is None else e.text[:40]
                return f"({text})+" if repeated else text
            child = path_id(path, label)
            optional = self.elements[child].pages < e.pages
            return f"(<{label}>{inner(child)}</>)" + ("*" if optional and repeated else "?" if optional else "+" if repeated else "")

        def inner(path: int) -> str:
            return "".join(write(path, part[0], repeated) if len(part) == 1 else
                           "(" + "".join(write(path, label, False) for label in part) + ")+"
                           for part, repeated in self.elements[path].parts)

        return f"(<page>{inner(ROOT)}</>)"


def is_article(label: str) -> bool:
    tag, _, names = label.partition(".")
    return tag in ("article", "main") or bool(ARTICLE_WORDS.search(names)) and not is_header(label)


def is_header(label: str) -> bool:
    """Whether an element is an aside for being a header alone."""
    tag, _, names = label.partition(".")
    return (tag == "header" or tag not in ASIDE_TAGS and bool(HEADER_WORDS.search(names))) and not ASIDE_WORDS.search(names)


def name_rank(label: str) -> int:
    """How clearly an element's tag or names say that it holds the main text."""
    tag, _, names = label.partition(".")
    return 3 if tag == "article" else 2 if tag == "main" or names == "main" else 1 if MAIN_WORDS.search(names) else 0


def align(wrapper: dict[int, Element], other: dict[int, Element]) -> None:
    """Take the pages of ``other`` into ``wrapper``."""
    for path, element in other.items():
        if path in wrapper:
            wrapper[path].add(element)
        else:
            wrapper[path] = element


def infer_wrapper(pages: list[str]) -> Wrapper:
    """The wrapper of a few pages of one template."""
    merged: dict[int, Element] = {}
    for page in pages:
        align(merged, read_page(page)[1])
    return Wrapper(merged)


def pack(elements: dict[int, Element]) -> str:
    return json.dumps([[path, *vars(e).values()] for path, e in elements.items()])


def unpack(packed: str) -> dict[int, Element]:
    return {path: Element(*values[:-1], [(part, repeated) for part, repeated in values[-1]])
            for path, *values in json.loads(packed)}


def main_element(wrapper: Wrapper) -> list[str]:
    """The path of labels to the element that holds the article."""
    labels, path = [], wrapper.main()
    while path:
        labels.append(wrapper.elements[path].label)
        path = wrapper.elements[path].parent
    return labels[::-1]


def extract(html: str | None, wrapper: Wrapper | None = None) -> str:
    """A page's main text by its template's wrapper, or by its own."""
    if not html:
        return ""
    blocks, elements = read_page(html)
    slots = set((wrapper or Wrapper(elements)).slots())
    return "\n".join(text for path, text in blocks if path in slots)


def host_of(url: str) -> F.Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def infer_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, skeleton, slots): the paths of main text for every template, from all of its pages."""
    wrapper = "host string, skeleton bigint, part int, wrapper string"
    names = ["host", "skeleton", "part", "wrapper"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            found: dict[tuple[str, int], dict[int, Element]] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                elements = read_page(page)[1]
                align(found.setdefault((host, skeleton_of(elements)), {}), elements)
            hosts, skeletons = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(skeletons, pa.int64()), pa.array([None] * len(found), pa.int32()),
                 pa.array(map(pack, found.values()), pa.string())], names)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[int, Element]]]:
        """Each template's wrapper; rows of one template follow each other, so only one is held."""
        current, elements = None, {}
        for batch in batches:
            for *template, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if current is not None and template != current:
                    yield current, elements
                    elements = {}
                current = template
                align(elements, unpack(packed))
        if current is not None:
            yield current, elements

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (host, skeleton, part), elements in merged(batches):
            yield pa.RecordBatch.from_arrays([pa.array([host]), pa.array([skeleton], pa.int64()), pa.array([part], pa.int32()),
                                              pa.array([pack(elements)])], names)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (host, skeleton, _), elements in merged(batches):
            yield pa.RecordBatch.from_arrays([pa.array([host]), pa.array([skeleton], pa.int64()),
                                              pa.array([Wrapper(elements).slots()], pa.list_(pa.int64()))],
                                             ["host", "skeleton", "slots"])

    keys = ["host", "skeleton", "part"]
    parts = (pages.where(F.length(html) > 0).select(F.coalesce(host_of(url), F.lit("")).alias("host"), html)
             .mapInArrow(read, wrapper).withColumn("part", F.spark_partition_id() % MERGE_GROUPS))
    wrappers = parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, wrapper).withColumn("part", F.lit(0))
    return (wrappers.repartition("host", "skeleton").sortWithinPartitions("host", "skeleton")
            .mapInArrow(choose, "host string, skeleton bigint, slots array<bigint>"))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: key, url, main text and its length in code points."""
    templates = infer_templates(pages, url, html).cache()
    small = templates.count() <= BROADCAST_TEMPLATES
    rows = pages.select(key, url, F.coalesce(host_of(url), F.lit("")).alias("host"), F.col(html).alias("__html"))
    block = StructType([StructField("path", LongType()), StructField("text", StringType())])
    schema = StructType([*rows.schema.fields[:3], StructField("skeleton", LongType()), StructField("blocks", ArrayType(block))])
    blocks_type = pa.list_(pa.struct([("path", pa.int64()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 3):
            skeletons, found = [], []
            for page in batch.column(3):
                blocks, elements = read_page(page.as_py() or "")
                skeletons.append(skeleton_of(elements))
                found.append([{"path": path, "text": text} for path, text in blocks])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(skeletons, pa.int64()), pa.array(found, blocks_type)],
                                             schema.names)

    read = rows.mapInArrow(run, schema).join(F.broadcast(templates) if small else templates, ["host", "skeleton"], "left")
    chosen = F.filter("blocks", lambda b: F.array_contains("slots", b["path"]))
    text = F.coalesce(F.array_join(F.transform(chosen, lambda b: b["text"]), "\n"), F.lit(""))
    return read.select(key, url, text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
