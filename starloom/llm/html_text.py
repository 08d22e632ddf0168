"""Main text of web pages by block rules in two passes.

The first pass classifies each block by its links, length and stop words, and by the
sectioning elements around it. Blocks that are too short to tell then take the label of
their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read
from starloom.session import ship_package

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it of on or that the this to was were will with
    als auf aus bei das dem den der des die ein eine es für hat im in ist mit nicht sich sie sind und von war wie zu
    au aux avec ce cette dans de des du elle en est et il la le les ne par pas plus pour que qui se sont sur un une
    al como con del el en es esta la las lo los más no para pero por que se sin su una uno y""".split()
)
# Elements that end one block and begin another.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never text of the page.
HIDDEN = frozenset("applet audio button canvas head iframe noscript object option script select style svg template textarea title video".split())
# Elements that hold what surrounds an article.
SURROUNDINGS = frozenset("aside dialog fieldset footer form menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words that name what surrounds an article, in an element's class, id or role.
MARKS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|captcha|comments?|complementary|contentinfo|cookies?|disqus|footer|gdpr|login|masthead|"
    r"menu|modal|nav\w*|newsletter|notice|notification|pager|pagination|popup|promo\w*|recommended|related|replies|respond|share|sharing|"
    r"sidebar|signup|skip|social|sponsor\w*|subscri\w*|toolbar|widget"
)
# Words that say where an element is or how it holds its content. Any other word beside a mark gives
# the name another meaning, as in has-sidebar, press-notice or share-price.
NEUTRAL = frozenset("area bar block bottom box container content group inner items left links list main outer page right section site top wrap wrapper".split())
START = re.compile(r"<(?:!--|!\[CDATA\[|[!?]|/?[a-zA-Z])")
PASSED = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
# A quote opens a value only after an equals sign; elsewhere it is a character like others.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
QUOTED = re.compile("\"[^\"]*\"|'[^']*'")
#: Elements within more than so many others count as their parent.
DEPTH = 500
# Elements whose content holds no tags.
RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "textarea", "title", "iframe", "noscript")}

#: Blocks with a larger part of their characters in links are not text.
LINK_DENSITY = 0.33
#: Shorter blocks are too short to tell.
LENGTH = 70
#: Text has at least this part of stop words.
STOP_DENSITY = 0.2


@dataclass
class Block:
    """A run of text between block elements."""

    inside: int  # 1 in an article, -1 in what surrounds one, 0 elsewhere
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Element:
    """An open element, with what it and those around it mean for its text."""

    name: str = ""
    inside: int = 0
    hidden: bool = False
    link: bool = False
    wrapper: bool = False  # marked as surroundings, but an article may still begin in it


def _marked(attributes: str) -> bool:
    """Whether a class, id or role names what surrounds an article; what follows -- in a name is a state."""
    for value in map("".join, NAMED.findall(attributes)):
        for name in value.lower().split():
            words = [w for w in re.split("[-_]", name.split("--")[0]) if w not in NEUTRAL]
            if any(words) and all(MARKS.fullmatch(w) for w in words if w):
                return True
    return False


def _opened(name: str, attributes: str, parent: Element, begun: bool) -> Element:
    """The element that a start tag opens within ``parent``; ``begun`` if text of an article came before.

    What is marked before that may be a wrapper of the whole page, so an article or main
    element in it counts. Later ones hold comments or other articles' teasers.
    """
    marked = name not in ("html", "body", "main") and _marked(attributes)
    inside, wrapper = parent.inside, parent.wrapper
    if name in SURROUNDINGS or (name == "header" and inside != 1):
        inside, wrapper = -1, False
    elif marked:
        wrapper = name != "article" and (wrapper or (inside >= 0 and not begun))
        inside = -1
    elif name in ("article", "main") and (inside == 0 or wrapper):
        inside, wrapper = 1, False
    hidden = parent.hidden or name in HIDDEN or "hidden" in QUOTED.sub("", attributes).lower().split()
    return Element(name, inside, hidden, parent.link or name == "a", wrapper)


def split_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in page order, with white space and references resolved."""
    blocks, path, open_names, at, begun = [Block(0)], [Element()], Counter(), 0, False

    def close(i: int, j: int | None = None) -> None:
        open_names.subtract(e.name for e in path[i:j])
        del path[i:j]

    def add(raw: str) -> None:
        nonlocal begun
        if raw and not path[-1].hidden:
            text = unescape(raw)
            blocks[-1].pieces.append(text)
            if path[-1].link:
                blocks[-1].linked += len("".join(text.split()))
            elif path[-1].inside > 0 and len(text.strip()) >= LENGTH:
                begun = True

    def last(name: str) -> int:
        """The place of the innermost open element called ``name``."""
        return next(i for i in range(len(path) - 1, 0, -1) if path[i].name == name)

    while at < len(html):
        start = START.search(html, at)
        passed = start and PASSED.match(html, start.start())
        tag = start and not passed and TAG.match(html, start.start())
        if not passed and not tag:  # no tag begins, or the last one never ends
            add(html[at:])
            break
        add(html[at : start.start()])
        at = (passed or tag).end()
        if passed:
            continue
        name = tag[2].lower()
        if name == "br":
            add(" ")
        elif tag[1]:
            if open_names[name] > 0:
                i = last(name)
                # The end of a link or of bold text closes no block that began within it.
                alone = name not in BLOCKS and any(e.name in BLOCKS for e in path[i + 1 :])
                close(i, i + 1 if alone else None)
        elif name in RAW:
            end = RAW[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in BLOCKS and open_names["p"] > 0:  # a new block ends an open paragraph
                i = last("p")
                if not any(e.name in BLOCKS for e in path[i + 1 :]):
                    close(i)
            if len(path) < DEPTH:
                path.append(_opened(name, tag[3], path[-1], begun))
                open_names[name] += 1
        if name in BLOCKS:
            blocks.append(Block(path[-1].inside, path[-1].name in HEADINGS))
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def classify(block: Block) -> bool | None:
    """True for text, False for what surrounds it, None if the block alone doesn't tell.

    Within an article, only elements marked as surroundings hold anything else than text.
    """
    if block.inside > 0:
        return True
    if block.inside < 0 or block.linked > LINK_DENSITY * len("".join(block.text.split())):
        return False
    if len(block.text) < LENGTH:
        return None
    words = [w.strip(".,;:!?()\"'").lower() for w in block.text.split()]
    if sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return True
    return False


def _nearest(labels: list[bool | None]) -> list[tuple[int, bool]]:
    """For each block, how far back the last decided one is, and its label; the page's edge is no text."""
    found, last, label = [], -1, False
    for i, own in enumerate(labels):
        found.append((i - last, label))
        if own is not None:
            last, label = i, own
    return found


def main_text(html: str | None) -> str:
    """The main text of a page: its text blocks in page order, joined by blank lines.

    Undecided blocks take the label of the nearest decided neighbour. At equal distance a heading
    goes with what follows, and another block isn't text. A null or empty page, or one without
    text, gives an empty string.
    """
    blocks = split_blocks(html or "")
    labels = [classify(b) for b in blocks]
    kept = []
    for block, own, (back, left), (ahead, right) in zip(blocks, labels, _nearest(labels), _nearest(labels[::-1])[::-1]):
        nearest = left if left == right or back < ahead else right if ahead < back else right and block.heading
        if nearest if own is None else own:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(html: Column) -> Column:
    """The main text of an html column."""
    ship_package()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
