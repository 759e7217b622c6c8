"""Main text of web pages by two passes over their blocks.

The first pass judges a block by where it stands, its share of link text, its
length and its density of stop words; the last counts only on pages in a language
whose stop words are listed.  Short and doubtful blocks stay open; the
second pass gives them the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import blocks
from ledgerlake.session import ship_package

#: Frequent short words of English, German, French, Spanish and Vietnamese.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der die ein eine für im ist mit nicht sich und von zu
au aux avec ce dans de des du elle en est et il la le les pas pour que qui sur un une
con del el es las lo los no para por se su una y
các có của không là một những này và với
""".split())
#: Elements that never hold text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements around the main text; a header inside an article belongs to it.
AROUND = {"nav", "footer", "aside", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph, and those that a paragraph does not reach out of.
ENDS_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
SCOPES = {"td", "th", "caption", "table", "object", "template", "button"}
#: Other elements that end open ones, and how far up.
IMPLIED = {"li": (("li",), {"ul", "ol", "menu"}), "dt": (("dt", "dd"), {"dl"}), "dd": (("dt", "dd"), {"dl"}), "option": (("option",), {"select", "datalist"}),
           "td": (("td", "th"), {"tr", "table"}), "th": (("td", "th"), {"tr", "table"}), "tr": (("tr",), {"table"})}
#: Words in class, id or role that mark what surrounds the main text.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|"
                   r"navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe)(?=$|[\s_-])", re.I)
#: Starts of class names that tell of a page's layout or topic, not of the element itself.
DESCRIBES = re.compile(r"(?:has|no|with|category|tag)[_-]", re.I)

SHORT, LONG, FEW_LINKS, MANY_STOPS = 70, 200, 0.33, 0.3
BLOCK = 8_000_000


def is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role mark an element as standing around the main text."""
    names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split()]
    return any(MARKS.search(n) and not DESCRIBES.match(n) for n in names)


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    place: str = ""  # "main", "around", "form" or neither
    text: str = ""


class BlockParser(HTMLParser):
    """Cuts a page into blocks of text at every element that is not inline; markup may be unclosed or cut off."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.inside: Counter[str] = Counter()  # how often each tag is open
        self.blocks = [Block()]

    def place(self) -> str:
        return self.open[-1][1] if self.open else ""

    def cut(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block())

    def close_from(self, k: int) -> None:
        self.inside.subtract(t for t, _ in self.open[k:])
        del self.open[k:]

    def close_implied(self, tag: str) -> None:
        """End elements whose end tag may be left out, where ``tag`` cannot stand inside them."""
        for ended, around in ([(("p",), SCOPES)] if tag in ENDS_P else []) + ([IMPLIED[tag]] if tag in IMPLIED else []):
            if not any(self.inside[t] for t in ended):
                continue
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in ended:
                    self.close_from(k)
                    break
                if self.open[k][0] in around:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.cut()
            self.close_implied(tag)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        place, marked = self.place(), is_marked(attrs)
        if tag == "main" or tag == "article" and not self.inside["article"]:
            marked = marked and place == "around"  # an article inside another may be a comment on it
        if place == "hidden" or tag in HIDDEN:
            place = "hidden"
        elif tag in AROUND or tag == "header" and place != "main" or marked and tag not in ("html", "body"):
            place = "around"
        elif tag in MAIN and not any(self.inside[t] for t in MAIN):
            place = "main"
        elif tag == "form":
            place = "around" if place in ("main", "around") else "form"
        self.open.append((tag, place))
        self.inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        if not self.inside[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.close_from(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.place() == "hidden":
            return
        block = self.blocks[-1]
        block.parts.append(data)
        block.place = self.place()
        if self.inside["a"]:
            block.linked += len("".join(data.split()))


def stop_words(block: Block) -> tuple[int, int]:
    """Number of stop words and of all words."""
    words = block.text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def first_pass(block: Block, listed: bool = True) -> str:
    """"good", "bad" or "open" for one block; ``listed`` tells whether stop words of its language are known."""
    size = len(block.text)
    links = block.linked / max(1, len(block.text.replace(" ", "")))
    if block.place == "main":
        return "good"
    if block.place in ("around", "form") or links > FEW_LINKS or "\N{COPYRIGHT SIGN}" in block.text and size < LONG:
        return "bad"
    if not listed:
        return "open" if size < SHORT else "good"
    found, words = stop_words(block)
    stops = found / words
    if size < SHORT or stops >= MANY_STOPS and size < LONG:
        return "open"
    return "good" if stops >= MANY_STOPS else "open" if stops >= MANY_STOPS / 2 else "bad"


def label_blocks(found: list[Block]) -> list[str]:
    """First pass over a page.

    Without a main element stop words decide, unless they are rare in the page's longer blocks or
    make none of them good: then length and links alone do.
    """
    labels = [first_pass(b) for b in found]
    if any(b.place == "main" for b in found):
        return labels
    plain = [first_pass(b, listed=False) for b in found]
    counts = [stop_words(b) for b, label in zip(found, plain, strict=True) if label == "good"]
    rare = sum(n for n, _ in counts) < MANY_STOPS / 2 * sum(n for _, n in counts)
    return plain if rare or "good" not in labels else labels


def main_text(html: str | None) -> str:
    """Main text of a page: blocks in page order with an empty line between, white space inside a block as one space."""
    parser = BlockParser()
    parser.feed(re.sub(r"<[A-Za-z/!?][^<>]*\Z", "", html or ""))  # a tag that is cut off at the end
    parser.close()
    found = []
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
    labels = label_blocks(found)
    if "good" not in labels and any(b.place == "form" for b in found):  # some pages are one form as a whole
        for block in found:
            block.place = "" if block.place == "form" else block.place
        labels = label_blocks(found)
    before, after, near = [], [], ("bad", len(found) + 1)
    for seen, order in ((before, range(len(found))), (after, range(len(found) - 1, -1, -1))):
        near = ("bad", len(found) + 1)
        for k in order:
            near = (labels[k], 0) if labels[k] != "open" else (near[0], near[1] + 1)
            seen.append(near)
    after.reverse()
    final = [min((a, b), key=lambda x: (x[1], x[0] == "bad"))[0] for a, b in zip(before, after, strict=True)]
    return "\n\n".join(b.text for b, label in zip(found, final, strict=True) if label == "good")


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` without the markup column and with the main text of every page, empty where there is none.

    Null or empty pages give an empty text.  A column named ``out`` is replaced.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c not in (html, out)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, html, BLOCK):
            texts = pa.array([main_text(h.as_py()) for h in table.column(html)], pa.string())
            yield from table.select(keep).append_column(out, texts).combine_chunks().to_batches()

    return pages.select(*keep, html).mapInArrow(extract, pages.select(*keep).withColumn(out, F.lit("")).schema)
