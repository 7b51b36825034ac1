"""Main text of web pages, by a conditional random field over text blocks.

A page is cut into its leaf blocks of text. Each is described by the names of the
elements around it and by its length, links and punctuation. A linear-chain
conditional random field with the labels "article" and "other" is trained on
labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import read_corpus
from certloom.llm.labelled_pages import labelled_pages

#: Elements that do not interrupt a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = set("head script style template noscript title svg math iframe object canvas select textarea button".split())
#: Elements that a head can hold; any other ends it.
HEAD_CONTENT = set("base link meta noscript script style template title".split())
#: Elements that end an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class Element(NamedTuple):
    tag: str
    #: Names of the element and all around it, and those of the nearest one that is not within a line.
    names: frozenset[str]
    block: frozenset[str]


class BlockParser(HTMLParser):
    """Collects the leaf blocks of a page; unclosed and stray tags are tolerated.

    ``open`` holds the open elements, and ``places`` where those of each tag are, so
    that a tag takes the same time however many are open. An element within a line
    that closes before the ones inside it leaves ``None``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element | None] = [Element("", frozenset(), frozenset())]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        #: Open elements without text of the page, and what is open inside the innermost.
        self.hidden: list[tuple[str, Counter]] = []
        self.parts: list[str] = []
        self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = {f"words {min(len(text.split()), 100).bit_length()}"}
            if self.link_chars * 2 > len(text):
                own.add("mostly links")
            if text[-1] in ".!?…\"'»”":
                own.add("ends a sentence")
            if "©" in text:
                own.add("copyright sign")
            self.blocks.append(Block(text, self.open[-1].block | own))
        self.parts, self.link_chars = [], 0

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 for none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close_through(self, place: int) -> None:
        """Close the element at ``place`` and everything within it; 0 closes nothing."""
        while place and len(self.open) > place or self.open[-1] is None:
            element = self.open.pop()
            if element:
                self.places[element.tag].pop()

    def starts_hidden(self, tag: str) -> bool:
        """Whether a starting element lies within a hidden one, or is one."""
        if self.hidden and self.hidden[-1][0] == "head" and tag not in HEAD_CONTENT:
            self.hidden.pop()  # its end tag may be left out
        if tag in HIDDEN:
            self.hidden.append((tag, Counter()))
        elif self.hidden and tag not in VOID:
            self.hidden[-1][1][tag] += 1
        return bool(self.hidden)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.starts_hidden(tag):
            return
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if tag not in VOID:
                self.close_through(self.innermost(["p"]))
        # A new item ends the one before it, unless a list or table opened in between.
        if tag in SIBLINGS:
            last = self.innermost([*SIBLINGS, "ul", "ol", "dl", "table"])
            if self.open[last].tag in SIBLINGS[tag]:
                self.close_through(last)
        if tag in VOID:
            return
        outer = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower())
        names = outer.names | {f"in {tag}"} | {f"named {w.removesuffix('s')}" for w in words}
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, names, outer.block if tag in INLINE else names))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in ("svg", "math"):  # only these can end in their start tag
            self.handle_starttag(tag, attrs)

    def ends_hidden(self, tag: str) -> bool:
        """Whether an end tag belongs to a hidden element or to what is inside it."""
        while self.hidden:
            outermost, inside = self.hidden[-1]
            if outermost == tag or inside[tag]:
                inside[tag] -= 1
                if outermost == tag:
                    self.hidden.pop()
                return True
            if not self.places[tag] and all(tag != t and not i[tag] for t, i in self.hidden):
                return True  # a stray end tag
            self.hidden.pop()  # an element around it ends
        return False

    def handle_endtag(self, tag: str) -> None:
        if self.ends_hidden(tag) or tag in VOID:
            return
        place = self.innermost([tag])
        if tag not in INLINE:
            self.end_block()
            self.close_through(place)
        elif place:
            self.places[tag].pop()
            self.open[place] = None
            self.close_through(0)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.places["a"]:
                self.link_chars += len(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    # A tag that a truncated page breaks off is no text.
    parser.feed(re.sub(r"<[a-zA-Z/!?][^<>]*$", "", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


class ChainModel(NamedTuple):
    """Weights for the label "article": by feature, and by the label of the block before."""

    weights: dict[str, float]
    #: ``steps[a, b]``: from label a to label b; 0 is other, 1 is article.
    steps: np.ndarray

    def emissions(self, blocks: Iterable[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels (Viterbi)."""
        (oo, oa), (ao, aa) = self.steps.tolist()
        other, article, came_from = 0.0, 0.0, []
        for gain in self.emissions(blocks):
            came_from.append((article + ao > other + oo, article + aa > other + oa))
            other, article = max(other + oo, article + ao), max(other + oa, article + aa) + gain
        label, labels = article > other, []
        for choice in reversed(came_from):
            labels.append(label)
            label = choice[label]
        return labels[::-1]


def _expected(gains: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the label "article" for each block, and expected label steps (forward-backward)."""
    n = len(gains)
    potential = np.exp(steps)
    local = np.exp(np.stack([-gains / 2, gains / 2], 1).clip(-30, 30))
    ahead, behind = np.ones((n + 1, 2)), np.ones((n + 1, 2))
    for i in range(n):
        ahead[i + 1] = (ahead[i] @ potential) * local[i]
        ahead[i + 1] /= ahead[i + 1].sum()
    for i in range(n - 1, -1, -1):
        behind[i] = potential @ (local[i] * behind[i + 1])
        behind[i] /= behind[i].sum()
    both = ahead[:-1, :, None] * potential * (local * behind[1:])[:, None, :]
    both /= both.sum((1, 2), keepdims=True)
    return both.sum(1)[:, 1], both.sum(0)


def train_chain(pages: Iterable[tuple[str, set[str]]], rounds: int = 30, rate: float = 0.3, decay: float = 1e-3) -> ChainModel:
    """Maximum likelihood by stochastic gradient steps over pages and their articles' block texts."""
    examples = [(blocks, np.array([b.text in wanted for b in blocks], int)) for h, wanted in pages if (blocks := page_blocks(h))]
    model = ChainModel(defaultdict(float), np.zeros((2, 2)))
    for n in range(rounds):
        pace = rate / (1 + n / 5)
        for blocks, labels in examples:
            article, steps = _expected(np.array(model.emissions(blocks)), model.steps)
            for block, error in zip(blocks, (labels - article).tolist()):
                for f in block.features:
                    model.weights[f] += pace * (error - decay * model.weights[f])
            # The first block may follow either label.
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            seen[:, labels[0]] += 0.5
            model.steps[:] += 0.1 * pace * (seen - steps - decay * model.steps)
    return ChainModel(dict(model.weights), model.steps)


def main_text(html: str | None, model: ChainModel) -> str:
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, wanted in zip(blocks, model.decode(blocks)) if wanted)


def main_text_column(html: Column, model: ChainModel | None = None) -> Column:
    """The article's text of an html column: blocks in page order with an empty line between.

    Null, empty and text-free pages give an empty text; broken markup is read as
    far as it goes. White space inside a block becomes one blank.
    """
    model = model or train_chain(labelled_pages())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text((p.as_py() or b"").decode("utf-8", "replace"), model) for p in pages], pa.string())

    return extract(html.cast("binary"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``text``, which replaces any of that name; all else passes through."""
    return pages.withColumn("text", main_text_column(F.col("html")))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read_corpus(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
