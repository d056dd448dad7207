"""Main text of web pages: a linear-chain conditional random field labels the blocks of a page."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.sources.tables import read_table

TRAINING_PAGES = 300
LONGEST_TRAINING = 150

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head noscript script style svg template title".split())
# a new one ends an open one, unless one of the containers lies between
CLOSED_BY_SAME = set("dd dt li option p td th tr".split())
CONTAINERS = set("article aside body div dl footer form header main nav ol section select table td th ul".split())

ASIDE_TAGS = set("aside button fieldset footer form header menu nav select textarea".split())
MAIN_TAGS = {"article", "main"}
# words in class, id and role that name a part of a page
ASIDE_NAMES = set("""ad ads advert advertisement advertising author banner breadcrumb breadcrumbs byline comment comments commentlist consent
    contentinfo complementary cookie cookies copyright dialog discussion disqus footer form gdpr header login masthead menu meta modal nav navbar
    navigation newsletter notice notification overlay pager pagination popup promo promotion recommended related replies reply respond
    search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar topbar widget""".split())
MAIN_NAMES = set("article articlebody content entry main maincontent post prose story text".split())
TAGS = "article aside blockquote dd div footer form h1 h2 h3 header li main nav ol p pre section table td ul".split()
N_FEATURES = len(TAGS) + 13


class Block(NamedTuple):
    text: str
    features: np.ndarray


class BlockReader(HTMLParser):
    """The leaf blocks of a page in order: runs of text between starts and ends of block elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # open elements, each with what the nearest named part around is: 1 main text, -1 something else, 0 nothing known
        self.open: list[tuple[str, int]] = []
        self.count: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.unseen = self.links = 0
        self.feed(html.replace("<![", "<!"))
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # a tag or comment without an end, which browsers drop too
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.split(" ")
            letters = sum(c.isalpha() for c in text)
            side, n = self.open[-1][1] if self.open else 0, len(words)
            found = [*(self.count[t] > 0 for t in TAGS), side > 0, side < 0, side == 0, n <= 3, 3 < n <= 10, 10 < n <= 30, n > 30,
                     text[-1] in ".!?…:\"”»)", 2 * self.linked > len(text), self.linked > 0, "©" in text or "|" in text, letters * 2 < len(text), True]
            self.blocks.append(Block(text, np.array(found, dtype=np.float64)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in CLOSED_BY_SAME and self.count[tag]:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.cut(i)
                    break
                if self.open[i][0] in CONTAINERS:
                    break
        names = set(re.findall(r"[a-z]+", " ".join(re.sub(r"([a-z])([A-Z])", r"\1 \2", v or "") for k, v in attrs if k in ("class", "id", "role")).lower()))
        side = -1 if tag in ASIDE_TAGS or names & ASIDE_NAMES else 1 if tag in MAIN_TAGS or names & MAIN_NAMES else 0
        self.open.append((tag, side or (self.open[-1][1] if self.open else 0)))
        self.count[tag] += 1
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def cut(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.count[tag] -= 1
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            if self.open[i][0] == tag:
                self.cut(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


class BlockLabels(NamedTuple):
    """Weights of the features for main text, and of (previous, next) labels."""

    weights: np.ndarray
    following: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        if not blocks:
            return []
        scores = (np.array([b.features for b in blocks]) @ self.weights).tolist()
        (a, b), (c, d) = self.following.tolist()
        other, main, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((main + c > other + a, main + d > other + b))
            other, main = max(other + a, main + c), max(other + b, main + d) + score
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def labels_by_name() -> BlockLabels:
    """Labels without learning: each block as its nearest named part; where none is known, more than ten words are main text."""
    weights = np.zeros(N_FEATURES)
    main, other, long, longer, always = (len(TAGS) + i for i in (0, 1, 5, 6, 12))
    weights[[main, other, long, longer, always]] = 2, -4, 2, 2, -1
    return BlockLabels(weights, np.zeros((2, 2)))


def fit_labels(pages: list[tuple[list[Block], list[bool]]], *, steps: int = 300, penalty: float = 1e-3) -> BlockLabels:
    """Maximise the likelihood of the labels of whole pages by gradient steps (forward and backward sums)."""
    pages = [(b, y) for b, y in pages if b]
    if not pages:
        return labels_by_name()
    longest, n = max(len(b) for b, _ in pages), len(pages)
    x, y, there = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, (blocks, labels) in enumerate(pages):
        x[i, : len(blocks)], y[i, : len(blocks)], there[i, : len(blocks)] = [b.features for b in blocks], labels, True
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], dtype=np.float64)
    w, first, second = np.zeros(N_FEATURES + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        node, edge = np.zeros((n, longest, 2)), w[N_FEATURES:].reshape(2, 2)
        node[:, :, 1] = x @ w[:N_FEATURES]
        ahead, behind = node.copy(), np.zeros_like(node)
        for t in range(1, longest):
            sums = np.logaddexp(ahead[:, t - 1, 0, None] + edge[0], ahead[:, t - 1, 1, None] + edge[1]) + node[:, t]
            ahead[:, t] = np.where(there[:, t, None], sums, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = node[:, t + 1] + behind[:, t + 1]
            sums = np.logaddexp(edge[:, 0] + after[:, :1], edge[:, 1] + after[:, 1:])
            behind[:, t] = np.where(there[:, t + 1, None], sums, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
        both = np.exp(ahead[:, :-1, :, None] + edge + (node + behind)[:, 1:, None, :] - total[:, None, None, None]) * pairs[:, :, None, None]
        gradient = np.concatenate([np.einsum("ntf,nt->f", x, y * there - main), (seen - both.sum(axis=(0, 1))).ravel()]) / n - penalty * w
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        w += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return BlockLabels(w[:N_FEATURES], w[N_FEATURES:].reshape(2, 2))


def laid_out(main: list[str], other: list[str], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """The blocks of a page in another layout, and which of them are main text.

    The article stands in an article, in a named or in a nameless element. The other texts go before,
    after and into it, as parts that pages have: menus, notices, forms, side columns, reader comments.
    """
    labels: list[bool] = []

    def part() -> str:
        n = rng.randint(1, 4)
        texts = [rng.choice(other) for _ in range(n)] if rng.random() < 0.6 or not main else [rng.choice(main) for _ in range(n)]
        labels.extend([False] * n)
        name = rng.choice(sorted(ASIDE_NAMES))
        if rng.random() < 0.4:
            return "<nav><ul>" + "".join(f'<li><a href="/">{escape(t)}</a></li>' for t in texts) + "</ul></nav>"
        tag = rng.choice(["aside", "footer", "header", "form", f'div class="{name}"', f'section id="{name}"', f'ul class="{name}-list"'])
        return f"<{tag}>" + "".join(f"<p>{escape(t)}</p>" for t in texts) + f"</{tag.split()[0]}>"

    html = "".join(part() for _ in range(rng.randint(0, 3)))
    tag = rng.choice(["article", "main", f'div class="{rng.choice(sorted(MAIN_NAMES))}"', "div", "section"])
    html += f"<{tag}>"
    for i, text in enumerate(main):
        if rng.random() < 0.05:
            html += part()
        inner = rng.choice(["p", "p", "p", "div", "li", "blockquote", "h2"]) if i else "h1"
        html += f"<{inner}>{escape(text)}</{inner}>"
        labels.append(True)
    html += part() if rng.random() < 0.4 else ""
    html += f"</{tag.split()[0]}>" + "".join(part() for _ in range(rng.randint(0, 3)))
    return BlockReader(html).blocks, labels


def fit_on_marked_pages(pages: DataFrame, html_column: str = "html", seed: int = 2) -> BlockLabels:
    """Learn from about TRAINING_PAGES different pages, picked by hash, that mark their article by an element.

    Blocks whose nearest named part is main text are labelled so. Each page also teaches in other
    layouts, which lack that mark or have parts that the given pages lack. A page of more than
    LONGEST_TRAINING blocks teaches with so many around the start of its main text. If no page has a
    marked article, blocks are labelled by the names of their parts.
    """
    marked = pages.select(F.col(f"`{html_column}`").alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    share = TRAINING_PAGES / max(1, marked.select(F.xxhash64("html")).distinct().count())
    draw = F.pmod(F.xxhash64(F.lit("sample"), "html"), F.lit(1 << 30))
    rng, learned = random.Random(seed), []

    def blocks_of(htmls: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in htmls:
            for html in batch["html"]:
                blocks = BlockReader(html).blocks
                first = next((i for i, b in enumerate(blocks) if b.features[len(TAGS)]), None)
                if first is not None:
                    start = max(0, min(first - LONGEST_TRAINING // 2, len(blocks) - LONGEST_TRAINING))
                    blocks = blocks[start : start + LONGEST_TRAINING]
                    yield pd.DataFrame({"text": [[b.text for b in blocks]], "features": [[b.features.tobytes() for b in blocks]]})

    # sorted, so that the same pages give the same model
    for row in sorted(marked.where(draw < share * (1 << 30)).distinct().mapInPandas(blocks_of, "text array<string>, features array<binary>").collect()):
        blocks = [Block(t, np.frombuffer(f)) for t, f in zip(row.text, row.features, strict=True)]
        labels = [bool(b.features[len(TAGS)]) for b in blocks]
        main, other = ([b.text for b, y in zip(blocks, labels, strict=True) if y == side] for side in (True, False))
        learned += [(blocks, labels), *(laid_out(main, other or ["Menu"], rng) for _ in range(3))]
    return fit_labels(learned)


def main_text(model: BlockLabels, html: Column) -> Column:
    """The main text of a page: its blocks of main text, in order, joined by an empty line.

    Inside a block, character references are decoded and white space becomes one space. A null or
    empty page, and one without main text, gives an empty text.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            blocks = BlockReader(page).blocks
            out.append("\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks), strict=True) if main))
        return pd.Series(out, dtype=object)

    return extract(F.coalesce(html, F.lit("")))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    model = fit_on_marked_pages(pages)
    return (pages.select("page_id", "url", main_text(model, F.col("html")).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
