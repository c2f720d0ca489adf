"""Main text of web pages, by boosted trees over DOM nodes.

A page becomes a tree of its block elements.  Gradient-boosted trees score each
block from its text density, links, attribute words, depth and siblings, and a
pass over the tree then picks the best set of blocks in which nothing is kept
below a block that is dropped.  The trees are trained on pages whose own markup
says what is an article; part of them is shown without that markup, so that the
model also learns to judge pages that have none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a declaration, or a tag with its name and attributes.  A quote opens a value
# only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*["']?([^"'>]*)""", re.I)
TOKEN = re.compile(r"[a-z]+")
# Elements whose content is never text of the page, and elements without an end.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea",
          "select", "button", "canvas"}
# What a head element can hold; anything else ends it, as its end tag may be left out.
METADATA = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
ARTICLE_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "header", "aside", "form", "menu", "dialog"}
# Words in class, id and role that speak for the article or against it.
ARTICLE_WORDS = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
OTHER_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "copyright", "disqus", "footer", "form", "header", "login", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
               "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}


class Page:
    """Block elements in page order with their own text, and its pieces."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.words = ["html"], [-1], [frozenset()]
        self.pieces: list[tuple[int, str]] = []
        self.linked: list[int] = [0]  # characters of link text in each block
        stack: list[tuple[str, int]] = [("html", 0)]
        unclosed = Counter()  # open elements by name
        silent, in_link, at = 0, 0, 0

        def say(text: str) -> None:
            if stack[-1][0] == "head" and text.strip():
                end_head()
            if text and not silent:
                self.pieces.append((stack[-1][1], text))
                if in_link:
                    self.linked[stack[-1][1]] += len(text)

        def close(down_to: int) -> None:
            nonlocal silent, in_link
            while len(stack) > down_to:
                tag = stack.pop()[0]
                unclosed[tag] -= 1
                silent -= tag in SILENT
                in_link -= tag == "a"
                if tag in BLOCKS:
                    say(" ")

        def end_head() -> None:
            close(next((depth for depth, (tag, _) in enumerate(stack) if tag == "head"), len(stack)))

        while match := MARKUP.search(source, at):
            say(html.unescape(source[at:match.start()]))
            at = match.end()
            if match[2] is None:
                continue
            tag = match[2].lower()
            if match[1]:
                for depth in range(len(stack) - 1, 0, -1) if unclosed[tag] else ():
                    if stack[depth][0] == tag:
                        close(depth)
                        break
                continue
            if tag == "body" or stack[-1][0] == "head" and tag not in METADATA:
                end_head()
            if tag in BLOCKS:
                ended = ENDS.get(tag, {"p"})
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in ended:
                        close(depth)
                        break
                    if stack[depth][0] in BLOCKS:
                        break
            if tag in VOID or match[3].endswith("/") and tag not in BLOCKS:
                say(" " if tag in ("br", "hr") else "")
                continue
            node = stack[-1][1]
            if tag in BLOCKS and not silent:
                say(" ")
                words = frozenset(w for v in ATTRIBUTE.findall(match[3]) for w in TOKEN.findall(v.lower()))
                self.tags.append(tag)
                self.parents.append(node)
                self.words.append(words)
                self.linked.append(0)
                node = len(self.tags) - 1
            stack.append((tag, node))
            unclosed[tag] += 1
            silent += tag in SILENT
            in_link += tag == "a"
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(source, at)
                at = end.start() if end else len(source)
        say(html.unescape(source[at:]))

    def features(self, plain: bool = False) -> np.ndarray:
        """One row of numbers for each block; ``plain`` hides the meaning of tags
        and attributes."""
        n = len(self.tags)
        own, marks, parents = np.zeros(n), np.zeros(n), np.array(self.parents)
        for node, text in self.pieces:
            own[node] += len(text.strip())
            marks[node] += text.count(",") + text.count(".")
        linked, depth = np.array(self.linked, float), np.zeros(n)
        total, blocks, links = own.copy(), np.ones(n), linked.copy()
        place, children = np.zeros(n), np.zeros(n)
        good, bad = np.zeros(n), np.zeros(n)
        for i in range(n):
            up = parents[i]
            if not plain:
                good[i] = self.tags[i] in ARTICLE_TAGS or bool(self.words[i] & ARTICLE_WORDS)
                bad[i] = self.tags[i] in OTHER_TAGS or bool(self.words[i] & OTHER_WORDS)
            if up >= 0:
                depth[i], place[i] = depth[up] + 1, children[up]
                children[up] += 1
                good[i], bad[i] = max(good[i], good[up]), max(bad[i], bad[up])
        for i in range(n - 1, 0, -1):
            total[parents[i]] += total[i]
            blocks[parents[i]] += blocks[i]
            links[parents[i]] += links[i]
        up = np.maximum(parents, 0)
        kinds = [np.array([t in group for t in self.tags], float) for group in (
            {"p", "pre", "blockquote"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "dd", "dt"}, {"td", "th"})]
        return np.column_stack([good, bad, depth, np.log1p(own), np.log1p(total), total / blocks,
                                linked / np.maximum(own, 1), links / np.maximum(total, 1), marks / np.maximum(own, 1),
                                place / np.maximum(children[up], 1), children[up], np.log1p(total[up]),
                                total / max(total[0], 1), *kinds])

    def labels(self) -> np.ndarray:
        """What the markup says of each block: 1 article, 0 not, -1 unknown (a page
        that marks no article at all)."""
        good, found = np.zeros(len(self.tags), int), False
        for i, up in enumerate(self.parents):
            other = self.tags[i] in OTHER_TAGS or bool(self.words[i] & OTHER_WORDS)
            opens = self.tags[i] in ARTICLE_TAGS or "articlebody" in self.words[i]
            found |= opens
            good[i] = 0 if other else 1 if opens else good[up] if up >= 0 else 0
            if other and up >= 0 and good[up] == 1 or up >= 0 and good[up] == -2:
                good[i] = -2  # cut out of an article: nothing below it counts again
        return np.where(good == -2, 0, good) if found else np.full(len(self.tags), -1)

    def text(self, scores: np.ndarray) -> str:
        """Text of the blocks to keep, given each one's log-odds.

        A block is worth its log-odds times its own text; a subtree is kept if its
        best choice is worth more than nothing.
        """
        own = np.full(len(self.tags), 0.5)
        for node, text in self.pieces:
            own[node] += len(text.strip())
        worth = scores * own
        for i in range(len(worth) - 1, 0, -1):
            worth[self.parents[i]] += max(worth[i], 0.0)
        kept = worth > 0
        for i in range(1, len(kept)):
            kept[i] &= kept[self.parents[i]]
        return " ".join("".join(text for node, text in self.pieces if kept[node]).split())


class BoostedTrees:
    """Binary classifier: trees of equal depth fitted one after another to the
    gradient of the log-loss, on features cut into bins."""

    def __init__(self, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> None:
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)])
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start, self.fitted = float(np.log(share / (1 - share))), []
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                columns, limits = np.zeros(1 << level, np.int64), np.full(1 << level, self.bins)
                best = np.full(1 << level, 1e-6)
                for j in range(x.shape[1]):
                    at, size = leaf * (self.bins + 1) + binned[:, j], (1 << level) * (self.bins + 1)
                    g = np.cumsum(np.bincount(at, slope, size).reshape(-1, self.bins + 1), axis=1)
                    h = np.cumsum(np.bincount(at, curve, size).reshape(-1, self.bins + 1), axis=1)
                    gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                    top = gain.argmax(axis=1)
                    better = gain.max(axis=1) > best
                    best = np.where(better, gain.max(axis=1), best)
                    columns, limits = np.where(better, j, columns), np.where(better, top, limits)
                splits.append((columns, limits))
                leaf = 2 * leaf + (binned[np.arange(len(y)), columns[leaf]] > limits[leaf])
            size = 1 << self.depth
            values = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
            self.fitted.append((splits, values))
            score += values[leaf]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)])
        rows, score = np.arange(len(x)), np.full(len(x), self.start)
        for splits, values in self.fitted:
            leaf = np.zeros(len(x), np.int64)
            for columns, limits in splits:
                leaf = 2 * leaf + (binned[rows, columns[leaf]] > limits[leaf])
            score += values[leaf]
        return score


def training_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = []
        for source in frame["html"]:
            page = Page(source)
            labels = page.labels()
            if labels[0] >= 0:
                for plain in (False, True):
                    x = page.features(plain)
                    found += [{"features": row.tolist(), "label": int(y)} for row, y in zip(x, labels)]
        yield pd.DataFrame(found, columns=["features", "label"])


def extract(frames: Iterator[pd.DataFrame], model: BoostedTrees) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = []
        for at in range(0, len(frame), 200):
            pages = [Page(source or "") for source in frame["html"].iloc[at:at + 200]]
            scores = model.log_odds(np.concatenate([p.features() for p in pages]))
            ends = np.cumsum([len(p.tags) for p in pages])
            texts += [p.text(scores[e - len(p.tags):e]) for p, e in zip(pages, ends)]
        yield frame.drop(columns="html").assign(text=texts, n_chars=[len(t) for t in texts])


def train(pages: DataFrame, most_pages: int = 400) -> BoostedTrees:
    """Fit the trees on at most ``most_pages`` pages, chosen by hash, that mark
    their article."""
    marked = F.col("html").rlike(r"(?i)<(?:article|main)\b|articleBody")
    sample = pages.filter(marked).select("html").orderBy(F.xxhash64("html")).limit(most_pages)
    rows = sample.mapInPandas(training_rows, "features array<double>, label int").toPandas()
    if rows.empty:
        # No page marks its article: judge by the words in tags and attributes alone.
        x = np.zeros((4, Page("").features().shape[1]))
        x[[1, 3], 1] = 1
        x[[2, 3], 0] = 1
        return BoostedTrees(trees=10, depth=1).fit(np.repeat(x, 50, axis=0), np.repeat([1.0, 0.0, 1.0, 0.0], 50))
    return BoostedTrees().fit(np.stack(rows["features"].to_numpy()), rows["label"].to_numpy(float))


def main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A null or empty page has an empty text.  Character references are decoded and
    white space becomes single spaces; nothing else is cut or capped.
    """
    rows = pages.select(F.col("page_id").cast("string"), "url", "html")
    made = rows.mapInPandas(partial(extract, model=model or train(pages)),
                            "page_id string, url string, text string, n_chars long")
    return made.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
