"""Main text of web pages, chosen by gradient-boosted trees over the elements of a page.

Each element has features of its subtree (text length, share of link text, tags per character), its
tag and attribute words and those around it, its depth and its place among its siblings. Trees trained
on pages whose main text is known give the chance that an element is main text.

Choices are made for a whole page at once: an element is kept or dropped with all that it holds, or
left open so that its children are decided. Of all such choices the likeliest is taken. A kept element
therefore never lies in a dropped one, and a single doubtful paragraph follows its article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.url_rules import url_path
from eventlens.operators.stage import stage_table
from eventlens.session import read_table

# Pages used for training, chosen by a hash of their address.
TRAINING_PAGES = 1500

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# These hold nothing that a reader of the article sees.
UNREAD = frozenset("head title script style template noscript select option button textarea iframe "
                   "object svg".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# A start tag ends an open element of the same group, up to an element that may hold both.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
HOLDERS = frozenset("ul ol dl table div section article aside main nav footer header form td th "
                    "blockquote body".split())
TAGS = ("article main section div p heading list a table nav aside footer header form figure "
        "inline").split()
# Words in class, id and role that tell what an element is for.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "copyright discussion footer form header legal login masthead menu modal nav navigation "
    "newsletter notice pagination popup promo promoted recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())


class Page(HTMLParser):
    """Elements of a page in document order, and its text with the places where blocks end."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents = ["body"], [frozenset()], [-1]
        self.pieces: list[tuple[int, str | None]] = []
        self._open = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            other = self.tags[self._open[at]]
            if other in CLOSED_BY.get(tag, ()):
                del self._open[at:]
                break
            if other in HOLDERS:
                break
        if tag not in INLINE:
            self.pieces.append((-1, None))
        elif tag == "br":
            self.pieces.append((self._open[-1], " "))
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.words.append(frozenset(re.findall("[a-z]+", named)))
        self._open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, None))
        for at in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[at]] == tag:
                del self._open[at:]
                break
            if tag in INLINE and self.tags[self._open[at]] in HOLDERS:
                break

    def handle_data(self, data: str) -> None:
        if not any(self.tags[e] in UNREAD for e in self._open):
            self.pieces.append((self._open[-1], data))

    def features(self) -> np.ndarray:
        """One row of features per element."""
        n = len(self.tags)
        own, links, tags = np.zeros(n), np.zeros(n), np.ones(n)
        depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
        side, main = np.zeros((n, 2)), np.zeros((n, 2))
        kind = np.zeros((n, len(TAGS)))
        for element, text in self.pieces:
            if text:
                own[element] += len(text)
        chars = own.copy()
        for e in range(n):
            parent, tag = self.parents[e], self.tags[e]
            group = ("heading" if re.fullmatch("h[1-6]", tag) else "list" if tag in (
                "ul", "ol", "li", "dl", "dt", "dd") else "table" if tag in (
                "tr", "td", "th", "tbody") else tag if tag in TAGS else
                "inline" if tag in INLINE else "div")
            kind[e, TAGS.index(group)] = 1
            words = self.words[e] | {tag}
            side[e, 0], main[e, 0] = len(words & SIDE_WORDS), len(words & MAIN_WORDS)
            if parent >= 0:
                depth[e], place[e] = depth[parent] + 1, children[parent]
                children[parent] += 1
                side[e, 1] = side[parent].sum()
                main[e, 1] = main[parent].sum()
        for e in range(n - 1, 0, -1):
            if self.tags[e] == "a":
                links[e] = chars[e]
            for total in (chars, links, tags):
                total[self.parents[e]] += total[e]
        above = np.maximum(self.parents, 0)
        return np.column_stack([
            np.log1p(chars), links / np.maximum(chars, 1), tags / np.maximum(chars, 1),
            np.log1p(chars[above]), links[above] / np.maximum(chars[above], 1), depth, place,
            children[above], side, main, kind])

    def text(self, kept: np.ndarray) -> str:
        """The text of kept elements: white space in a block is one space, blocks are two line
        feeds apart."""
        blocks, block = [], []
        for element, text in [*self.pieces, (-1, None)]:
            if text is None:
                if joined := " ".join("".join(block).split()):
                    blocks.append(joined)
                block = []
            elif kept[element]:
                block.append(text)
        return "\n\n".join(blocks)

    def decide(self, chance: np.ndarray) -> np.ndarray:
        """Which elements to keep, given the chance that each is main text."""
        p = np.clip(chance, 1e-3, 1 - 1e-3)
        keep, drop = np.log(p), np.log(1 - p)
        # An element that is surely one or the other is unlikely to hold both.
        leave_open = 0.5 * np.log(2 * np.minimum(p, 1 - p))
        best = np.zeros(len(p))
        for e in range(len(p) - 1, -1, -1):
            best[e] = max(keep[e], drop[e], leave_open[e])
            if self.parents[e] >= 0:
                for total, add in ((keep, keep), (drop, drop), (leave_open, best)):
                    total[self.parents[e]] += add[e]
        kept, decided = chance >= 0.5, np.zeros(len(p), bool)
        for e, parent in enumerate(self.parents):
            if parent >= 0 and decided[parent]:
                kept[e], decided[e] = kept[parent], True
            # A whole page is never main text: it has a footer or the like of its own.
            elif self.tags[e] not in ("html", "body") and best[e] > leave_open[e]:
                kept[e], decided[e] = keep[e] >= drop[e], True
        return kept


class Trees:
    """A boosted model as arrays, to score all elements of a page at once."""

    def __init__(self, model):
        self.trees, self.weights = [], list(model.treeWeights)
        for tree in model.trees:
            nodes: list[tuple[int, float, int, int]] = []
            self._add(tree._java_obj.rootNode(), nodes)
            self.trees.append([np.array(column) for column in zip(*nodes)])

    def _add(self, node, nodes: list) -> int:
        at = len(nodes)
        nodes.append((-1, node.prediction(), at, at))
        if node.subtreeDepth() > 0:
            split = node.split()
            left, right = self._add(node.leftChild(), nodes), self._add(node.rightChild(), nodes)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right)
        return at

    def chance(self, features: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(features))
        for (feature, value, left, right), weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), int)
            while (inner := feature[at] >= 0).any():
                smaller = features[np.arange(len(at)), np.maximum(feature[at], 0)] <= value[at]
                at = np.where(inner, np.where(smaller, left[at], right[at]), at)
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def _labels(page: Page, main_text: str) -> np.ndarray:
    """1 for elements most of whose text is in the known main text. Short texts could be in it by
    chance, so they follow what holds them, and count as side parts where that is the page."""
    known = " ".join(main_text.split())
    found, total = np.zeros(len(page.tags)), np.zeros(len(page.tags))
    for element, text in page.pieces:
        if text and (text := " ".join(text.split())):
            total[element] += len(text)
            found[element] += len(text) * (len(text) >= 25 and text in known)
    for e in range(len(total) - 1, 0, -1):
        total[page.parents[e]] += total[e]
        found[page.parents[e]] += found[e]
    out = (found > 0.5 * total).astype(float)
    for e in range(1, len(out)):
        if total[e] < 25:
            holder = page.parents[e]
            out[e] = out[holder] * (page.tags[holder] not in ("html", "body"))
    return out


def _with_side_parts(html: str, text: str) -> str:
    """The page with more side parts, filled with words of its own: what real pages hold beside an
    article and few training pages show."""
    words = text.split()
    shift = len(words) % 7
    filler = lambda k: " ".join(words[shift + k::11][:12 + 5 * k][::-1])
    within = "".join(f'<{t} class="{c}"><p>{filler(i)}</p><p>{filler(i + 1)}</p></{t}>' for i, (t, c)
                     in enumerate([("div", "share"), ("aside", "related"), ("section", "comments")]))
    around = "".join(f'<{t} class="{c}"><p>{filler(i)}</p></{t}>' for i, (t, c) in enumerate(
        [("div", "sidebar"), ("div", "cookie notice"), ("form", "newsletter"), ("header", "top"),
         ("div", "comments")]))
    return re.sub("(</article>|</main>)", lambda m: within + m[0] + around, html, count=1)


def _variants(html: str, text: str) -> Iterator[tuple[Page, np.ndarray]]:
    """A page, the page with more side parts, and that one without a telling element around its main
    text: first a plain `div` takes its place, then nothing. Each with the labels of its elements."""
    yield (page := Page(html)), _labels(page, text)
    html = _with_side_parts(html, text)
    yield (page := Page(html)), (labels := _labels(page, text))
    wrapper = np.isin(page.tags, ["article", "main"])
    if wrapper.any():
        for instead, own in ((r"<\1div>", labels), ("", labels[~wrapper])):
            page = Page(re.sub(r"<(/?)(?:article|main)\b[^>]*>", instead, html))
            # Broken markup can be read as other elements now.
            if len(page.tags) == len(own):
                yield page, own


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            for page, labels in _variants(html, text):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(page.features())), pa.array(labels)], ["values", "label"])


def fit_extractor(pages: DataFrame, sample: int = TRAINING_PAGES) -> Trees | None:
    """Train on `pages` (`url`, `html`, `text`: the known main text). At most `sample` pages are
    used. Without any there is no model."""
    chosen = (pages.filter("html is not null and length(text) > 0").select("url", "html", "text")
              .orderBy(F.xxhash64("url", "html"), "url").limit(sample))
    examples = stage_table(chosen.repartition(8).mapInArrow(
        _examples, "values array<double>, label double")
        .select(array_to_vector("values").alias("features"), "label"), "page-elements")
    if examples.isEmpty():
        return None
    return Trees(GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.3, seed=1).fit(examples))


def main_text(html: Column, trees) -> Column:
    """The main text of an HTML column under a broadcast model; empty for null or empty pages, and for
    all pages if there is no model."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        if trees.value is None:
            return pa.array([""] * len(column), pa.string())
        out = []
        for first in range(0, len(column), 100):
            pages = [Page(h or "") for h in column.slice(first, 100).to_pylist()]
            features = [page.features() for page in pages]
            chances = np.split(trees.value.chance(np.concatenate(features)),
                               np.cumsum([len(f) for f in features])[:-1])
            out += [page.text(page.decide(c)) for page, c in zip(pages, chances)]
        return pa.array(out, pa.string())

    return extract(html)


def pages_with_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the text they were made from: the number that ends a page's path is the id of its
    document. Only pages that may be sampled for training are looked up: they are chosen by a hash
    before any HTML moves, and a repeated page counts once."""
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    pages = (read_table(spark, folder, "pages").select(
        "url", "html", number.try_cast("long").alias("doc_id"), F.xxhash64("url", "html").alias("hash"))
             .filter("doc_id is not null and html is not null"))
    chosen = pages.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES)
    pages = stage_table(pages.join(F.broadcast(chosen), "hash").groupBy("hash").agg(
        *[F.min(c).alias(c) for c in ("url", "html", "doc_id")]), "training-pages")
    wanted = F.broadcast(pages.select("doc_id").distinct())
    docs = read_table(spark, folder, "documents").select("doc_id", "text").join(wanted, "doc_id")
    return pages.join(docs, "doc_id").select("url", "html", "text")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    trees = spark.sparkContext.broadcast(fit_extractor(pages_with_documents(spark, folder)))
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text(F.col("html"), trees).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
