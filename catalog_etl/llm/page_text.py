"""The main text of web pages: the article without menus, adverts, notices, comments and markup.

A page is read into a tree of its blocks and runs of text. Boosted trees give each node a
probability of belonging to the article, from its own and its ancestors' tags and attribute words,
the density of text, links and tags under it, its depth and its siblings. The most likely choice
for the whole page is then found from the leaves up, under the rule that whatever lies inside a
dropped node is dropped too, so no choice contradicts one above or below it.

The trees are fitted to pages composed from the article paragraphs of a bounded sample, whose layout,
and thus the right answer, is known. Null and empty pages give an empty text. Pages with equal ids
are read each on its own.
"""

from __future__ import annotations

import html as entities
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from catalog_etl.llm.tables import written

#: Comments, elements whose content is no text, tags, declarations; an unfinished one runs to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the second kind.
CLOSES = {t: "p" for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
#: Words in tags and attributes that speak for and against the article.
INSIDE = set("article content main post entry story body text prose".split())
OUTSIDE = set(
    "nav menu navbar navigation header masthead footer sidebar aside ad ads advert adverts advertisement sponsor sponsored promo banner "
    "cookie cookies consent notice alert comment comments reply replies discussion form search login newsletter subscribe share "
    "social related recommended widget breadcrumb breadcrumbs popup modal button select textarea legal copyright".split()
)
FEATURES = [
    "inside", "outside", "above_inside", "above_outside", "depth", "chars", "link_share", "tag_density",
    "siblings", "alike", "before", "is_text", "is_item",
]
MARK = "data-article"
SAMPLE_PAGES = 200
COMPOSED_PAGES = 600


class Page:
    """A page's nodes in document order: blocks, and runs of text within them."""

    def __init__(self, source: str | None):
        self.tags, self.parents, self.depths = ["page"], [-1], [0]
        self.words: list[set[str]] = [set()]
        self.texts, self.links, self.inner, self.marked = [""], [0], [0], [False]
        open_tags, run, linked, at = [("page", 0)], None, 0, 0
        source = source or ""
        for token in TOKEN.finditer(source):
            if token.start() > at:
                run = self._text(source[at : token.start()], open_tags[-1][1], run, linked)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            self.inner[open_tags[-1][1]] += 1
            if tag not in INLINE:
                run = None  # text goes on in a new run after any block tag
            if token["end"]:
                for i in range(len(open_tags) - 1, 0, -1):
                    if open_tags[i][0] == tag:
                        del open_tags[i:]
                        break
                    if tag in INLINE and open_tags[i][0] not in INLINE:
                        break
            elif tag not in VOID:
                if ended := CLOSES.get(tag):
                    for i in range(len(open_tags) - 1, 0, -1):
                        if open_tags[i][0] == ended:
                            del open_tags[i:]
                            break
                        if open_tags[i][0] not in INLINE:
                            break
                parent = open_tags[-1][1]
                if tag not in INLINE:
                    names = {w for found in NAMES.findall(token["attrs"]) for w in re.split(r"[\W_]+", "".join(found).lower())}
                    parent = self._node(tag, parent, names | {tag}, MARK in token["attrs"])
                open_tags.append((tag, parent))
            linked = any(t == "a" for t, _ in open_tags)
        if at < len(source):
            self._text(source[at:], open_tags[-1][1], run, linked)

    def _node(self, tag: str, parent: int, words: set[str], marked: bool) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.words.append(words)
        self.texts.append("")
        self.links.append(0)
        self.inner.append(0)
        self.marked.append(marked or self.marked[parent])
        return len(self.tags) - 1

    def _text(self, text: str, parent: int, run: int | None, linked: bool) -> int | None:
        text = entities.unescape(text)
        if run is None:
            if not text.strip():
                return None
            run = self._node("#text", parent, set(), False)
        self.texts[run] += text
        self.links[run] += len(text) if linked else 0
        return run

    def features(self) -> np.ndarray:
        """A row of FEATURES for each node."""
        n = len(self.tags)
        chars, links, inner = [len(t) for t in self.texts], list(self.links), list(self.inner)
        children: list[dict[str, int]] = [{} for _ in range(n)]
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            chars[p] += chars[i]
            links[p] += links[i]
            inner[p] += inner[i]
            children[p][self.tags[i]] = children[p].get(self.tags[i], 0) + 1
        rows, before = np.zeros((n, len(FEATURES))), 0
        for i in range(n):
            p = max(self.parents[i], 0)
            own_in, own_out = bool(self.words[i] & INSIDE), bool(self.words[i] & OUTSIDE)
            above_in, above_out = (rows[p, 0] or rows[p, 2], rows[p, 1] or rows[p, 3]) if i else (0, 0)
            around = sum(children[p].values())
            rows[i] = (
                own_in and self.tags[i] != "body", own_out, above_in, above_out, self.depths[i], chars[i],
                links[i] / (chars[i] or 1), inner[i] / (chars[i] or 1), around, children[p].get(self.tags[i], 1) / (around or 1),
                before / (chars[0] or 1), self.tags[i] == "#text", self.tags[i] in ("li", "td", "option"),
            )
            before += len(self.texts[i])
        return rows

    def decoded(self, probabilities: np.ndarray) -> str:
        """The text of the most likely choice in which nothing kept lies inside a dropped node."""
        p = np.clip(probabilities, 1e-6, 1 - 1e-6)
        kept, dropped = np.log(p).tolist(), np.log(1 - p).tolist()
        for i in range(len(kept) - 1, 0, -1):
            kept[self.parents[i]] += max(kept[i], dropped[i])
            dropped[self.parents[i]] += dropped[i]
        chosen = [kept[0] > dropped[0]]
        for i in range(1, len(kept)):
            chosen.append(chosen[self.parents[i]] and kept[i] > dropped[i])
        return " ".join(" ".join(t for t, keep in zip(self.texts, chosen) if keep).split())

    def labels(self) -> list[float]:
        """1 for nodes that hold or are marked text."""
        held = [marked and bool(text) for marked, text in zip(self.marked, self.texts)]
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] |= held[i]
        return [float(h) for h in held]


def composed_page(paragraphs: list[str], rng: random.Random) -> str:
    """A page with a random layout around an article of the given texts, which carries MARK."""
    some = lambda most: entities.escape(" ".join(rng.choice(paragraphs).split()[: rng.randint(2, most)]))
    named = lambda tags, names: (t := rng.choice(tags), f'<{t} {rng.choice(["class", "id"])}="{rng.choice(names)}">', f"</{t}>")[1:]

    def outside() -> str:
        kind = rng.randrange(6)
        if kind == 0:
            start, end = rng.choice([("<nav>", "</nav>"), named(["div", "ul"], ["menu", "site-nav", "breadcrumbs"])])
            return start + "".join(f"<li><a href='#'>{some(3)}</a></li>" for _ in range(rng.randint(2, 9))) + end
        if kind == 1:
            start, end = named(["div", "section"], ["ad", "advert top", "promo", "cookie-notice", "banner", "newsletter", "alert notice"])
            return f"{start}{rng.choice(['', '<p>'])}{some(40)}{end}"
        if kind == 2:
            start, end = rng.choice([("<aside>", "</aside>"), named(["div"], ["sidebar", "related posts", "widget"])])
            return start + "".join(f"<p>{some(50)}</p>" for _ in range(rng.randint(1, 4))) + end
        if kind == 3:
            return f"<form><label>{some(4)}</label><input><button>{some(3)}</button></form>"
        if kind == 4:
            start, end = named(["div", "section", "ol"], ["comments", "comment-list", "replies", "discussion"])
            return start + "".join(f"<div class='comment'><p>{some(90)}</p></div>" for _ in range(rng.randint(1, 6))) + end
        return rng.choice(["<footer>{}</footer>", "<header>{}</header>", "<div class='footer'>{}</div>"]).format(some(30))

    blocks = [f"<h1 {MARK}>{some(12)}</h1>"]
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        tag = rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li"])
        blocks.append(f"<{tag} {MARK}>{rng.choice(['', '<b>'])}{some(rng.choice([2, 12, 80, 300]))}{rng.choice(['', '', f'</{tag}>'])}")
        if rng.random() < 0.04:
            blocks.append(outside())
    start, end = rng.choice(
        [("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), named(["div", "section"], ["content", "post-body", "entry", "story", "page"])]
    )
    around = [[outside() for _ in range(rng.randint(0, 4))] for _ in range(2)]
    return "<html><body>" + "".join([*around[0], start, *blocks, end, *around[1]]) + rng.choice(["</body></html>", ""])


def fit_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES, composed: int = COMPOSED_PAGES) -> BoostedTrees | None:
    """Trees fitted to composed pages, whose texts come from at most `sample` pages; None without any text."""
    texts = []
    for row in pages.where(F.length("html") > 0).select("html").limit(sample).collect():
        page = Page(row["html"])
        texts += [t for t, tag in zip(page.texts, page.tags) if tag == "#text" and len(t.split()) > 3]
    if not texts:
        return None
    rng, rows = random.Random(7), []
    for _ in range(composed):
        page = Page(composed_page(texts, rng))
        rows += [[*map(float, row), label] for row, label in zip(page.features(), page.labels())]
    table = pa.table({name: column for name, column in zip([*FEATURES, "label"], np.array(rows).T)})
    return fit_boosted_trees(written(pages.sparkSession.createDataFrame(table), "nodes"), FEATURES, "label", trees=20, depth=4)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    trees = fit_extractor(pages)

    def extracted(batches):
        for batch in batches:
            texts = []
            sources = batch.column(2).to_pylist()
            for at in range(0, len(sources), 200):
                read = [Page(source) for source in sources[at : at + 200]]
                rows = [page.features() for page in read]
                scores = trees.probabilities(dict(zip(FEATURES, np.concatenate(rows).T))) if trees else np.zeros(sum(map(len, rows)))
                for page, own in zip(read, np.split(scores, np.cumsum([len(r) for r in rows])[:-1])):
                    texts.append(page.decoded(own))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
