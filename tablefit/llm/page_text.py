"""Main text of web pages, by a recurrent network that labels blocks.

A page is a sequence of leaf blocks, each with the tags it lies in.  A bidirectional LSTM reads the
sequence both ways, so the label of a block rests on the whole page, not just on the block.  It
learns from pages of the table itself: where a page marks its article, its blocks are labelled, and
copies of the page with other usual markup show the network what else surrounds and holds articles.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.textblocks import TextBlock, map_texts

#: Elements whose content is not text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|iframe|svg|select|button"
#: Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a new one of the same kind closes.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

# Every alternative also matches at the end of the page, so a tag that nothing closes is read once.
MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Usual containers of an article, and of what is not part of one.
ARTICLES = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="article-body"', 'div role="main"',
            'div class="post"')
OTHERS = ("nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="sidebar"', 'div class="comments"',
          'section id="comments"', 'div class="comment"', 'div class="cookie-notice"', 'div class="notice"', 'div class="menu"',
          'div class="related"', 'div class="banner"', 'div class="newsletter"', 'div class="advert"', 'ul class="share"')
TAG_BINS, WORD_BINS, HIDDEN_SIZE = 48, 16, 12


def _bins(tags: Iterable[str]) -> int:
    """Hashed tags, as bits of an integer."""
    out = 0
    for tag in tags:
        out |= 1 << crc32(tag.encode()) % TAG_BINS
    return out


class Path:
    """The open elements around a block, outermost first: each with its name and classes.

    A path shares its beginning with that of the surrounding element, so deep nesting takes no more
    memory or time than flat markup.
    """

    __slots__ = ("parent", "names", "bins")

    def __init__(self, parent: Path | None, names: tuple[str, ...]):
        self.parent, self.names = parent, names
        self.bins = _bins(names) | (parent.bins if parent else 0)

    def tags(self) -> tuple[str, ...]:
        parts, at = [], self
        while at:
            parts.append(at.names)
            at = at.parent
        return tuple(name for names in reversed(parts) for name in names)


NO_PATH = Path(None, ())


def parse_blocks(page: str) -> list[tuple[str, Path, float]]:
    """Text, path and share of linked text of every block that has text.

    A tag that the page ends in before it is closed is text.
    """
    blocks, stack, parts, linked, at, in_link = [], [NO_PATH], [], 0, 0, False
    opened = Counter()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0
    for mark in MARKUP.finditer(page):
        if mark[3] and not mark[5]:
            break
        piece = page[at:mark.start()]
        parts.append(piece)
        linked += len(piece) if in_link else 0
        at = mark.end()
        if not mark[3]:
            continue
        name = mark[3].lower()
        if name in INLINE:
            in_link = not mark[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close()
        if mark[2]:
            while opened[name]:
                last = stack.pop().names[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            if name in CLOSES_ITSELF and len(stack) > 1 and stack[-1].names[0] == name:
                stack.pop()
                opened[name] -= 1
            names = re.split(r"[\s_-]+", " ".join("".join(found) for found in NAMES.findall(mark[4])).lower())
            stack.append(Path(stack[-1], (name, *(f".{n}" for n in names if n))))
            opened[name] += 1
    parts.append(page[at:])
    close()
    return blocks


def leaf_blocks(page: str, most: int | None = None) -> list[tuple[str, tuple[str, ...], float]]:
    """Like ``parse_blocks``, with the tags of each path written out; at most the first ``most`` blocks."""
    return [(text, path.tags(), links) for text, path, links in parse_blocks(page)[:most]]


def block_vectors(blocks: list[tuple[str, int, float]]) -> np.ndarray:
    """Per block (text, hashed tags, share of links): its tags, hashed words, length and links."""
    out = np.zeros((len(blocks), TAG_BINS + WORD_BINS + 2), np.float32)
    tags = np.array([bins for _, bins, _ in blocks], "<u8").view(np.uint8).reshape(len(blocks), 8)
    out[:, :TAG_BINS] = np.unpackbits(tags, axis=1, bitorder="little")[:, :TAG_BINS]
    for row, (text, _, links) in zip(out, blocks):
        own = text.lower().encode().split()
        for word in own:
            row[TAG_BINS + crc32(word) % WORD_BINS] += 1 / len(own)
        row[-2:] = np.log1p(len(text)) / 8, links
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output per block; sequences are (time, page, feature) arrays."""

    def __init__(self, width: int, seed: int = 3):
        rng, h = np.random.default_rng(seed), HIDDEN_SIZE
        self.weights = [rng.normal(0, 0.2, shape).astype(np.float32) for shape in
                        ((width, 4 * h), (h, 4 * h), (4 * h,), (width, 4 * h), (h, 4 * h), (4 * h,), (2 * h,), (1,))]

    def _read(self, x: np.ndarray, real: np.ndarray, weights: list[np.ndarray], learning: bool = True) -> tuple[np.ndarray, list]:
        """Outputs of all steps and, for learning, the states that led to them."""
        h, c, past = np.zeros((x.shape[1], HIDDEN_SIZE), np.float32), 0.0, []
        out = np.zeros((*x.shape[:2], HIDDEN_SIZE), np.float32)
        for t in range(len(x)):
            if t % 256 == 0:
                inputs = x[t:t + 256] @ weights[0] + weights[2]
            z = inputs[t % 256] + h @ weights[1]
            i, f, o = (_sigmoid(z[:, k * HIDDEN_SIZE:(k + 1) * HIDDEN_SIZE]) for k in range(3))
            g, old, before = np.tanh(z[:, 3 * HIDDEN_SIZE:]), c, h
            c = (f * old + i * g) * real[t]
            h = o * np.tanh(c)
            if learning:
                past.append((i, f, o, g, old, c, before))
            out[t] = h
        return out, past

    def _slopes(self, x: np.ndarray, real: np.ndarray, weights: list[np.ndarray], past: list, back: np.ndarray) -> list[np.ndarray]:
        """Gradients of a reading, from those of its outputs, back through time."""
        dz, dh, dc = np.zeros((len(x), x.shape[1], 4 * HIDDEN_SIZE), np.float32), 0.0, 0.0
        of_state = np.zeros_like(weights[1])
        for t in reversed(range(len(x))):
            i, f, o, g, old, c, before = past[t]
            dh, tc = back[t] + dh, np.tanh(c)
            dc = (dc + dh * o * (1 - tc ** 2)) * real[t]
            dz[t] = np.hstack([dc * g * i * (1 - i), dc * old * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g ** 2)])
            dc, dh = dc * f, dz[t] @ weights[1].T
            of_state += before.T @ dz[t]
        return [np.tensordot(x, dz, ((0, 1), (0, 1))), of_state, dz.sum((0, 1))]

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        ahead = self._read(x, real, self.weights[:3], False)[0] @ self.weights[6][:HIDDEN_SIZE]
        back = self._read(x[::-1], real[::-1], self.weights[3:6], False)[0] @ self.weights[6][HIDDEN_SIZE:]
        return ahead + back[::-1] + self.weights[7]

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 250, batch: int = 48, seed: int = 5) -> None:
        """Adam on random batches of (vectors, labels)."""
        rng = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for k in range(1, steps + 1):
            chosen = [pages[i] for i in rng.integers(0, len(pages), batch)]
            x, real = padded([v for v, _ in chosen])
            y = padded([lab[:, None] for _, lab in chosen])[0][..., 0]
            w = self.weights
            ahead, past = self._read(x, real, w[:3])
            back, later = self._read(x[::-1], real[::-1], w[3:6])
            both = np.concatenate([ahead, back[::-1]], 2)
            miss = (_sigmoid(both @ w[6] + w[7]) - y) * real[..., 0] / real.sum()
            down = miss[..., None] * w[6]
            slopes = [*self._slopes(x, real, w[:3], past, down[..., :HIDDEN_SIZE]),
                      *self._slopes(x[::-1], real[::-1], w[3:6], later, down[::-1, :, HIDDEN_SIZE:]),
                      np.tensordot(miss, both, ((0, 1), (0, 1))), miss.sum(keepdims=True)[0]]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                w[i] = (w[i] - 0.02 * first[i] / (1 - 0.9 ** k) / (np.sqrt(second[i] / (1 - 0.999 ** k)) + 1e-8)).astype(np.float32)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side as (time, page, feature), and 1 where a page has a block."""
    longest = max(len(p) for p in pages)
    x, real = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for i, p in enumerate(pages):
        x[:len(p), i], real[:len(p), i] = p, 1
    return x, real


def training_pages(pages: list[str], seed: int = 1, longest: int = 60, most: int = 500) -> list[tuple[np.ndarray, np.ndarray]]:
    """Labelled block sequences from pages that mark their article, each also with other usual markup.

    The article's container is replaced by any of ARTICLES, and blocks in containers of OTHERS are
    put before, after and inside it, with texts taken from anywhere on the page.  At most ``most``
    blocks of a page and ``longest - 20`` of its article are learnt from.
    """
    rng, out = np.random.default_rng(seed), []
    for page in pages:
        blocks = leaf_blocks(page, most)
        inside = [b for b in blocks if "article" in b[1]][:longest - 20]
        if not inside or len(inside) == len(blocks):
            continue
        original = [(b, b in inside) for b in blocks if b in inside or "article" not in b[1]]
        for variant in range(4):
            rows = original
            if variant:
                path = lambda tag: leaf_blocks(f"<html><body><{tag}>x")[0][1]
                main = path(ARTICLES[rng.integers(len(ARTICLES))])

                def others(within: tuple[str, ...]) -> list:
                    made = []
                    for _ in range(rng.integers(0, 4)):
                        own = within + path(OTHERS[rng.integers(len(OTHERS))])[2:]
                        leaf = ((), ("p",), ("ul", "li"), ("div",))[rng.integers(4)]
                        for _ in range(rng.integers(1, 4)):
                            made.append(((blocks[rng.integers(len(blocks))][0], own + leaf, float(rng.random() < 0.4)), False))
                    return made
                text = [((t, main + tags[tags.index("article") + 1:], links), True) for t, tags, links in inside]
                cut = int(rng.integers(1, len(text) + 1))
                rows = [*others(main[:2]), *text[:cut], *others(main), *text[cut:], *others(main[:2])]
            out.append((block_vectors([(text, _bins(tags), links) for (text, tags, links), _ in rows]), np.array([label for _, label in rows], np.float32)))
    return out


def fit_labeller(pages: DataFrame, markup: str = "html", id_col: str = "page_id", sample: int = 200) -> BlockLabeller:
    """Train on at most ``sample`` pages, those with the smallest hashed ids.

    Without a page that marks its article, the network learns from one made up of plain tags.
    """
    rows = (pages.where(F.col(markup).isNotNull() & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("h")).distinct().orderBy("h", "id").limit(sample))
    texts = [r[0] for r in pages.join(F.broadcast(rows), pages[id_col] == rows.id).select(markup).collect()]
    found = training_pages(sorted(texts)) or training_pages(
        ["<html><body><nav><ul><li><a>Home</a></ul></nav><article><h1>Title</h1><p>First words.<p>More words.</article>"
         "<footer>End</footer>"] * 8)
    model = BlockLabeller(found[0][0].shape[1])
    model.train(found)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller, markup: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      together: int = 128, cells: int = 1 << 14) -> DataFrame:
    """Columns ``keep``, ``text`` and ``n_chars`` of every page.

    ``text`` joins the blocks labelled as article by line feeds, in page order and in full; within a
    block, white space is one space.  It is empty for a null page or one without article blocks.
    Pages of like length are read side by side: at most ``together``, and as many as fill ``cells``
    blocks with those that pad the shorter ones.  A longer page is read by itself, as a whole.
    """
    def compute(block: TextBlock) -> dict[str, pa.Array]:
        found = [parse_blocks(t.decode()) for t in block.texts()]
        order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]), reverse=True)
        texts = [""] * len(found)
        while order:
            side_by_side = max(1, min(together, cells // len(found[order[0]])))
            group, order = order[:side_by_side], order[side_by_side:]
            vectors = [block_vectors([(text, path.bins, links) for text, path, links in found[i]]) for i in group]
            labels = model.scores(*padded(vectors)) > 0
            for column, i in enumerate(group):
                texts[i] = "\n".join(b[0] for b, main in zip(found[i], labels[:, column].tolist()) if main)
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(list(map(len, texts)), pa.int64())}
    return map_texts(pages, compute, "text string, n_chars long", keep, markup)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages, fit_labeller(pages))
