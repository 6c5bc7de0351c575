"""Main text of web pages by a recurrent block labeller.

A page is a sequence of blocks. For each, a bidirectional LSTM reads a vector
of its tag path and a vector of its hashed words, and with the whole page as
context says whether it belongs to the article.

The model is trained on pages of the corpus at hand. Pages that mark their
article (<article> or <main>) label themselves. Their texts are also set anew
in made-up page frames with other usual names for menus, notices, comments and
the like, so that the model knows frames that the sample lacks. If no page marks
its article, the model learns from made-up frames alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshop.llm.html_blocks import blocks
from lakeshop.llm.words import find_words

TRAINING_PAGES = 300
TRAINING_CHARACTERS = 200_000
MARKED = r"(?i)<(article|main)[\s>]"
PROSE_CHARACTERS = 80
PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 12
EPOCHS, BATCH, RATE = 12, 24, 0.02
PAGES_AT_ONCE = 256

# Usual frames of articles and of everything else: tag, then words of the class or id.
ARTICLE = ["article", "main", "div content", "div article body", "div post", "div entry content", "section story", "div main text", "td content", "article post", "div page content"]
OTHER = ["nav", "header", "footer", "aside", "form", "head title", "ul menu", "div menu", "div nav", "div navbar", "div sidebar", "div side", "div ad", "div ads", "div advert", "div banner", "div sponsored", "div promo",
         "div cookie notice", "div cookie consent", "div notice", "div alert", "div popup", "div newsletter", "div subscribe", "div share", "div social", "div related", "div breadcrumb", "div footer", "div header", "div copyright",
         "div login", "div search", "form search", "div widget", "div tags", "div pagination", "noscript", "button", "select"]
COMMENTS = ["section comments", "div comments", "div comment", "ol comment list", "ul comments", "div reader comments", "div discussion", "div replies", "aside comments", "div disqus thread"]


class Labeller(NamedTuple):
    """Weights of the LSTM, forwards and backwards, and of the output."""

    inputs: np.ndarray
    bias: np.ndarray
    state: np.ndarray
    out: np.ndarray


@lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed words of the whole path and of its last entries."""
    out = np.zeros(PATH_SIZE, np.float32)
    for depth, entry in enumerate(reversed(path)):
        for word in entry.split():
            out[zlib.crc32(word.encode()) % (PATH_SIZE // 2)] = 1
            if depth == 0:
                out[PATH_SIZE // 2 + zlib.crc32(word.encode()) % (PATH_SIZE // 2)] = 1
    return out


def features(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A row for each block: path, hashed words, length, and the share of links."""
    data = [text.encode("utf-8", "replace") for _, text, _ in page]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype(np.int64)
    _, _, hashes, before = find_words(np.frombuffer(b"".join(data), np.uint8), offsets)
    count = np.diff(before)
    cell = np.repeat(np.arange(len(page)), count) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(cell, minlength=len(page) * WORD_SIZE).reshape(-1, WORD_SIZE) / np.maximum(count, 1)[:, None]
    shape = np.array([[np.log1p(len(text)) / 8, linked / len(text), 1] for _, text, linked in page])
    return np.hstack([np.array([_path_vector(path) for path, _, _ in page]), words, shape]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _steps(lengths: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """The rows of each time step, for pages laid end to end from the longest to the shortest."""
    starts = np.cumsum(lengths) - lengths
    for t in range(int(lengths[0])):
        active = int(np.searchsorted(-lengths, -t, "left"))
        yield starts[:active] + (lengths[:active] - 1 - t if backwards else t)


def _forward(net: Labeller, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
    """Each block's logit, and what training needs."""
    hidden, trace = np.zeros((len(x), 2 * HIDDEN), np.float32), []
    for way in (0, 1):
        gates = x @ net.inputs[way] + net.bias[way]
        h = c = np.zeros((len(lengths), HIDDEN), np.float32)
        for rows in _steps(lengths, bool(way)):
            h, c = h[: len(rows)], c[: len(rows)]
            g = gates[rows] + h @ net.state[way]
            s, new = _sigmoid(g[:, : 3 * HIDDEN]), np.tanh(g[:, 3 * HIDDEN :])
            into, keep, show = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :]
            after = keep * c + into * new
            trace.append((way, rows, h, c, into, keep, show, new, np.tanh(after)))
            h, c = show * trace[-1][-1], after
            hidden[rows, way * HIDDEN : (way + 1) * HIDDEN] = h
    return hidden @ net.out[:-1] + net.out[-1], [hidden, trace]


def _gradient(net: Labeller, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> Labeller:
    """The gradient of the mean log loss, by back-propagation through time."""
    logit, (hidden, trace) = _forward(net, x, lengths)
    error = (_sigmoid(logit) - wanted) / len(x)
    grad = Labeller(*(np.zeros_like(w) for w in net))
    grad.out[:-1], grad.out[-1] = hidden.T @ error, error.sum()
    back = error[:, None] * net.out[:-1]
    for way in (0, 1):
        dh = dc = np.zeros((0, HIDDEN), np.float32)
        dgates = np.zeros((len(x), 4 * HIDDEN), np.float32)
        for w, rows, h, c, into, keep, show, new, shown in reversed(trace):
            if w != way:
                continue
            grow = ((0, len(rows) - len(dh)), (0, 0))
            dh, dc = np.pad(dh, grow) + back[rows, way * HIDDEN : (way + 1) * HIDDEN], np.pad(dc, grow)
            dc = dc + dh * show * (1 - shown**2)
            g = np.hstack([dc * new * into * (1 - into), dc * c * keep * (1 - keep), dh * shown * show * (1 - show), dc * into * (1 - new**2)])
            dgates[rows] = g
            grad.state[way] += h.T @ g
            dh, dc = g @ net.state[way].T, dc * keep
        grad.inputs[way], grad.bias[way] = x.T @ dgates, dgates.sum(axis=0)
    return grad


def _framed(rng: np.random.Generator, main: list[str], rest: list[str]) -> tuple[list, list[bool]]:
    """A made-up page: an article of some `main` texts among frames with texts of either kind."""
    page, wanted = [], []

    def add(frame: str, texts: list[str], tags: list[str], own: bool, outer: tuple[str, ...]) -> None:
        for text in texts:
            tag = str(rng.choice(tags))
            page.append(((*outer, *([frame] if frame else []), *([tag] if tag else [])), text, len(text) if tag == "li" and not own else 0))
            wanted.append(own)

    pick = lambda texts, most: [str(texts[i]) for i in rng.integers(0, len(texts), rng.integers(1, most + 1))]
    outer = ("html", "body", *(["div wrapper"] if rng.random() < 0.3 else []))
    for frame in rng.choice(OTHER, rng.integers(1, 5)):
        add(str(frame), pick(rest if rng.random() < 0.7 else main, 6), ["", "li", "p", "div", "ul"], False, outer)
    article = (*outer, str(rng.choice(ARTICLE)))
    add("", pick(main, 1), ["h1", "h2"], True, article)
    for _ in range(rng.integers(1, 4)):
        add("", pick(main + rest, 6), ["p", "p", "p", "", "h2", "h3", "li", "blockquote", "td", "pre"], True, article)
        if rng.random() < 0.4:
            add(str(rng.choice(OTHER + COMMENTS)), pick(main + rest, 3), ["", "p", "li", "div"], False, article)
    if rng.random() < 0.5:
        add(str(rng.choice(COMMENTS)), pick(main, 6), ["p", "div", "li", "div comment", "h3"], False, article if rng.random() < 0.5 else outer)
    for frame in rng.choice(OTHER, rng.integers(1, 4)):
        add(str(frame), pick(rest if rng.random() < 0.7 else main, 4), ["", "li", "p", "div"], False, outer)
    return page, wanted


def train(pages: list[str], seed: int = 0) -> Labeller:
    """A model from pages, those without a marked article left out.

    If none has one, long texts that are not mostly links serve as those of articles.
    """
    rng, examples, main, rest, unmarked = np.random.default_rng(seed), [], [], [], []
    for html in pages:
        page = blocks(html)
        tags = [{entry.split()[0] for entry in path} for path, _, _ in page]
        own = [bool(t & {"article", "main"}) and not t & {"nav", "aside", "footer", "header", "form"} for t in tags]
        if any(own):
            examples.append((page, own))
            main += [text for (_, text, _), o in zip(page, own) if o]
            rest += [text for (_, text, _), o in zip(page, own) if not o]
        else:
            unmarked += [(text, len(text) >= PROSE_CHARACTERS and 2 * linked < len(text)) for _, text, linked in page]
    if not examples:
        main, rest = ([text for text, prose in unmarked if prose == kind] for kind in (True, False))
        main = main or rest or ["text"]
    examples += [_framed(rng, main, rest or main) for _ in range(3 * TRAINING_PAGES)]
    data = [(features(page), np.array(own, np.float32)) for page, own in examples]
    size = data[0][0].shape[1]
    net = Labeller(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in ((2, size, 4 * HIDDEN), (2, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), 2 * HIDDEN + 1)))
    net.bias[:, HIDDEN : 2 * HIDDEN] += 1
    mean, square, step = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(data))
        for batch in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            chosen = sorted((data[i] for i in batch), key=lambda d: -len(d[0]))
            x, wanted = (np.concatenate(a) for a in zip(*chosen))
            step += 1
            for w, g, m, s in zip(net, _gradient(net, x, np.array([len(d[0]) for d in chosen]), wanted), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= RATE * (1 - epoch / EPOCHS) * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def label(net: Labeller, pages: list[list]) -> list[np.ndarray]:
    """For each page, which blocks belong to the article."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: -len(pages[i]))
    for part in (order[i : i + PAGES_AT_ONCE] for i in range(0, len(order), PAGES_AT_ONCE)):
        lengths = np.array([len(pages[i]) for i in part])
        logit, _ = _forward(net, features([b for i in part for b in pages[i]]), lengths)
        for i, found in zip(part, np.split(logit > 0, np.cumsum(lengths)[:-1])):
            out[i] = found
    return out


def fit(pages: DataFrame, id: str = "page_id", html: str = "html") -> Labeller:
    """Train on up to TRAINING_PAGES pages, drawn by a hash of their id, of up to TRAINING_CHARACTERS each.

    They are drawn from all pages that mark an article; if there are none, from
    all others. Of a longer page, the part around the mark serves.
    """
    page, content = F.col(html), F.xxhash64(html)

    def draw(some: DataFrame) -> list[str]:
        # Pages are chosen by small numbers, so that only the chosen ones ever leave their tasks.
        chosen = [r[0] for r in some.select(content.alias("content"), F.xxhash64(id).alias("draw"), id).orderBy("draw", id, "content").limit(TRAINING_PAGES).collect()]
        first = F.greatest(F.regexp_instr(page, F.lit(MARKED)) - TRAINING_CHARACTERS // 2, F.lit(1))
        part = F.when(F.length(page) <= TRAINING_CHARACTERS, page).otherwise(F.substring(page, first, F.lit(TRAINING_CHARACTERS)))
        found = some.where(content.isin(chosen)).groupBy(content.alias("content")).agg(F.min(part).alias("part")).collect()
        parts = {r.content: r.part for r in found}
        return [parts[c] for c in chosen]

    return train(draw(pages.where(page.rlike(MARKED))) or draw(pages.where(F.length(page) > 0)))


def extract(pages: DataFrame, net: Labeller, html: str = "html", keep_html: bool = False) -> DataFrame:
    """Add text, the article's blocks joined by line ends, and n_chars, its code points.

    A null or empty page, and one without an article, gives an empty text.
    """
    kept = [f for f in pages.schema if f.name.lower() not in ("text", "n_chars") and (keep_html or f.name != html)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(first, PAGES_AT_ONCE)
                found = [blocks(x) if x else [] for x in part.column(html).to_pylist()]
                marks = label(net, found)
                texts = ["\n".join(text for (_, text, _), own in zip(page, mark) if own) for page, mark in zip(found, marks)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=[*names, "text", "n_chars"])

    needed = dict.fromkeys([*names, html])
    return pages.select(*(F.col(f"`{n}`") for n in needed)).mapInArrow(run, StructType(kept + list(StructType.fromDDL("text string, n_chars long"))))
