"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  Each block is described by the element names on its path, hashed
word counts, its length and the share of linked text.  A bidirectional LSTM reads the sequence both
ways and labels every block with what stands before and after it in mind.  The network is small, is
trained on made-up layouts when the job starts (some seconds, always with the same result), and is
sent to the tasks, which label many pages at once.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.html_blocks import Block, blocks
from eddy.llm.page_layouts import MARK, layout
from eddy.llm.words import slices

PATH_CELLS, WORD_CELLS = 256, 64
N_INPUTS = PATH_CELLS + WORD_CELLS + 3
HIDDEN = 12
#: Made-up pages to train on, rounds over them, and pages per step.
TRAINING_PAGES, EPOCHS, BATCH = 1500, 8, 50
#: Pull of the weights to 0, against learning single words by heart.
DECAY = 2e-4
#: Blocks labelled in one call, at most, unless a single page has more.
MOST_BLOCKS = 4000


def describe(page_blocks: list[Block]) -> np.ndarray:
    """Input vectors of blocks."""
    x = np.zeros((len(page_blocks), N_INPUTS), dtype=np.float32)
    cells: dict[str, int] = {}
    for row, block in zip(x, page_blocks, strict=True):
        for name in block.path:
            if name not in cells:
                cells[name] = crc32(name.encode()) % PATH_CELLS
            row[cells[name]] = 1
        row[-3:] = np.log1p(len(block.text)) / 8, block.linked / (len(block.text) + 1), 1
    first = 0
    for part in slices(pa.array([b.text for b in page_blocks], pa.string())):
        counts = np.diff(part.bounds)
        cell = (part.hashes(lower=True) >> np.uint64(32)).astype(np.int64) % WORD_CELLS
        owner = np.repeat(np.arange(len(part)), counts)
        words = np.bincount(owner * WORD_CELLS + cell, minlength=len(part) * WORD_CELLS).reshape(len(part), -1)
        x[first:first + len(part), PATH_CELLS:-3] = words / np.maximum(3 * counts, 12)[:, None]
        first += len(part)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output a step.  Batches are steps x pages x inputs."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        of = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {f"{name}{d}": of(n, 4 * HIDDEN) for d in "><" for name, n in (("in", N_INPUTS), ("back", HIDDEN))}
        self.weights["out"] = of(2 * HIDDEN + 1)

    def _read(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        gates_in, states, trace = x @ self.weights["in" + d], [], []
        for step in gates_in:
            z = step + h @ self.weights["back" + d]
            i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, h_before = c, h
            c = f * c + i * g
            t = np.tanh(c)
            h = o * t
            states.append(h)
            trace.append((i, f, o, g, before, h_before, t))
        return np.stack(states), trace

    def _learn(self, x: np.ndarray, d: str, trace: list, dh_out: np.ndarray, grads: dict) -> None:
        dz_all, back = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32), self.weights["back" + d]
        dh = dc = np.zeros_like(dh_out[0])
        grads["back" + d] = np.zeros_like(back)
        for k in range(len(trace) - 1, -1, -1):
            i, f, o, g, before, h_before, t = trace[k]
            dh = dh + dh_out[k]
            dc = dc + dh * o * (1 - t * t)
            dz = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)), axis=1)
            grads["back" + d] += h_before.T @ dz
            dz_all[k], dh, dc = dz, dz @ back.T, dc * f
        grads["in" + d] = np.tensordot(x, dz_all, axes=((0, 1), (0, 1)))

    def _forward(self, x: np.ndarray, turned: np.ndarray) -> tuple:
        """``turned`` holds for each page and step the step to read backwards."""
        pages = np.arange(x.shape[1])
        ahead, trace = self._read(x, ">")
        x_turned = x[turned, pages]
        behind, trace_turned = self._read(x_turned, "<")
        both = np.concatenate((ahead, behind[turned, pages], np.ones((*x.shape[:2], 1), np.float32)), axis=2)
        return _sigmoid(both @ self.weights["out"]), both, trace, x_turned, trace_turned

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of being main text for each block of each page."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [k for k in np.argsort([len(p) for p in pages], kind="stable") if len(pages[k])]
        while order:
            size = max(1, MOST_BLOCKS // len(pages[order[-1]]))
            group, order = order[-size:], order[:-size]
            x, turned, _ = _batch([pages[k] for k in group])
            p = self._forward(x, turned)[0]
            for column, k in enumerate(group):
                out[k] = p[:len(pages[k]), column]
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 0) -> None:
        """Adam on the mean cross-entropy of all blocks."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        by_size, step = np.argsort([len(p) for p in pages], kind="stable"), 0
        groups = [by_size[k:k + BATCH] for k in range(0, len(pages), BATCH)]
        for epoch in range(EPOCHS):
            for g in rng.permutation(len(groups)):
                x, turned, real = _batch([pages[k] for k in groups[g]])
                y = np.zeros(x.shape[:2], dtype=np.float32)
                for column, k in enumerate(groups[g]):
                    y[:len(labels[k]), column] = labels[k]
                p, both, trace, x_turned, trace_turned = self._forward(x, turned)
                error = ((p - y) * real / real.sum()).astype(np.float32)
                grads = {"out": np.tensordot(error, both, axes=((0, 1), (0, 1)))}
                d_both = error[:, :, None] * self.weights["out"]
                self._learn(x, ">", trace, d_both[:, :, :HIDDEN], grads)
                self._learn(x_turned, "<", trace_turned, d_both[turned, np.arange(x.shape[1]), HIDDEN:-1], grads)
                step += 1
                for k, grad in grads.items():
                    grad = grad + DECAY * self.weights[k]
                    m, v = moments[k]
                    m += 0.1 * (grad - m)
                    v += 0.001 * (grad * grad - v)
                    rate = 0.01 * (1 - epoch / EPOCHS)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, padded at the end; the order to read each backwards; which steps are real."""
    sizes, steps = np.array([len(p) for p in pages]), max(map(len, pages))
    x = np.zeros((steps, len(pages), N_INPUTS), dtype=np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    at = np.arange(steps)[:, None]
    return x, np.where(at < sizes, sizes - 1 - at, at), at < sizes


def trained_labeller(n_pages: int = TRAINING_PAGES, seed: int = 7) -> Labeller:
    """A labeller trained on ``n_pages`` made-up layouts."""
    rng, pages, labels = random.Random(seed), [], []
    for _ in range(n_pages):
        found = blocks(layout(rng))
        labels.append(np.array([b.text.startswith(MARK) for b in found], dtype=np.float32))
        pages.append(describe([b._replace(text=b.text.removeprefix(MARK)) for b in found]))
    labeller = Labeller(seed)
    labeller.train(pages, labels, seed)
    return labeller


def main_text(pages: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: its blocks labelled so, joined by one space."""
    found = [blocks(page) for page in pages]
    ends = np.cumsum([0, *map(len, found)])
    x = describe([b for page in found for b in page])
    labels = labeller.label([x[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
    return [" ".join(b.text for b, p in zip(page, own, strict=True) if p > 0.5) for page, own in zip(found, labels, strict=True)]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``url_col``, ``text`` and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out.  White space in a block becomes one space, and blocks are joined by one.  Null and empty
    pages, and pages without main text, give an empty text.  Repeated rows stay repeated; other columns
    are ignored.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["html"]):
                texts = main_text([part.text(i).decode("utf-8") for i in range(len(part))], labeller.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(part.first, len(part)) for c in ("id", "url")), pa.array(texts, pa.string())],
                    names=["id", "url", "text"])

    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(run, "id long, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")))
