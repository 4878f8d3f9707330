"""Main text of web pages, by a linear-chain conditional random field over their leaf blocks.

Each block is inside or outside the article.  Its features are the tags and
class-name words around it and a few facts about its text; a second set of
weights links neighbouring blocks.  Training maximises the likelihood of labelled
pages, and the Viterbi algorithm finds the likeliest labels of a new page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from evmart.llm.labelled_pages import make_page
from evmart.llm.page_blocks import Block, read_blocks

TRAINING_PAGES = 800
EPOCHS = 10
FEWEST_PAGES = 8
"""Features of fewer training pages are ignored."""
RATE = 0.3
DECAY = 1e-4


class Field(NamedTuple):
    """Weights for being inside the article; ``steps[a, b]`` scores label b after label a."""

    weights: dict[str, float]
    steps: np.ndarray


def features(block: Block) -> list[str]:
    """Names of what is true of a block."""
    words = block.text.count(" ") + 1
    found = [f"in {name}" for name in block.around]
    found += ["any", f"tag {block.tag}", f"words {min(words.bit_length(), 7)}"]
    # signs between links, as in menus, are no text of their own
    linked = 4 * block.linked // sum(map(str.isalnum, block.text)) if block.linked else 0
    found += [f"linked {linked}", f"ends {block.text[-1] in '.!?:'}"]
    if "©" in block.text:
        found.append("copyright")
    if words <= 4:
        found += [f"says {word}" for word in block.text.lower().split()]
    return found


def _scores(weights: dict[str, float], page: list[list[str]]) -> np.ndarray:
    return np.array([sum(weights.get(name, 0.0) for name in names) for names in page])


def _marginals(inside: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block is inside, and the expected number of each step between labels."""
    size = len(inside)
    local = np.column_stack([np.zeros(size), inside])
    ahead, behind = local.copy(), np.zeros((size, 2))
    for i in range(1, size):
        ahead[i] += np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
    for i in range(size - 2, -1, -1):
        after = local[i + 1] + behind[i + 1]
        behind[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
    whole = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + steps + (local + behind)[1:, None, :]
    return np.exp(ahead + behind - whole)[:, 1], np.exp(pairs - whole).sum(axis=0)


def train(pages: Iterable[tuple[str, list[bool]]], epochs: int = EPOCHS) -> Field:
    """Fits the field to pages with a label for each block, by adaptive gradient steps page by page.

    Pages without blocks are skipped.  A page whose blocks and labels differ in number is an error.
    """
    read = [([features(block) for block in read_blocks(html)], np.array(labels, int)) for html, labels in pages]
    if any(len(page) != len(labels) for page, labels in read):
        raise ValueError("a page has more or fewer blocks than labels")
    seen = Counter(name for page, _ in read for name in set().union(*page))
    read = [([[n for n in names if seen[n] >= FEWEST_PAGES] for names in page], labels) for page, labels in read]
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    steps, step_squares = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    for _ in range(epochs):
        for page, labels in read:
            if not page:
                continue
            inside, expected = _marginals(_scores(weights, page), steps)
            slopes: dict[str, float] = {}
            for names, slope in zip(page, labels - inside, strict=True):
                for name in names:
                    slopes[name] = slopes.get(name, 0.0) + slope
            for name, slope in slopes.items():
                slope -= DECAY * weights.get(name, 0.0)
                squares[name] = squares.get(name, 1e-6) + slope * slope
                weights[name] = weights.get(name, 0.0) + RATE * slope / squares[name] ** 0.5
            taken = np.zeros((2, 2))
            np.add.at(taken, (labels[:-1], labels[1:]), 1)
            step_squares += (taken - expected) ** 2
            steps = steps + RATE * (taken - expected) / np.sqrt(step_squares)
    return Field(weights, steps)


def label_blocks(field: Field, blocks: list[Block]) -> np.ndarray:
    """The likeliest labels of a page's blocks together (Viterbi); a tie is outside."""
    size = len(blocks)
    inside = _scores(field.weights, [features(block) for block in blocks])
    came = np.zeros((size, 2), int)
    total = np.zeros(2)
    for i in range(size):
        ways = total[:, None] + field.steps if i else np.zeros((2, 2))
        came[i] = ways.argmax(axis=0)
        total = ways.max(axis=0) + (0, inside[i])
    labels = np.zeros(size, bool)
    label = int(total.argmax()) if size else 0
    for i in range(size - 1, -1, -1):
        labels[i] = label
        label = came[i, label]
    return labels


def extract(field: Field, html: str | None) -> str:
    """The blocks inside the article, one a line."""
    blocks = read_blocks(html or "")
    return "\n".join(block.text for block, main in zip(blocks, label_blocks(field, blocks), strict=True) if main)


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """The pages with ``text``, their main text, in place of ``html``.

    The text is empty for null and empty pages and for those without an article.
    ``field`` is trained on made-up labelled pages unless given.  A column named
    ``text`` is replaced.
    """
    field = field or train(make_page(seed) for seed in range(TRAINING_PAGES))
    shared = pages.sparkSession.sparkContext.broadcast(field)
    names = [name for name in pages.columns if name not in ("html", "text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(shared.value, html.as_py()) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), texts], names=[*names, "text"])

    schema = T.StructType([pages.schema[name] for name in names]).add("text", T.StringType())
    return pages.drop("text").mapInArrow(read, schema)
