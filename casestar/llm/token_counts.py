"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.llm.tokens import word_encoder

ROWS = 500  # trees that a task holds as objects at a time
COUNTS = ["n_tokens", "n_tokens_after", "n_chars_encoded", "n_edits"]
LEAF_CHARS = 256  # a leaf ends at the first white space after so many characters


def leaves(text: str) -> list[str]:
    """``text`` cut before white space, so that no pre-token crosses a cut."""
    parts, at = [], 0
    while at < len(text):
        ends = [i for i in (text.find(" ", at + LEAF_CHARS), text.find("\n", at + LEAF_CHARS)) if i >= 0]
        end = min(ends, default=len(text))
        parts.append(text[at:end])
        at = end
    return parts


class CountTree:
    """Token counts of a text's leaves with their sums, as one array.

    Node i has the children 2i and 2i + 1; the root is node 1. A tree that was
    kept is made again from its leaves and sums, without encoding anything.
    """

    def __init__(self, parts: list[str], count, sums: Sequence[int] | None = None):
        self.count, self.parts, self.encoded = count, parts, 0
        self.size = 1 << max(0, len(parts) - 1).bit_length()
        if sums is not None:
            self.sums = np.array(sums, np.int64)
            return
        self.sums = np.zeros(2 * self.size, np.int64)
        self.sums[self.size: self.size + len(parts)] = [count(p) for p in parts]
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, text: str) -> None:
        self.parts[leaf] = text
        self.encoded += len(text)
        i = self.size + leaf
        change = self.count(text) - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def edit(self, edits: Sequence[tuple[int, int, str]]) -> int:
        """Replace ``[start, end)`` of the present text by each given string.

        Edits must not overlap. Only leaves that an edit touches are encoded
        again. A leaf that no longer starts with white space may go on with the
        last pre-token before it, so it joins the leaf before.
        """
        touched: dict[int, list[tuple[int, int, str]]] = {}
        starts = np.cumsum([0, *map(len, self.parts)])
        last = max(0, len(self.parts) - 1)
        for start, end, new in sorted(edits):
            first = min(int(np.searchsorted(starts, start, "right")) - 1, last) if self.parts else 0
            to = min(max(first, int(np.searchsorted(starts, end, "left")) - 1), last)
            for leaf in range(first, to + 1):
                a, b = max(start, starts[leaf]), min(end, starts[leaf + 1]) if self.parts else end
                touched.setdefault(leaf, []).append((int(a - starts[leaf]), int(b - starts[leaf]), new if leaf == first else ""))
        if not self.parts and touched:
            self.parts = [""]
        changed = {}
        for leaf, own in touched.items():
            text = self.parts[leaf]
            for a, b, new in reversed(own):
                text = text[:a] + new + text[b:]
            changed[leaf] = text
        for leaf in range(max(changed, default=0), 0, -1):
            text = changed.get(leaf, "")
            if text and text[0] not in " \n":
                before = leaf - 1
                while before and not changed.get(before, self.parts[before]):
                    before -= 1
                changed[before] = changed.get(before, self.parts[before]) + text
                changed[leaf] = ""
        for leaf, text in changed.items():
            self._set(leaf, text)
        return self.total


TREE = "parts array<string>, sums array<long>"


def count_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, parts, sums``: the count tree of every row, to be kept in a table.

    ``parts`` are the text's leaves, which make up the whole text, ``sums`` the
    token counts of all nodes. NULL texts count as empty. Repeated rows have a
    tree each, and an empty table has none.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                trees = [CountTree(leaves(t.as_py() or ""), lambda part: len(encode(part)) // 4) for t in some["text"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array([t.parts for t in trees], pa.list_(pa.string())),
                                                  pa.array([t.sums for t in trees], pa.list_(pa.int64()))], names=["doc_id", "parts", "sums"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(build, f"doc_id long, {TREE}")


def tree_text(parts: Column) -> Column:
    """The text that a tree stands for."""
    return F.array_join(parts, "")


def edit_trees(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Trees after their edits, with ``n_tokens, n_tokens_after, n_chars_encoded, n_edits``.

    ``trees`` has the columns of ``count_trees`` and ``edits``, an array of
    structs ``(start, end, new)`` in code points of the present text that don't
    overlap. Only leaves that an edit touches are encoded, ``n_chars_encoded``
    characters in all. The result can be kept and edited again. NULL edits are none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some, rows, edited = batch.slice(at, ROWS), [], []
                for parts, sums, edits in zip(some["parts"], some["sums"], some["edits"]):
                    tree = CountTree(parts.as_py(), lambda part: len(encode(part)) // 4, sums.as_py())
                    before, edits = tree.total, [(e["start"], e["end"], e["new"] or "") for e in edits.as_py() or []]
                    rows.append((before, tree.edit(edits) if edits else before, tree.encoded, len(edits)))
                    edited.append(tree)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array([t.parts for t in edited], pa.list_(pa.string())), pa.array([t.sums for t in edited], pa.list_(pa.int64())),
                     *(pa.array(c, pa.int64()) for c in zip(*rows))], names=["doc_id", "parts", "sums", *COUNTS])
    return trees.select("doc_id", "parts", "sums", "edits").mapInArrow(run, f"doc_id long, {TREE}, " + ", ".join(f"{c} long" for c in COUNTS))
