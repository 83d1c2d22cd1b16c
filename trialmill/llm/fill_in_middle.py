"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Each document is a piece table over two buffers: its text and the sentinels. The text is split into prefix, middle
and suffix. A FIM format permutes these and their three sentinels so that the middle comes last, and the inverse
permutation restores the text.

All random choices are derived from a hash of the seed and the document id, so the transformation is stateless,
needs no shuffle and is deterministic across task retries.
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import unpack
from trialmill.llm.documents import select_texts, sanitize_text
from trialmill.llm.piece_table import PieceTable, invert_permutation
from trialmill.llm.tasks import Columns, map_batches

PLAIN = "plain"

# Pieces 0 to 2 are the prefix, middle and suffix; pieces 3 to 5 are their sentinels.
_N_PARTS = 3
ARRANGEMENTS = {"psm": (3, 0, 5, 2, 4, 1), "spm": (5, 2, 3, 0, 4, 1)}

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_EXAMPLES_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
    "output string, output_sha256 string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``spm_percent`` of those put the suffix first.

    ``sentinels`` mark the start of the prefix, middle and suffix. They must not overlap themselves or each other,
    or text next to a split point could produce a false match.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap"
                )

    @cached_property
    def marks(self) -> list[bytes]:
        """The sentinels encoded as UTF-8."""
        return [sentinel.encode() for sentinel in self.sentinels]

    @cached_property
    def sentinel_pieces(self) -> PieceTable:
        """A piece table with one piece per sentinel, backed by a buffer shared across documents."""
        return PieceTable.of(b"".join(self.marks)).cut(
            *accumulate(map(len, self.marks[:-1]))
        )


def apply_fim(
    docs_df: DataFrame, rules: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Build a training example (``form``, ``output``, ``output_sha256``) from each row's ``doc_id`` and ``text``.

    Each text is split at boundaries of its ``n`` tokens. A token is a word with its leading ASCII whitespace, or the
    text's trailing whitespace. Any part may be empty. ``prefix_chars`` and ``middle_chars`` count code points, and
    are null for the ``plain`` format, which outputs the text unchanged.

    Null or empty texts and texts containing a sentinel stay plain. Long texts are not truncated. Rows with the same
    id, including null, get the same random values. Empty input returns no rows, and other columns are ignored.
    """
    return map_batches(
        select_texts(docs_df).drop("text_hash"),
        partial(_apply_fim_batch, rules),
        _EXAMPLES_SCHEMA,
    )


def restore_texts(
    examples_df: DataFrame,
    rules: InfillingConfig = InfillingConfig(),
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``text`` and ``restored_sha256``, rebuilt from ``output`` and ``form`` alone.

    Null output is treated as empty. Both new columns are null if the format is unknown or sentinels are missing.
    """
    input_cols = F.col("form").cast("string"), sanitize_text("output")
    input_df = examples_df.select(*keep, *input_cols).toDF(
        *map("kept{}".format, range(len(keep))), "form", "output"
    )
    schema = (
        examples_df.select(*keep)
        .schema.toNullable()
        .add("text", "string")
        .add("restored_sha256", "string")
    )

    def restore_batch(batch: pa.RecordBatch) -> Columns:
        outputs = batch["output"].cast(pa.binary()).to_pylist()
        tables = [
            _invert_fim(output, fim_format, rules)
            for output, fim_format in zip(outputs, batch["form"].to_pylist())
        ]
        restored = [
            (None, None) if table is None else (bytes(table), table.sha256())
            for table in tables
        ]
        return *batch.columns[: len(keep)], *zip(*restored)

    return map_batches(input_df, restore_batch, schema.toDDL())


def _apply_fim_batch(rules: InfillingConfig, batch: pa.RecordBatch) -> Columns:
    data, offsets = unpack(batch["text"], np.uint8)
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_offsets = np.searchsorted(boundaries, offsets).tolist()
    rows = zip(
        batch["doc_id"].to_pylist(),
        batch["text"].cast(pa.binary()).to_pylist(),
        token_offsets,
        token_offsets[1:],
    )
    examples = [
        _build_example(
            doc_id, text, boundaries[first : last + 1] - boundaries[first], rules
        )
        for doc_id, text, first, last in rows
    ]
    return batch["doc_id"], np.diff(token_offsets), *zip(*examples)


def _build_example(
    doc_id: int | None, text: bytes, boundaries: np.ndarray, rules: InfillingConfig
) -> tuple:
    """Return the format, prefix length, middle length, output and digest for one document.

    ``boundaries`` holds the byte offsets of the token boundaries, including both ends of the text.
    """
    random_bytes = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    *split_draws, fim_draw, format_draw = struct.unpack_from(">4I", random_bytes)
    table = PieceTable.of(text)
    if (
        not text
        or fim_draw % 100 >= rules.percent
        or any(sentinel in text for sentinel in rules.marks)
    ):
        return PLAIN, None, None, text, table.sha256()
    fim_format = "spm" if format_draw % 100 < rules.spm_percent else "psm"
    parts = table.cut(
        *[int(boundaries[draw % len(boundaries)]) for draw in split_draws]
    )
    permuted = (parts + rules.sentinel_pieces).select(ARRANGEMENTS[fim_format])
    prefix_chars, middle_chars = (
        len(str(part, "utf-8")) for part in parts.select([0, 1])
    )
    return fim_format, prefix_chars, middle_chars, bytes(permuted), permuted.sha256()


def _invert_fim(
    output: bytes, fim_format: str | None, rules: InfillingConfig
) -> PieceTable | None:
    if fim_format not in ARRANGEMENTS:
        return PieceTable.of(output) if fim_format == PLAIN else None
    order, split_points = ARRANGEMENTS[fim_format], []
    for piece_index in order[::2]:
        sentinel = rules.marks[piece_index - _N_PARTS]
        start = output.find(sentinel)
        split_points += start, start + len(sentinel)
    if split_points[0] != 0 or split_points != sorted(split_points):
        return None
    return (
        PieceTable.of(output)
        .cut(*split_points[1:])
        .select(invert_permutation(order)[:_N_PARTS])
    )
