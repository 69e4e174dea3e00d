"""Format multimodal conversations (text, images, audio and documents) as training text.

    <turn><role>user</role>
    What does <image_1> show?</turn>
    <turn><role>assistant</role>
    A lighthouse.</turn>

A visitor flattens each turn's typed parts. Each attachment becomes a numbered placeholder, and its
URI and expanded token count are recorded. Anything in a text or role that resembles a template tag
is escaped with a backslash after the `<`. `unescape` reverses this exactly, and no other text is
changed.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from peerbench.functions.text import null_to_empty
from peerbench.llm.running import with_running_totals
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys

# A part's `type` is text, image, audio or document. Each uses the fields that apply to it.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
RECORD_BYTES = 4_000_000

_FORMATTED_SCHEMA = """
    n_turns long,
    text string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<placeholder string, type string, uri string, start long, tokens long>>,
    n_tokens long
"""
_TAG_NAME_LOOKAHEAD = r"(?=\\*/?(?:turn|role|image_|audio_|document_))"
_ESCAPE_PATTERN = re.compile(f"<{_TAG_NAME_LOOKAHEAD}")
_UNESCAPE_PATTERN = re.compile(rf"<\\{_TAG_NAME_LOOKAHEAD}")
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>\n(.*?)</turn>\n", re.DOTALL)
_TAGS_PER_TURN = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration of the roles included in the loss and the token count of each part type."""

    loss_roles: tuple[str, ...] = ("assistant",)
    count_text_tokens: Callable[[str], int] = lambda text: len(text.split())
    image_patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 512
    # Fallback for attachments whose size is missing or not positive.
    unknown_size_tokens: int = 256


def content_part(part_type: str, **fields: Column | str | float) -> Column:
    """Build one part of a turn, e.g. `content_part("image", uri=..., width=640, height=480)`."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"A part has no fields named {sorted(unknown_fields)}")
    values = {"type": part_type, **fields}
    return F.struct(
        *(
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def with_text_parts(turns: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `parts` column that wraps each turn's plain text in a single text part."""
    return turns.withColumn(
        "parts", F.array(content_part("text", text=F.col(text_column)))
    )


def escape(text: str) -> str:
    """Escape anything in `text` that could be parsed as a template tag."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted record into one (role, text) pair per turn, preserving placeholders."""
    return (
        (unescape(turn[1]), unescape(turn[2]))
        for turn in _TURN_PATTERN.finditer(formatted)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    record_bytes: int = RECORD_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `content_part` structs).

    Returns `conv_id`, `record`, `is_split`, `n_turns`, `text`, `loss_spans`, `attachments` and
    `n_tokens`, which includes expanded placeholders. Offsets are in code points, zero-based and
    end-exclusive. Loss spans cover the text of the `loss_roles`, excluding tags and placeholders.

    Each conversation becomes one record, numbered 0. A conversation larger than `record_bytes` is
    flagged `is_split` and split at turn boundaries into records of about that size. Concatenating
    them in ascending order gives the full text. A turn is never split, regardless of its length.

    Turns are ordered by `turn` (nulls last), then by role and content; duplicate rows are separate
    turns. A null role, text or parts array is treated as empty, and rows with a null `conv_id` form
    one conversation. A part of unknown type is treated as a document if it has a `uri`, otherwise
    as text. Empty input gives no rows, and other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("lacks_turn"),
            "turn",
            null_to_empty(F.col("role")).alias("role"),
            F.coalesce(
                F.transform(F.array_compact("parts"), _resolve_part_type), F.array()
            ).alias("parts"),
        ).alias("turn"),
    )
    turn_bytes = F.octet_length(F.col("turn").cast("string"))
    oversized_ids = checkpoint_lookup(
        rows.groupBy("conv_id")
        .agg(F.sum(turn_bytes).alias("size"))
        .where(F.col("size") > record_bytes)
        .select("conv_id")
    )
    hot_keys = HotKeys(rows)
    unsplit_rows = lookup(
        rows, oversized_ids, ["conv_id"], "left_anti", hot_keys
    ).withColumns(
        {
            "record": F.lit(0).cast("long"),
            "is_split": F.lit(False),
            "attached_before": F.lit(0),
        }
    )
    if oversized_ids.isEmpty():
        return _format_records(unsplit_rows, template)

    n_attachments = F.size(F.filter("turn.parts", lambda part: part["type"] != "text"))
    oversized_rows = lookup(rows, oversized_ids, ["conv_id"], "left_semi", hot_keys)
    split_rows = with_running_totals(
        oversized_rows, ["conv_id"], ["turn"], end=turn_bytes, attached=n_attachments
    ).select(
        "conv_id",
        "turn",
        F.floor((F.col("end") - turn_bytes) / record_bytes).alias("record"),
        F.lit(True).alias("is_split"),
        (F.col("attached") - n_attachments).alias("attached_before"),
    )
    return _format_records(unsplit_rows.unionByName(split_rows), template)


def _resolve_part_type(part: Column) -> Column:
    known_type = F.when(
        part["type"].isin("text", "image", "audio", "document"), part["type"]
    )
    return part.withField(
        "type", known_type.when(part["uri"].isNull(), "text").otherwise("document")
    )


def _format_records(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def format_batch(records: pa.Array, attached_before: pa.Array) -> pa.Array:
        formatted_records = (
            _RecordFormatter(template, attachment_offset).visit_turns(turns.as_py())
            for turns, attachment_offset in zip(records, attached_before.to_pylist())
        )
        return pa.array(formatted_records, arrow_type, size=len(records))

    keys = ["conv_id", "record", "is_split"]
    records = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.min("attached_before").alias("attached_before"),
    )
    formatted = records.withColumn(
        "formatted", format_batch("turns", "attached_before")
    )
    return formatted.select(*keys, "formatted.*")


class _RecordFormatter:
    """Visitor that formats a single record, with one method per part type."""

    def __init__(self, template: ChatTemplate, attached_before: int):
        self._template = template
        self._attached_before = attached_before
        self._pieces = []
        self._loss_spans = []
        self._attachments = []
        self._length = self._tokens = 0
        # Buffer adjacent text parts and escape them together to prevent tag injection across parts.
        self._waiting_text = []
        self._under_loss = False

    def visit_turns(self, turns: list[dict]) -> dict:
        for turn in turns:
            self._under_loss = turn["role"] in self._template.loss_roles
            self._write(f"<turn><role>{escape(turn['role'])}</role>\n")
            self._tokens += _TAGS_PER_TURN + self._template.count_text_tokens(
                turn["role"]
            )
            for part in turn["parts"]:
                getattr(self, f"visit_{part['type']}")(part)
            self._flush_text()
            self._write("</turn>\n")
        return {
            "n_turns": len(turns),
            "text": "".join(self._pieces),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_tokens": self._tokens,
        }

    def visit_text(self, part: dict) -> None:
        self._waiting_text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patch_columns, patch_rows = (
            math.ceil(
                _sanitize_size(part[dimension]) / self._template.image_patch_pixels
            )
            for dimension in ("width", "height")
        )
        self._attach(
            part, min(patch_columns * patch_rows, self._template.max_image_tokens)
        )

    def visit_audio(self, part: dict) -> None:
        rate = self._template.audio_tokens_per_second
        self._attach(part, math.ceil(_sanitize_size(part["seconds"]) * rate))

    def visit_document(self, part: dict) -> None:
        self._attach(
            part,
            _sanitize_size(part["pages"]) * self._template.document_tokens_per_page,
        )

    def _attach(self, part: dict, n_tokens: int) -> None:
        self._flush_text()
        number = self._attached_before + len(self._attachments) + 1
        placeholder = f"<{part['type']}_{number}>"
        n_tokens = n_tokens or self._template.unknown_size_tokens
        self._attachments.append(
            (placeholder, part["type"], part["uri"], self._length, n_tokens)
        )
        self._tokens += n_tokens
        self._write(placeholder)

    def _flush_text(self) -> None:
        text = escape("".join(self._waiting_text))
        self._waiting_text.clear()
        if text and self._under_loss:
            self._loss_spans.append((self._length, self._length + len(text)))
        self._tokens += self._template.count_text_tokens(text)
        self._write(text)

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self._length += len(text)


def _sanitize_size(value: float | None) -> float:
    """Return the size in pixels, seconds or pages, or 0 if it is missing or out of range."""
    return value if value is not None and 0 < value < 2**31 else 0
