"""Format conversations for training with a compiled chat template, and audit the output.

Spark groups each conversation into parts of bounded length and computes each part's offset within
the conversation. The parts of an arbitrarily long conversation can therefore render in parallel,
and concatenating them in order gives the same result as a single pass over the template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    floor,
    isnull,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from learnflow.functions.rates import or_zero
from learnflow.llm.documents import with_join_hint, null_to_empty
from learnflow.llm.template_compiler import (
    RenderBuffer,
    compile_body,
    make_escaper,
    fold_constants,
    loop_state,
    unescape,
)
from learnflow.llm.template_syntax import For, TemplateError, Variable, parse_template
from learnflow.operators.running import preceding_rows_window
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised, materialise_with_metrics, release

pickle_module_by_value(__name__)

TURNS_PER_PART = 256

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


class ChatTemplate:
    """A compiled template made up of a prefix, one loop over ``messages``, and a suffix.

    Each message has a ``role`` and a ``content``. ``control_tokens`` are escaped so that messages
    cannot inject them, and ``constants`` are template variables with fixed values.

    Raises:
        TemplateError: If the source is not a valid template with this structure.
    """

    def __init__(
        self, source: str, control_tokens: Sequence[str], **constants: Any
    ) -> None:
        body = fold_constants(parse_template(source), constants)
        escape = make_escaper(control_tokens)
        loop_indices = [
            index
            for index, statement in enumerate(body)
            if isinstance(statement, For) and statement.items == Variable("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a chat template has one outermost loop over messages")
        (loop_index,) = loop_indices
        self._message = body[loop_index].name
        self._opening = compile_body(body[:loop_index], frozenset(), escape)
        self._turn = compile_body(
            body[loop_index].body, frozenset({self._message, "loop"}), escape
        )
        self._closing = compile_body(body[loop_index + 1 :], frozenset(), escape)

    def render(
        self, messages: Sequence[dict], offset: int, total: int
    ) -> dict[str, Any]:
        """Render ``text`` and ``loss_spans`` for the slice at ``offset`` of ``total`` messages."""
        buffer = RenderBuffer()
        if offset == 0:
            self._opening({}, buffer)
        for index, message in enumerate(messages, offset):
            self._turn(
                {self._message: message, "loop": loop_state(index, total)}, buffer
            )
        if offset + len(messages) == total:
            self._closing({}, buffer)
        return {"text": "".join(buffer.parts), "loss_spans": buffer.spans}


_TAGGED_TURNS_TEMPLATE = r"""
{%- for message in messages -%}
  {{ '<turn><role>' + message.role + '</role>\n' }}
  {%- if message.role == trained_role -%}
    {% generation %}{{ message.content }}{% endgeneration %}
  {%- else -%}
    {{ message.content }}
  {%- endif -%}
  {{ '</turn>\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
  {{ '<turn><role>' + trained_role + '</role>\n' }}
{%- endif -%}
"""
_TAGS = ("<turn>", "</turn>", "<role>", "</role>")
_TAGGED_TURN_PATTERN = re.compile(
    r"<turn><role>(.*?)</role>\n(.*?)</turn>\n", re.DOTALL
)


def build_tagged_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the standard template, which tags each turn and applies loss to assistant content."""
    return ChatTemplate(
        _TAGGED_TURNS_TEMPLATE,
        _TAGS,
        trained_role="assistant",
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``part``, ``n_parts``, ``text``, and ``loss_spans``
    (``start``, ``end``) as code point offsets into that text. A part holds at most
    ``turns_per_part`` turn numbers and at most that many rows, so a typical conversation fits in
    one part.

    A null role or text is treated as an empty string. Rows are ordered by turn (nulls last), then
    by role and text; duplicate rows are all rendered. Rows with a null ``conv_id`` form one
    conversation.
    """
    turn = col("turn")
    turn_bucket = floor(turn / turns_per_part).alias("stretch")
    split_id = expr("0L AS cut")
    # Use a struct for a null-safe join key: unlike plain keys, null struct fields compare equal.
    part_key = struct("conv_id", turn_bucket, split_id).alias("place")
    role = null_to_empty("role").alias("role")
    content = null_to_empty("text").alias("content")
    message = struct(isnull(turn), turn, struct(role, content).alias("message"))
    entries_df = turns_df.select(part_key, message.alias("entry"))
    grouped_entries = _split_oversized_parts(entries_df, turns_per_part).groupBy(
        "place"
    )

    conv_window = Window.partitionBy("place.conv_id")
    order = [asc_nulls_last("place.stretch"), asc("place.cut")]
    offsets_df = grouped_entries.count().select(
        "place",
        (row_number().over(conv_window.orderBy(*order)) - 1).alias("part"),
        count("*").over(conv_window).alias("n_parts"),
        or_zero(
            F.sum("count").over(preceding_rows_window(["place.conv_id"], *order))
        ).alias("before"),
        F.sum("count").over(conv_window).alias("total"),
    )
    parts_df = grouped_entries.agg(
        sort_array(collect_list("entry"))["message"].alias("messages")
    )

    @arrow_udf(from_arrow_schema(pa.schema(_RENDERED_TYPE)))
    def render(messages: pa.Array, offsets: pa.Array, totals: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (messages, offsets, totals))
        return pa.array(list(map(template.render, *columns)), _RENDERED_TYPE)

    rendered_col = render("messages", "before", "total")
    rendered_df = parts_df.join(offsets_df, "place").withColumn("out", rendered_col)
    return rendered_df.select("place.conv_id", "part", "n_parts", "out.*")


def compute_audit_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests for auditing output of ``build_tagged_template`` against its input.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` of the roles and texts parsed from the output,
    each followed by a line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the
    loss mask; and ``formatted_chars``. Hashing is sequential, so multi-part conversations are
    repartitioned by ``conv_id`` and streamed in order. Single-part conversations are not shuffled.
    """
    multipart_df = formatted_df.where("n_parts > 1").repartition("conv_id")
    ordered_df = formatted_df.where("n_parts = 1").union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
    typed_df = ordered_df.select(col("conv_id").cast("long"), "text", "loss_spans")
    return typed_df.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _split_oversized_parts(entries_df: DataFrame, max_rows: int) -> DataFrame:
    """Split oversized parts by assigning an increasing ``cut`` to each chunk of ``max_rows`` rows.

    Duplicate or null turn numbers can put any number of rows under one part key. Those rows are
    sorted globally. They are first given a unique tiebreaker and materialised, so that identical
    rows also spread across partitions and a retried task sees the same order.
    """
    counts_df = entries_df.groupBy("place").count().where(col("count") > max_rows)
    keys_df, (n_keys,) = materialise_with_metrics(counts_df, "count(*)")
    if not n_keys:
        return entries_df
    oversized_keys_df = with_join_hint(keys_df, n_keys)
    row_id = monotonically_increasing_id()
    oversized_df = materialised(
        entries_df.join(oversized_keys_df, "place", "left_semi").withColumn(
            "tie", row_id
        )
    )
    ranked_df = oversized_df.orderBy("place", "entry", "tie").withColumn("rank", row_id)
    part_key = (
        col("place").withField("cut", expr(f"rank div {max_rows}")).alias("place")
    )
    split_df = materialised(ranked_df.select(part_key, "entry"))
    release(oversized_df)
    return entries_df.join(oversized_keys_df, "place", "left_anti").union(split_df)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in _TAGGED_TURN_PATTERN.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))
