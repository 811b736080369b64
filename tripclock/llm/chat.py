"""Format conversations with a compiled chat template that also marks the training loss spans.

A template is compiled once and its closures are serialised to the tasks. It has a single loop over
``messages`` with independent iterations, so a very long conversation is rendered in chunks across
several tasks. Concatenating the chunks gives exactly the full rendering.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.execution import checkpoint_and_free_shuffles
from tripclock.llm.template_compiler import (
    FUNCTIONS,
    Output,
    as_text,
    fold_constants,
    compile_node,
    run_loop,
    walk,
)
from tripclock.llm.template_syntax import Node, TemplateError, parse
from tripclock.operators.joins import Lookup

TAGS = {"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"}

TAGGED_TURNS = """
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape ~ text_start }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant' ~ text_start }}{% endif -%}
"""

_MESSAGES = Node("name", "messages")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct(
    {"formatted": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)}
)


class Escaper:
    """Reversibly escapes control strings by inserting a backslash after their first character."""

    def __init__(self, control_strings: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )
        prefix_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_strings
        )
        self._risky = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, value: Any) -> str:
        return self._risky.sub(r"\g<0>\\", as_text(value))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatTemplate:
    """A compiled chat template; see ``template_syntax`` for the template language.

    Each message has ``role`` and ``content``. ``constants`` are folded at compile time, and the
    ``escape`` filter escapes the ``control_strings``. ``messages`` must appear exactly once, in a
    top-level loop; the ``loop`` variable exposes each message's position.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        control_strings: Sequence[str] = (),
    ):
        functions = {**FUNCTIONS, "escape": Escaper(control_strings).escape}
        self.tree = fold_constants(parse(source), constants or {}, functions)
        top_level_nodes = self.tree.children
        loop_indices = [
            index
            for index, node in enumerate(top_level_nodes)
            if node.kind == "for" and node.children[0] == _MESSAGES
        ]
        if len(loop_indices) != 1 or list(walk(self.tree)).count(_MESSAGES) != 1:
            raise TemplateError(
                "A template must use 'messages' once, in a loop at its top level"
            )
        (loop_index,) = loop_indices
        self._variable = top_level_nodes[loop_index].value
        self._opening = compile_node(
            Node("block", None, top_level_nodes[:loop_index]), functions
        )
        self._each = compile_node(top_level_nodes[loop_index].children[1], functions)
        self._closing = compile_node(
            Node("block", None, top_level_nodes[loop_index + 1 :]), functions
        )

    @classmethod
    def tagged(cls, add_generation_prompt: bool = False) -> "ChatTemplate":
        """Build a template that renders one ``<turn>role<text>content</turn>`` line per turn.

        The output can be parsed with ``parse_tagged_turns``.
        """
        constants = TAGS | {"add_generation_prompt": add_generation_prompt}
        return cls(TAGGED_TURNS, constants, list(TAGS.values()))

    def render(
        self, messages: list[dict], offset: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and loss spans of a conversation, or of its chunk at ``offset``."""
        total = len(messages) if total is None else total
        scope, out = {}, Output()
        self._opening(scope, Output() if offset else out)
        run_loop(self._variable, messages, self._each, scope, out, offset, total)
        if offset + len(messages) == total:
            self._closing(scope, out)
        return "".join(out.parts), out.spans


def parse_tagged_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn rendered by the tagged template."""
    for turn in formatted.split(TAGS["turn_end"] + "\n")[:-1]:
        role, text = turn.removeprefix(TAGS["turn_start"]).split(TAGS["text_start"])
        yield Escaper.unescape(role), Escaper.unescape(text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate | None = None, part_turns: int = 1024
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Returns ``conv_id``, ``n_turns``, ``first_turn``, ``is_whole``, ``formatted`` and
    ``loss_spans``, the code point ranges of ``formatted`` inside generation blocks. Each
    conversation produces one row unless it has more than ``part_turns`` messages, in which case it
    is split into chunks by turn number range. To reassemble it, concatenate the chunks ordered by
    ``first_turn``, the number of preceding messages.

    Messages are ordered by turn, nulls last, with ties broken by role and text. Duplicate rows are
    all rendered. A null role or text becomes an empty string, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no rows.
    """
    template = template or ChatTemplate.tagged()
    turns_df = turns_df.select("conv_id", "turn", "role", "text")
    oversized_df = checkpoint_and_free_shuffles(
        turns_df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    turns_df = Lookup.of(oversized_df, ["conv_id"]).attach(turns_df)
    bucket_number = F.when(F.isnotnull("count"), F.expr(f"turn DIV {part_turns:d}"))
    # Struct equality is null-safe, so the window, aggregation and join can share one shuffle.
    bucket_key = F.struct("conv_id", bucket_number.alias("number"))
    role, content = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    message = F.struct(role.alias("role"), content.alias("content"))
    messages_df = turns_df.select(
        bucket_key.alias("stretch"), "turn", message.alias("message")
    )

    conversation_window = Window.partitionBy("stretch.conv_id")
    cumulative_window = conversation_window.orderBy(F.asc_nulls_last("stretch.number"))
    offsets_df = (
        messages_df.groupBy("stretch")
        .count()
        .select(
            "stretch",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("earlier"),
            F.sum("count").over(conversation_window).alias("n_turns"),
        )
    )
    bucket_window = Window.partitionBy("stretch").orderBy(
        F.asc_nulls_last("turn"), "message"
    )
    sorted_messages = F.sort_array(F.collect_list(F.struct("place", "message")))[
        "message"
    ]
    chunks_df = (
        messages_df.withColumn("place", F.row_number().over(bucket_window) - 1)
        .groupBy("stretch", F.floor(F.col("place") / part_turns))
        .agg(F.min("place").alias("place"), sorted_messages.alias("messages"))
        .join(offsets_df, "stretch")
        .withColumn("first_turn", F.col("earlier") + F.col("place"))
    )

    def render_batch(
        messages: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        rows = zip(messages, offsets.to_pylist(), totals.to_pylist(), strict=True)
        return pa.array(
            [
                template.render(chunk.as_py(), *render_args)
                for chunk, *render_args in rows
            ],
            _RENDERED_TYPE,
        )

    result_type = (
        "struct<formatted: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    rendered = F.arrow_udf(render_batch, result_type)(
        "messages", "first_turn", "n_turns"
    )
    return chunks_df.select(
        "stretch.conv_id",
        "n_turns",
        "first_turn",
        (F.col("n_turns") <= part_turns).alias("is_whole"),
        *(rendered[name].alias(name) for name in _RENDERED_TYPE.names),
    )
