"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tripclock.llm.chat import (
    TAGS,
    ChatTemplate,
    Escaper,
    format_conversations,
    parse_tagged_turns,
)
from tripclock.llm.template_compiler import walk
from tripclock.llm.template_syntax import TemplateError
from tripclock.operators.frames import create_small_frame

EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*TAGS.values(), *"\\<\n🚕", "/turn>", "{{ x }}"])
).map("".join)
NUMBERED_TEMPLATE = """{% set mark = '#' %}[
{%- for m in messages %}{{ mark }}{{ loop.index }}/{{ loop.length }}
{%- generation %}{{ m.content }}{% endgeneration %}{{ '.' if loop.last else ',' }}
{%- endfor %}]"""


def make_turns_df(spark, rows):
    return create_small_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


@pytest.mark.parametrize(
    "source, expected",
    [
        ("{{ 1 + 7 % 4 - -2 }} {{ 'a' ~ 1 ~ none }}", "6 a1"),
        ("{{ not 1 == 2 and 'x' or 'y' }}{{ 0 and missing.field < 1 }}", "x0"),
        ("{{ ' ab ' | trim | upper | replace('B', \"}}\\n\") }}", "A}}\n"),
        (
            "{% if 3 in [1, 2] %}a{% elif 'x' not  in 'abc' %}b{% else %}c{% endif %}",
            "b",
        ),
        ("a {#- note -#} b {{- ' ' -}} c", "ab c"),
        (
            "{% set n = 1 %}{% for n in [5, 6] %}{{ n }}{{ loop.first }}{% endfor %}{{ n }}",
            "5True6False1",
        ),
        ("{{ missing | default([1, 'é'][-1]) | tojson }}", '"é"'),
        ("{{ ''.__class__ }}{{ __import__ }}{{ [].append }}", ""),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert ChatTemplate(source + EMPTY_LOOP_TEMPLATE).render([]) == (expected, [])


@pytest.mark.parametrize(
    "source",
    [
        "{{ f() }}",
        "{{ x | eval }}",
        "{% include 'x' %}",
        "{% if x %}",
        "{{ 'open }}",
        "{{ }}",
        "{# x",
    ]
    + [
        "{% endfor %}",
        "{{ messages | length }}",
        "{% set fixed = 2 %}",
        "{{" + "(" * 999 + "}}",
    ],
)
def test_rejects_malformed_and_forbidden_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(EMPTY_LOOP_TEMPLATE + source, {"fixed": 1})


def test_constant_folding():
    source = (
        "{{ begin | upper }}-{% if short %}{{ 1 + 1 }}{% else %}{{ x }}{% endif %}"
        + EMPTY_LOOP_TEMPLATE
    )
    prefix, _ = ChatTemplate(source, {"begin": "go", "short": True}).tree.children
    assert [(node.kind, node.value) for node in walk(prefix)] == [
        ("write", None),
        ("constant", "GO-2"),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_turns_and_loss_spans_round_trip_with_adversarial_text(turns):
    messages = [{"role": role, "content": text} for role, text in turns]
    formatted, spans = ChatTemplate.tagged().render(messages)
    assert list(parse_tagged_turns(formatted)) == turns
    assert [formatted.count(tag) for tag in TAGS.values()] == [len(turns)] * 3
    loss_texts = [Escaper.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    rows = [
        (1, turn, "user", f"{n:03}")
        for n, turn in enumerate([*range(-9, 30), *[30] * 20, None])
    ]
    template = ChatTemplate(NUMBERED_TEMPLATE)
    parts = sorted(
        format_conversations(
            make_turns_df(spark, rows), template, part_turns=8
        ).collect()
    )
    full_text, _ = template.render([{"content": row[3]} for row in rows])
    assert "".join(part.formatted for part in parts) == full_text
    assert max(len(part.loss_spans) for part in parts) == 8 and not parts[0].is_whole
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [row[3] for row in rows]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    long_text = "</turn>" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "user", ""),
    ]
    df = with_conflicting_columns(
        make_turns_df(spark, rows), "message", "n_turns", "count"
    )
    actual = {
        row.conv_id: list(parse_tagged_turns(row.formatted))
        for row in format_conversations(df).collect()
    }
    assert actual == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("assistant", long_text), ("user", "")],
    }
    assert format_conversations(make_turns_df(spark, [])).collect() == []
