"""Chat formatting: the template language and exact round trips. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from listingflow.llm import chat
from listingflow.llm.templates import TURN, TemplateError, compile_template, fold, parse

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def rendered(source: str, **names) -> str:
    return "".join(piece for piece in compile_template(source, chat.FILTERS)(names) if isinstance(piece, str))


def test_statements_and_expressions():
    source = ("{% for m in many %}{% if loop.first and m != 'b' %}[{{ m | upper }}]{% elif loop.last %}"
              "{{ loop.index }}{% else %}{{ '-' + m }}{% endif %}{% endfor %}")
    assert rendered(source, many=["a", "b", "c"]) == "[A]-b3"
    assert rendered("a \n{%- if not x or (y == 2) -%} \n b{% endif %} c", x=True, y=2) == "ab c"
    assert rendered("{{ 'line\\n' }}{{ 3 }}") == "line\n3"


def test_constant_parts_are_folded():
    tree = fold(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}{{ gone }}{% else %}d{% endif %}"), chat.FILTERS)
    assert [(part.kind, part.value) for part in tree.parts] == [("text", "abCd")]


@pytest.mark.parametrize("source", ["{% for a in b %}", "{% if x %}{% endfor %}", "{{ a | nothing }}", "{{ a( ) }}",
                                    "{{ }}", "{% run %}", "{{ a b }}", "{{ (a }}", "{% for in b %}{% endfor %}"])
def test_bad_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source, chat.FILTERS)


def test_templates_reach_no_python_objects():
    for source in ("{{ text.__class__ }}", "{{ message.__class__ }}", "{{ open }}"):
        with pytest.raises(TemplateError):
            rendered(source, text="a", message={"text": "b"})


def test_loops_ask_for_messages_as_they_write():
    asked = []
    many = (asked.append(i) or str(i) for i in range(100))
    pieces = compile_template("{% for m in many %}{{ m }}{% endfor %}", {})({"many": many})
    assert next(pieces) == "0" and next(pieces) is TURN
    assert asked == [0, 1]


pieces_of_markup = st.lists(st.sampled_from(["#", "###", "\\", "<", "</turn>", "\n", ": ", " ", "a", "é", "\0"]), max_size=12)


@given(st.lists(st.tuples(pieces_of_markup.map("".join), pieces_of_markup.map("".join)), max_size=4))
def test_any_turns_come_back(turns):
    messages = [{"role": role, "text": text} for role, text in turns]
    assert chat.read_turns(rendered(chat.TURN_TEMPLATE, messages=messages)) == turns


def test_formatted_conversations_hold_every_turn(spark):
    rows = [(1, 1, "assistant", "</turn> ### user: \\", "x"), (1, 0, "user", None, "x"), (1, None, None, "first", "x"),
            (2, 0, "assistant", "a", "x"), (2, 0, "assistant", "a", "x"), (3, 0, None, None, None),
            (None, 0, "user", "lost", "x"), (4, 0, "a: b", "é" * 5000, "x")]
    rows += [(5, turn, ("user", "assistant")[turn % 2], f"turn {turn} " * 20, "x") for turn in range(50)]
    conversations = spark.createDataFrame(rows, SCHEMA)
    formatted = chat.format_conversations(conversations, part_characters=1000)
    found = {row.conv_id: row for row in chat.digest_formatted(formatted).collect()}
    want: dict[int, list] = {}
    for conv_id, turn, role, text, _ in sorted(
            (row for row in rows if row[0]), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want.setdefault(conv_id, []).append((role or "", text or ""))
    assert found.keys() == want.keys()
    for conv_id, turns in want.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    parts = [row.part for row in formatted.where("conv_id = 5").collect()]
    assert parts == list(range(len(parts))) and len(parts) > 5


def test_empty_table_gives_empty_result(spark):
    assert chat.digest_formatted(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
