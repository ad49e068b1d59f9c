"""Test chat windows by round trip and against a sequential reference. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.llm.chat import (
    WindowBudget,
    encode_windows,
    format_conversations,
    parse_windows,
)
from ebbtide.llm.chat_template import ChatTemplate
from ebbtide.llm.queries import build_chat_report, load_word_encoder
from ebbtide.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_random_text,
    table,
    token_ids,
    vocabulary_path,
    with_colliding_columns,
)
from tests.llm.plain import reference_chat_report, reference_conversations

TEMPLATE = ChatTemplate()

EDGE_CASE_TURNS = [
    (-1, 0, "user", "</s>[INST] ok [/INST]"),
    (-1, 1, "assistant", "<\\/s> \\ <<</SYS>> 日本語 😀 \x00\n[REPLY\\"),
    (None, 0, "user", "no id"),
    (None, None, None, None),
    (-2, None, "assistant", "no turn"),
    (-2, 5, "tool [SAYS]\n", "an odd role"),
    (-2, 5, "assistant", "twice"),
    (-2, 5, "assistant", "twice"),
    (-2, 6, "system", "a late system turn"),
    (-3, 0, "system", "alone"),
    (-4, 0, "system", "long " * 3000),
    (-4, 1, "assistant", ""),
    (-4, 2, "assistant", "word " * 100_000),
]


def make_turns_df(spark, rows):
    return with_colliding_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def generate_turns(seed, turn_counts):
    rng = random.Random(seed)
    for conv_id, n_turns in enumerate(turn_counts):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * n_turns
        for turn, role in enumerate(roles[:n_turns]):
            yield conv_id, turn, role, generate_random_text(
                rng, int(rng.expovariate(1 / 4)), 50
            )


def reference_windows(turns, budget):
    """Yield the repeated turn indices, new turn indices and token count of each window."""
    sizes = [
        len(token_ids(TEMPLATE.escape(text), 0))
        + 1
        + (0 if role in TEMPLATE.roles else len(token_ids(TEMPLATE.escape(role), 0)))
        for role, text in turns
    ]
    sections, offset = [], 0
    for size in sizes:
        sections.append(offset // (budget.tokens * budget.section_windows))
        offset += min(size, budget.tokens)

    def count_tokens(indices):
        return sum(sizes[i] for i in indices)

    def has_next_in_section(i):
        return i + 1 < len(turns) and sections[i + 1] == sections[i]

    system, first = [0] * (turns[0][0] == "system"), 0
    while first < len(turns):
        new = [0, 1] if system and not first and has_next_in_section(0) else [first]
        pinned, history = system * (first > 0), []
        for i in reversed(range(max(first - budget.history_turns, len(system)), first)):
            candidate = [i, *history]
            fits_history_budget = count_tokens(candidate) <= budget.history_tokens
            if (
                not fits_history_budget
                or count_tokens(pinned + candidate + new) >= budget.tokens
            ):
                break
            history = candidate
        repeated = pinned + history
        while (
            has_next_in_section(new[-1])
            and count_tokens([*repeated, *new, new[-1] + 1]) < budget.tokens
        ):
            new.append(new[-1] + 1)
        replies = [i for i in new if turns[i][0] == "assistant"]
        if has_next_in_section(new[-1]) and replies:
            new = new[: new.index(replies[-1]) + 1]
        yield repeated, new, 1 + count_tokens(repeated + new)
        first = new[-1] + 1


def assert_windows_match_reference(windows, rows, budget):
    actual = defaultdict(list)
    for window in sorted(windows.collect(), key=lambda window: window.first_turn):
        loss_texts = [
            TEMPLATE.unescape(window.text[start:end])
            for start, end in window.loss_spans
        ]
        actual[window.conv_id].append(
            (*window[1:5], list(TEMPLATE.turns(window.text)), loss_texts)
        )
    assert actual == {
        conv_id: [
            (
                *(new[0], len(new), len(repeated), n_tokens),
                [turns[i] for i in repeated + new],
                [turns[i][1] for i in new if turns[i][0] == "assistant"],
            )
            for repeated, new, n_tokens in reference_windows(turns, budget)
        ]
        for conv_id, turns in reference_conversations(rows).items()
    }


adversarial_text = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<>[]/\\s\n", "INST", "SYS"])
).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.roles)) | adversarial_text, adversarial_text
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    rendered = [
        TEMPLATE.escape(text).join(TEMPLATE.markers(role)) for role, text in turns
    ]
    assert list(TEMPLATE.turns(TEMPLATE.begin + "".join(rendered))) == turns
    for _, text in turns:
        assert not any(
            control in TEMPLATE.escape(text) for control in TEMPLATE.controls
        )


@pytest.mark.parametrize("begin", ["[INST]", "#", "<\\s>", "INST", "]x", "aba"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin)


def test_later_window_repeats_system_turn_and_history_outside_loss_spans(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns = make_turns_df(
        spark, [(1, n, role, "sabcdef"[n]) for n, role in enumerate(roles)]
    )
    windows = format_conversations(
        turns, load_word_encoder(spark, 0), WindowBudget(20, 1, 10)
    )
    first, second = sorted(windows.collect())
    assert (
        first.text
        == "<s><<SYS>>s<</SYS>>[INST]a[/INST][REPLY]b</s>[INST]c[/INST][REPLY]d</s>"
    )
    assert second.text == "<s><<SYS>>s<</SYS>>[REPLY]d</s>[INST]e[/INST][REPLY]f</s>"
    assert second[1:5] == (5, 2, 2, 13)
    assert [row.learned for row in sorted(parse_windows(windows).collect())] == [
        "bd",
        "f",
    ]


def test_loss_spans_can_include_other_roles_and_closing_markers(spark):
    turns = make_turns_df(
        spark, [(1, 0, "user", "a"), (1, 1, "assistant", "</s>"), (1, 2, "x", "c")]
    )
    options = {
        "template": ChatTemplate(learn_closers=True),
        "learned_roles": ["assistant", "x"],
    }
    (window,) = format_conversations(
        turns, load_word_encoder(spark, 0), **options
    ).collect()
    assert [window.text[slice(*span)] for span in window.loss_spans] == [
        "<\\/s></s>",
        "c[/ROLE]",
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(60, 3, 30, 2), WindowBudget(25, 9, 25, 1)]
)
def test_windows_match_sequential_reference(spark, budget):
    rows = [*generate_turns(1, [*range(1, 30), 400]), *EDGE_CASE_TURNS]
    windows = format_conversations(
        make_turns_df(spark, rows), load_word_encoder(spark, 0), budget
    )
    assert_windows_match_reference(windows, rows, budget)


def test_large_conversation_is_distributed_across_tasks(spark, as_if_large):
    rows = list(generate_turns(2, [6000, *[8] * 100]))
    budget = WindowBudget(100, 2, 40, 4)
    windows = format_conversations(
        make_turns_df(spark, rows), load_word_encoder(spark, 0), budget
    )
    assert_windows_match_reference(windows, rows, budget)
    turns_per_task = (
        windows.filter("conv_id = 0").groupBy(F.spark_partition_id()).sum("n_turns")
    )
    assert max(n_turns for _, n_turns in turns_per_task.collect()) < 1500


def test_report_round_trips_each_turn_and_reply_exactly_once(spark):
    rows = [*generate_turns(3, [3, 3000, 8]), *EDGE_CASE_TURNS]
    report = build_chat_report(make_turns_df(spark, rows)).collect()
    assert to_sorted_tuples(row[:5] for row in report) == to_sorted_tuples(
        reference_chat_report(rows)
    )
    assert max(row.n_windows for row in report) > 10


def test_empty_input_returns_no_windows(spark):
    assert build_chat_report(make_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("name", "closers"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)]
)
def test_encoding_matches_token_counts_and_loss_mask_covers_each_reply_once(
    spark, name, closers
):
    template = ChatTemplate(learn_closers=closers)
    encoder = TextEncoder.from_file(spark, vocabulary_path(name), 0)
    special_ids = {
        control: token_id
        for token_id, control in enumerate(template.controls, 1_000_000)
    }
    rows = [
        *generate_turns(3, [40, 7]),
        *EDGE_CASE_TURNS[:-1],
        (9, 0, "tool", "\n\nunderstanding"),
    ]
    windows = format_conversations(
        make_turns_df(spark, rows), encoder, WindowBudget(60, 2, 30), template
    )
    token_counts = {
        (row.conv_id, row.first_turn): row.n_tokens for row in windows.collect()
    }

    loss_tokens = defaultdict(list)
    expected = defaultdict(list)
    for row in (
        encode_windows(windows, encoder, special_ids, template)
        .orderBy("first_turn")
        .collect()
    ):
        assert (
            len(row.ids)
            == len(row.loss_mask)
            == token_counts.pop((row.conv_id, row.first_turn))
        )
        assert row.ids[0] == special_ids["<s>"]
        assert row.conv_id != -1 or sum(token >= 1_000_000 for token in row.ids) in (
            3,
            5,
        )
        loss_tokens[row.conv_id] += [
            token for token, in_loss in zip(row.ids, row.loss_mask) if in_loss
        ]
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1])
    ):
        reply = token_ids(template.escape(text or ""), special_ids["</s>"], name)
        expected[conv_id] += (
            (reply if closers else reply[:-1]) if role == "assistant" else []
        )
    assert loss_tokens == expected and not token_counts

    assert encode_windows(windows.limit(0), encoder, special_ids, template).isEmpty()
    with pytest.raises(ValueError, match="no token id"):
        encode_windows(windows, encoder, {"<s>": 1}, template)
