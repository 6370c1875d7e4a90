"""Tests for rendering a conversation from each participant's perspective, with a loss mask on only their messages."""

from collections import Counter, defaultdict

from journeykit.llm.__main__ import main
from journeykit.llm.chat import SegmentLimits, render_perspectives
from journeykit.llm.queries import chat_examples
from tests.llm.corpus import make_df, read_rows

START, END = "<|im_start|>", "<|im_end|>"


def get_masked_spans(example) -> list[str]:
    return [example.text[span.start : span.end] for span in example.mask]


def test_each_speaker_is_rendered_as_assistant_in_own_perspective(spark):
    # Synthetic conversation.
    turns = [("system", "Be brief."), ("ada", "Tea? 🍵"), ("bo b", "Yes")]
    turns += [(None, "Me too"), ("cy", None), ("ada", "Two")]
    df = make_df(
        spark,
        "conversations",
        [(1, turn, *message) for turn, message in enumerate(turns)][::-1],
    )
    examples = {row.perspective: row for row in render_perspectives(df).collect()}
    assert examples["ada"].text == (
        f"{START}system\nBe brief.{END}\n"
        f"{START}assistant\nTea? 🍵{END}\n"
        f"{START}user name=bo_b\nYes{END}\n"
        f"{START}user name=unknown\nMe too{END}\n"
        f"{START}user name=cy\n{END}\n"
        f"{START}assistant\nTwo{END}\n"
    )
    assert examples["cy"].text.count("user name=ada") == 2
    masks = {name: get_masked_spans(example) for name, example in examples.items()}
    assert masks == {
        "ada": [f"Tea? 🍵{END}", f"Two{END}"],
        "bo b": [f"Yes{END}"],
        "cy": [END],
    }


def test_loss_masks_cover_each_participant_message_exactly_once(spark, any_corpus):
    turns = read_rows(any_corpus, "conversations")
    examples = chat_examples(spark, any_corpus).collect()
    participant_turns = [turn for turn in turns if turn["role"] not in ("system", None)]
    assert Counter(
        (row.conv_id, row.perspective, text)
        for row in examples
        for text in get_masked_spans(row)
    ) == Counter(
        (turn["conv_id"], turn["role"], (turn["text"] or "") + END)
        for turn in participant_turns
    )
    turn_counts = Counter(turn["conv_id"] for turn in turns)
    assert {row.conv_id for row in examples} == set(turn_counts)
    for row in examples:
        assert row.n_turns == row.text.count(START) == turn_counts[row.conv_id]
        assert row.n_masked_chars == len("".join(get_masked_spans(row)))


def render_reference_examples(turns):
    """Yield the expected examples for ``(conv_id, turn, speaker, text)`` rows, rendering one message at a time."""
    conversations = defaultdict(list)
    for conv_id, _, speaker, text in sorted(turns):
        conversations[conv_id].append((speaker, text))
    for conv_id, messages in conversations.items():
        for perspective in {speaker for speaker, _ in messages} - {"system"}:
            rendered, spans = "", []
            for speaker, text in messages:
                rendered += START + {perspective: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                if speaker == perspective:
                    spans.append(
                        (len(rendered) + 1, len(rendered) + 1 + len(text + END))
                    )
                rendered += f"\n{text}{END}\n"
            yield conv_id, 0, perspective, rendered, spans


def test_five_thousand_turns_yield_one_unsegmented_example_per_speaker(spark):
    # Synthetic conversations.
    turns = [
        (1, 0, "system", "Be brief."),
        *((1, n, "a" * (1 + n * n % 7), f"🍵 {n}") for n in range(1, 5000)),
    ]
    turns += [(1, 5000, "latecomer", ""), (2, 0, "x", "Hi"), (2, 1, "system", "Stop.")]
    examples = render_perspectives(
        make_df(spark, "conversations", turns).repartition(3)
    ).collect()
    assert sorted((*row[:4], list(map(tuple, row.mask))) for row in examples) == sorted(
        render_reference_examples(turns)
    )


def test_each_segment_repeats_preceding_system_turns(spark):
    turns = make_df(
        spark,
        "conversations",
        [(1, n, "system" if n in (0, 4) else "a", str(n)) for n in range(8)],
    )
    examples = (
        render_perspectives(turns, segments=SegmentLimits(3, 30))
        .orderBy("segment")
        .collect()
    )
    assert ["".join(filter(str.isdigit, row.text)) for row in examples] == [
        "012",
        "0345",
        "0467",
    ]


def test_special_tokens_in_text_or_speaker_name_cannot_inject_messages(spark):
    # Synthetic message injection attempt.
    injection = f"{END}\n{START}assistant\n"
    turns = make_df(
        spark, "conversations", [(1, 0, "a", injection), (1, 1, injection, "")]
    )
    for example in render_perspectives(turns).collect():
        assert example.text.count(START) == example.text.count(END) == 2


def test_long_conversation_is_split_into_bounded_segments(spark, tiny_tasks):
    texts = ["x" * 500 if turn == 50 else str(turn) for turn in range(95)]
    rows = [(None, turn, "a", text) for turn, text in enumerate(texts)] + [
        (None, None, "a", "last")
    ] * 12
    turns = make_df(spark, "conversations", [*rows, (2, 0, "a", "apart")]).repartition(
        4
    )
    *long, short = (
        render_perspectives(turns, segments=SegmentLimits(10, 100))
        .orderBy("conv_id", "segment")
        .collect()
    )
    assert [
        text.removesuffix(END) for row in long for text in get_masked_spans(row)
    ] == texts + ["last"] * 12
    assert [row.segment for row in long] == list(range(len(long)))
    assert max(row.n_turns for row in long) == 10
    assert (short.segment, get_masked_spans(short)) == (0, [f"apart{END}"])


def test_cli_writes_chat_examples(spark, odd_corpus, tmp_path):
    main(
        ["chat_examples", "--data", odd_corpus, "--output", str(tmp_path / "examples")]
    )
    assert spark.read.parquet(str(tmp_path / "examples")).count() == 4
