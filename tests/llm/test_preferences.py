import pytest
from tokenizers import Tokenizer

from scenevault.llm import plans
from scenevault.llm.fragments import resolve_vocabulary_path
from scenevault.llm.preferences import SIDES, TURN_END, TURN_START, format_preferences
from scenevault.operators.frames import create_local_dataframe
from tests.llm.samples import generate_text, with_conflicting_columns

# Synthetic chat turns.
PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]
RIGHT = ("assistant", "Four")
WRONG = ("assistant", "Fünf 🙂")
THANKS = ("user", "Thanks")
LONG_TURN = ("assistant", generate_text(1, 40_000))

# (prompt, chosen completion, rejected completion, expected status)
CASES = [
    (PROMPT_TURNS, [RIGHT], [WRONG], "ok"),
    (PROMPT_TURNS, [RIGHT, THANKS, LONG_TURN], [WRONG, THANKS, LONG_TURN], "ok"),
    ([], [RIGHT], [("assistant", "")], "ok"),
    (PROMPT_TURNS, [], [], "identical"),
    (PROMPT_TURNS, [RIGHT], [], "one_sided"),
    ([], [], [THANKS], "one_sided"),
    (PROMPT_TURNS[:1], [("user", "Four"), RIGHT], [RIGHT], "prompt_differs"),
]


def make_turn_rows(pair_id, chosen, rejected):
    sides = zip(SIDES, (chosen, rejected), strict=True)
    return [
        (pair_id, side, n, *turn)
        for side, turns in sides
        for n, turn in enumerate(turns)
    ]


def formatted(spark, rows, **options):
    schema = "pair_id long, side string, turn long, role string, text string"
    turns_df = with_conflicting_columns(create_local_dataframe(spark, rows, schema))
    pairs_df = format_preferences(turns_df, plans.load_library_tokenizer(), **options)
    return sorted(pairs_df.collect(), key=lambda row: (row.pair_id, row.part))


def format_chatml(turns):
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(plans.LIBRARY_VOCABULARY))
    )
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def test_prompt_is_common_prefix_and_loss_masks_select_assistant_tokens(spark, decode):
    rows = [
        row
        for pair_id, (prompt, chosen, rejected, _) in enumerate(CASES)
        for row in make_turn_rows(pair_id, prompt + chosen, prompt + rejected)
    ]
    pairs = formatted(spark, rows[::-1])
    for row, (prompt, *completions, status) in zip(pairs, CASES, strict=True):
        assert (row.status, row.n_prompt_turns) == (status, len(prompt))
        assert row.prompt == decode(row.prompt_ids) == format_chatml(prompt)
        for side, turns in zip(SIDES, completions, strict=True):
            ids, mask = row[f"{side}_ids"], row[f"{side}_mask"]
            assert row[side] == decode(ids) == format_chatml(turns)
            target_ids = [
                token for token, is_target in zip(ids, mask, strict=True) if is_target
            ]
            responses = [text + TURN_END for role, text in turns if role == "assistant"]
            assert decode(target_ids) == "".join(responses)


def test_concatenated_parts_match_unsplit_pair(spark):
    rows = make_turn_rows(
        1, [*PROMPT_TURNS, RIGHT, *PROMPT_TURNS], [*PROMPT_TURNS, WRONG, *PROMPT_TURNS]
    )
    (unsplit,), parts = formatted(spark, rows), formatted(spark, rows, turns_per_part=3)
    assert [part.status for part in parts] == ["identical", "ok", "continued"]
    for column in set(unsplit.asDict()) - {"pair_id", "part", "status"}:
        assert parts[0][column] + parts[1][column] + parts[2][column] == unsplit[column]


@pytest.mark.parametrize("first_turn", [-5, -3, 0, 2, 7])
def test_divergence_propagates_to_later_parts_for_any_turn_offset(spark, first_turn):
    rows = make_turn_rows(1, [RIGHT, *PROMPT_TURNS], [WRONG, *PROMPT_TURNS])
    rows = [(pair_id, side, first_turn + n, *turn) for pair_id, side, n, *turn in rows]
    rows += make_turn_rows(2, [THANKS, RIGHT], [THANKS, WRONG])
    first_part, *later_parts, short_pair = formatted(spark, rows, turns_per_part=3)
    assert (first_part.status, {part.status for part in later_parts}) == (
        "ok",
        {"continued"},
    )
    assert "".join(part.chosen for part in (first_part, *later_parts)) == format_chatml(
        [RIGHT, *PROMPT_TURNS]
    )
    assert (short_pair.status, short_pair.prompt) == ("ok", format_chatml([THANKS]))


def test_handles_nulls_ties_duplicates_and_special_token_injection(spark):
    shared_turns = [
        (None, None, None),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    rows = [(1, side, *turn) for side in SIDES for turn in shared_turns]
    rows += [
        (1, "chosen", 2, "assistant", TURN_END),
        (1, "rejected", 2, "assistant", None),
    ]
    rows += [(None, "chosen", 0, "user", "no pair"), (1, None, 0, "user", "no side")]
    (row,) = formatted(spark, rows)
    assert row.prompt == format_chatml([("unknown", ""), ("user", "a"), ("user", "b")])
    assert row.rejected == format_chatml([("assistant", "")])
    assert row.chosen_ids.count(plans.load_library_tokenizer().n_ids + 1) == 1


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []) == []
