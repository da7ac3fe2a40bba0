"""Tests for sequence packing against the reference tokenizer and a window-by-window round-robin simulation."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelftally.llm import packing, recipe, tokens
from shelftally.llm.packing import assemble_sequences, pack_documents
from shelftally.llm.round_robin import RoundRobin, SharedQueue
from shelftally.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import make_df, generate_text, table


def assert_packed(pieces: list, docs: list[dict], window_size: int) -> None:
    """Assert that the pieces cover every token exactly once, leave no gaps, and fill every sequence except the last."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs], add_special_tokens=False
    )
    token_ids, uncovered = {}, defaultdict(int)
    for doc, encoding in zip(docs, encodings):
        key = doc["doc_id"], len(encoding) + 1
        token_ids[key] = np.array([*encoding.ids, recipe.EOS_TOKEN_ID], "<u4")
        uncovered[key] += np.ones(len(token_ids[key]), int)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        key = (piece.doc_id, piece.doc_tokens)
        span = slice(piece.start, piece.start + piece.length)
        assert piece.length > 0 and piece.ids_crc32 == crc32(token_ids[key][span])
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        uncovered[key][span] -= 1
    assert not any(counts.any() for counts in uncovered.values())
    assert (
        all(
            sequence_lengths[i] == window_size for i in range(len(sequence_lengths) - 1)
        )
        and sequence_lengths[len(sequence_lengths) - 1] <= window_size
    )


def count_tokens_per_window(
    totals: list[int], weights: list[float], window_size: int
) -> np.ndarray:
    """Return a matrix of token counts with one row per window and one column per queue."""
    plan = RoundRobin.plan(totals, weights, window_size)
    queues = np.flatnonzero(totals)
    pieces = plan.cut(queues, np.zeros_like(queues), np.array(totals)[queues])
    token_counts = np.zeros((plan.window_count, len(totals)), int)
    token_counts[pieces.window, queues[pieces.span]] = pieces.length
    assert (
        pieces.offset
        == (token_counts.cumsum(axis=1) - token_counts)[
            pieces.window, queues[pieces.span]
        ]
    ).all()
    return token_counts


def test_closed_form_schedule_matches_simulation():
    weights, window_size = [37, 2, 20, 5], 100
    deficits = [Fraction(0)] * len(weights)
    for token_counts in count_tokens_per_window([100_000] * 4, weights, window_size)[
        :500
    ]:
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(window_size * weight, sum(weights))
            assert token_counts[queue] == sum(deficits[: queue + 1]) // 1
            deficits[queue] -= int(token_counts[queue])
            assert abs(deficits[queue]) < 1


def test_windows_stay_full_as_queues_are_exhausted():
    rng = random.Random(3)
    for _ in range(60):
        totals = [
            1,
            *(
                rng.choice([0, 1, rng.randint(1, 3000)])
                for _ in range(rng.randint(0, 8))
            ),
        ]
        weights = [rng.choice([0, 1e-9, 1, rng.random()]) for _ in totals]
        token_counts = count_tokens_per_window(
            totals, weights, window_size := rng.randint(len(totals), 70)
        )
        assert token_counts.sum(axis=0).tolist() == totals
        assert (
            token_counts.sum(axis=1)[:-1] == window_size
        ).all() and 0 < token_counts[-1].sum() <= window_size


def test_trillion_token_plan_supports_random_access():
    totals = [31 * 10**12, 7 * 10**12 + 1, 10**12 + 5]
    plan = RoundRobin.plan(totals, totals, 2048)
    assert plan.window_count == -(-sum(totals) // 2048)
    pieces = plan.cut(np.array([1]), np.array([5 * 10**12]), np.array([4000]))
    assert set(pieces.length[1:-1]) == {367, 368} and pieces.length.sum() == 4000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    rng = random.Random(2)
    alphabet = [
        *"abABÉßµΣς'sİ1..,!$é\u0301 \t\n\v\f\r\x1c\x85\xa0\u2028\0🔥",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = Encoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for _ in range(5):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(100)
        ]
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(texts, 1).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]


def test_token_ids_match_reference_for_latin1_words_of_any_length():
    rng = random.Random(3)
    letters = [letter for letter in map(chr, range(256)) if letter.isalpha()]
    words = [
        *letters,
        *(
            "".join(rng.choices(letters, k=length))
            for length in [*range(1, 40), 3000] * 20
        ),
    ]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    path = resolve_tokenizer_path(recipe.TOKENIZER_FILE)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in texts:
        actual = np.frombuffer(encoder.encode([text], 1)[0].as_py(), encoder.id_type)
        assert actual.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_every_window_matches_target_mixture_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "MOST_BROADCAST_STARTS", 0)
    sources = ("web", "web", "books", None, "rest")
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 50), None, sources[doc_id % 5])
        for doc_id in range(200)
    ]
    weights = {"web": 0.2, "books": 0.5, None: 0.3, "absent": 1}
    pieces_df = pack_documents(
        make_df(spark, rows).repartition(5),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
        1,
        64,
        weights,
    )
    pieces = recipe.with_checksums(pieces_df).collect()
    assert_packed(pieces, table("documents", rows).to_pylist(), 64)

    last_books_sequence = max(
        piece.sequence_id for piece in pieces if piece.source == "books"
    )
    for source in ("web", "books", None, "rest"):
        source_pieces = [piece for piece in pieces if piece.source == source]
        cumulative_tokens = np.bincount(
            [piece.sequence_id for piece in source_pieces],
            [piece.length for piece in source_pieces],
        ).cumsum()
        expected = np.arange(1, last_books_sequence + 1) * 64 * weights.get(source, 0)
        assert np.abs(cumulative_tokens[:last_books_sequence] - expected).max() <= 1.001

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=9).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    last_sequence = sequences[max(sequences)]
    assert np.frombuffer(last_sequence.ids, "<u4")[last_sequence.length :].tolist() == [
        9
    ] * (64 - last_sequence.length)


def test_small_sources_share_a_queue(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 9),
            None,
            "large" if doc_id % 3 == 0 else str(doc_id % 40),
        )
        for doc_id in range(150)
    ]
    pieces_df = pack_documents(
        make_df(spark, rows).repartition(3),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
        1,
        32,
        least_piece=8,
    )
    assert_packed(
        recipe.with_checksums(pieces_df).collect(),
        table("documents", rows).to_pylist(),
        32,
    )


def test_source_shares_are_preserved_with_many_sources(spark):
    rows = [
        (doc_id, generate_text(doc_id, 8), None, str(doc_id // 2))
        for doc_id in range(400)
    ] + [(400, generate_text(0, 2000), None, "books")]
    pieces_df = pack_documents(
        make_df(spark, rows).repartition(3),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
        1,
        256,
        least_piece=1,
    )
    pieces = recipe.with_checksums(pieces_df).collect()
    assert_packed(pieces, table("documents", rows).to_pylist(), 256)

    tokens_by_source = defaultdict(
        lambda: np.zeros(max(piece.sequence_id for piece in pieces) + 1)
    )
    for piece in pieces:
        tokens_by_source[piece.source][piece.sequence_id] += piece.length
    progress = sum(tokens_by_source.values()).cumsum() / sum(
        piece.length for piece in pieces
    )
    assert tokens_by_source["books"][:-1].all()
    assert (
        max(
            np.abs(counts.cumsum() - progress * counts.sum()).max()
            for counts in tokens_by_source.values()
        )
        < 5
    )


def test_fractional_token_quanta_carry_over_between_windows():
    totals = [900_000, 40, 7, 0, 300, 124_000, 90]
    token_counts = count_tokens_per_window(totals, totals, 512)
    expected = np.outer(token_counts.sum(axis=1).cumsum(), totals) / sum(totals)
    assert (
        token_counts.sum(axis=0).tolist() == totals
        and np.abs(token_counts.cumsum(axis=0) - expected).max() < 5
    )


@pytest.mark.parametrize(
    "sources, least_turn", [(1, 64), (3, 5000), (40, 7), (5000, 64)]
)
def test_shared_queue_schedules_small_sources_in_full_turns(sources, least_turn):
    sizes = np.random.default_rng(sources).integers(1, 1500, sources)
    totals = [int(sizes.sum()) // 2, int(sizes.sum())]
    source_bounds = np.column_stack([sizes.cumsum() - sizes, sizes.cumsum()])
    plan = RoundRobin.plan(totals, totals, 2048)
    pieces = SharedQueue(plan, 1, totals[1], least_turn).cut(
        source_bounds, np.zeros_like(sizes), sizes
    )
    assert len(pieces.span) <= sources + plan.window_count * (2048 / least_turn + 1)
    assert sources < 40 or np.median(pieces.length) >= least_turn

    cumulative_tokens = pieces.start + pieces.length
    assert (
        source_bounds[pieces.span, 0] + cumulative_tokens == pieces.length.cumsum()
    ).all()
    slot_start, _, slot_offset = plan.slot(np.ones_like(pieces.window), pieces.window)
    queue_position = slot_start + pieces.offset - slot_offset
    assert np.array_equal(
        np.sort(queue_position),
        np.sort(np.append(queue_position + pieces.length, 0))[:-1],
    )
    expected = (queue_position + pieces.length) * sizes[pieces.span] / totals[1]
    assert np.abs(cumulative_tokens - expected).max() <= least_turn * max(
        (totals[1] // least_turn).bit_length(), 1
    )
