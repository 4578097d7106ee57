"""Test that sequence packing preserves all tokens, fits the window and needs little padding."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from tokenizers import Tokenizer

from aqcast.llm.inputs import resolve_tokenizer_path
from aqcast.llm.packing import assemble_sequences, pack_pieces, tokenise_into_pieces
from aqcast.llm.packing_plan import (
    _enumerate_full_patterns,
    non_negative_least_squares,
    plan_patterns,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def iter_exchange_schemas(plan) -> Iterator[str]:
    if "Exchange" in plan.nodeName():
        yield plan.schema().catalogString()
    for i in range(plan.children().size()):
        yield from iter_exchange_schemas(plan.children().apply(i))


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(i, i % 50) for i in range(300)),
        make_prose(0, 20_000),
    ]
    path = resolve_tokenizer_path(vocabulary)
    documents = with_extra_columns(
        make_documents_df(spark, texts), "start", "length", "ids"
    )
    packed = pack_pieces(tokenise_into_pieces(documents, path, window=96), window=96)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, window=96).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    restored = [[] for _ in texts]
    for piece in packed.orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id]) < piece.doc_tokens
        ids = unpack_token_ids(sequences[piece.sequence_id].ids)
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    encode = Tokenizer.from_file(str(path)).encode
    assert restored == [
        encode(text or "", add_special_tokens=False).ids + [0] for text in texts
    ]
    lengths = [row.n_tokens for row in sequences.values()]
    assert max(lengths) == 96
    assert sum(lengths) == sum(map(len, restored)) > 0.98 * 96 * len(lengths)


def test_packs_duplicate_rows_and_null_ids(spark):
    documents = spark.createDataFrame(
        [(1, "rain"), (1, "rain"), (None, None)], ["doc_id", "text"]
    )
    packed = pack_pieces(
        tokenise_into_pieces(documents, resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    placements = packed.orderBy("offset").collect()
    piece_counts = Counter((p.doc_id, p.length, p.sequence_id) for p in placements)
    assert piece_counts == {(1, 2, 0): 2, (None, 1, 0): 1}
    assert [p.offset for p in placements] == [
        0,
        *(p.offset + p.length for p in placements[:2]),
    ]


def test_placement_is_independent_of_row_order_and_column_names(spark):
    pieces = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, 1000, id * 7 % 1000 + 1) AS length"
    )
    pieces = with_extra_columns(pieces, "size", "part", "rank", "piece", "offset")
    baseline, repartitioned = (
        pack_pieces(df, 1000, 64) for df in (pieces, pieces.repartition(7))
    )
    assert baseline.columns == [*pieces.columns[:-1], "sequence_id", "offset"]
    assert sorted(baseline.collect()) == sorted(repartitioned.collect())
    assert baseline.selectExpr("count(*)", "max(offset + length)").first() == (
        500,
        1000,
    )


def test_token_ids_are_shuffled_only_once(spark):
    documents = make_documents_df(spark, [make_prose(i, 50 + i) for i in range(20)])
    pieces = tokenise_into_pieces(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), window=32
    )
    plan = (
        pack_pieces(pieces, window=32)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert sum("ids:binary" in schema for schema in iter_exchange_schemas(plan)) == 1


def test_placement_is_deterministic_for_pieces_differing_only_in_token_ids(spark):
    rows = [(np.full(3, n % 40, "<u4").tobytes(), 3) for n in range(60)]
    pieces = with_extra_columns(
        spark.createDataFrame(rows, "ids binary, length long"), "number", "order"
    )
    baseline, repartitioned = (
        pack_pieces(df, window=6) for df in (pieces, pieces.repartition(7))
    )
    placements = sorted(baseline.collect())
    assert baseline.columns == [*pieces.columns, "sequence_id", "offset"]
    assert placements == sorted(repartitioned.collect())
    assert [(p.ids, p.length) for p in placements] == sorted(rows)
    assert sorted(6 * p.sequence_id + p.offset for p in placements) == list(
        range(0, 180, 3)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, np.full(n, 5, "<u4").tobytes()) for n in (3, 4)]
    packed = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(packed, window=6, pad_id=9).collect())
    assert [unpack_token_ids(row.ids) for row in sequences] == [
        [5, 5, 5, 9, 9, 9],
        [5, 5, 5, 5],
    ]


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenise_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    assert assemble_sequences(pack_pieces(pieces)).isEmpty()


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.range(8, 10).toDF("length"), window=8)


@pytest.mark.parametrize("scale", [2, 1000, 10**11])
@pytest.mark.parametrize("seed", range(4))
def test_plan_matches_length_histogram(seed, scale):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, scale, 40))
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(histogram):
        assert 0 < sum(pattern) <= 40
        for length in pattern:
            planned_counts[length] += repeats
    assert [planned_counts[length] for length in range(41)] == histogram.tolist()


def test_least_squares_outperforms_greedy_packing():
    # Greedy longest-first packing pairs 51 with 27 and needs 1,100 windows.
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    assert sum(repeats for _, repeats in plan_patterns(histogram)) <= 950


@pytest.mark.parametrize("seed", range(4))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    patterns = _enumerate_full_patterns(30)
    weights = np.sqrt(np.arange(31) / 30)
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 500, 30))
    repeats = non_negative_least_squares(patterns, weights, histogram)
    matrix = np.column_stack([weights * np.bincount(p, minlength=31) for p in patterns])
    gradient = matrix.T @ (matrix @ repeats - weights * histogram)
    assert repeats.min() >= 0
    assert gradient.min() > -1e-5
    assert np.abs(gradient[repeats > 0]).max() < 1e-5
