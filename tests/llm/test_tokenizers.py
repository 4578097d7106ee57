"""Tests for token encoding and counting, using tiktoken and SentencePiece as references."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aqcast.llm.byte_bpe import (
    BacktrackingEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from aqcast.llm.inputs import resolve_tokenizer_path
from aqcast.llm.token_counts import compile_tokenizer, count_tokens, scan_token_counts
from aqcast.llm.transducer import CountingTransducer
from aqcast.llm.word_cache import SPLIT_PATTERN, WordCache, split_into_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

TEXTS = [*EDGE_CASE_TEXTS, *[make_prose(1, 40, "es")] * 2, make_prose(2, 200_000, "de")]
FRAGMENTS = [
    *" \n\t\r\u00a0.,!'1é語▁",
    "  ",
    "s",
    "ll",
    "the",
    "in",
    "g",
    "er",
    "tion",
    "==",
    "🫶",
]
TEXT_LISTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def forgetful_cache(ranks):
    return WordCache(BacktrackingEncoder(ranks).encode_words, max_words=50)


@pytest.fixture(scope="module")
def pieces():
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def transducer():
    return compile_tokenizer(resolve_tokenizer_path("piece_bpe_32k.model"))


def reference_bpe_merge(text: str, ranks: dict[str, int]) -> list[str]:
    parts = list(text)
    while candidates := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def in_two_steps(documents, ranks):
    return decode_ids(encode_texts(documents, ranks), ranks)


@pytest.mark.parametrize("there_and_back", [round_trip, in_two_steps])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, encoding, there_and_back
):
    documents = with_extra_columns(
        make_documents_df(spark, TEXTS), "token_ids", "decoded", "ids"
    )
    result_df = there_and_back(documents, ranks)
    assert result_df.columns == documents.columns
    for row in result_df.collect():
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    a_id = ranks[b"a"]
    id_lists = [[a_id, a_id], None, [], [a_id, None], [-1], [10**6], [a_id]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "id int, token_ids array<int>"
    ).coalesce(1)
    decoded = collect_column_by_id(decode_ids(df, ranks), "decoded")
    assert decoded == [b"aa", None, b"", None, None, None, b"a"]


def test_token_counts_match_sentencepiece(spark, transducer, pieces):
    counts_df = count_tokens(
        with_extra_columns(make_documents_df(spark, TEXTS), "n_tokens"), transducer
    )
    assert collect_column_by_id(counts_df, "n_tokens") == [
        len(pieces.encode(text or "")) for text in TEXTS
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, transducer, pieces):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(invalid_df, transducer).first().n_tokens == len(
        pieces.encode("a\ufffdb")
    )


def test_empty_input_returns_no_rows(spark, ranks, transducer):
    empty_df = make_documents_df(spark, [])
    assert round_trip(count_tokens(empty_df, transducer), ranks).collect() == []


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_word_splitting_preserves_regex_matches(texts):
    words, offsets = split_into_words(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        matches = [
            regex.findall(SPLIT_PATTERN, word) for word in words[start:stop].to_pylist()
        ]
        assert sum(matches, []) == regex.findall(SPLIT_PATTERN, text)


@settings(deadline=None)
@given(texts=TEXT_LISTS_STRATEGY)
def test_generated_texts_match_reference_tokenizers(
    forgetful_cache, encoding, transducer, pieces, texts
):
    ids = forgetful_cache.encode(pa.array(texts)).to_pylist()
    assert ids == [encoding.encode_ordinary(text) for text in texts]
    counts = scan_token_counts(transducer, pa.array(texts)).tolist()
    assert counts == [len(pieces.encode(text)) for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_handles_tied_ranks_and_out_of_order_merges(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(45)}
    )
    texts = ["".join(rng.choices("aabbc", k=rng.randint(5, 150))) for _ in range(20)]
    texts += ["a" * 400, "b" + "ab" * 200]

    tied_ranks = {token: rng.randint(0, 9) for token in [*"▁abc", *tokens]}
    transducer = CountingTransducer(tied_ranks, max_states=5)
    for batch in (texts[:10], texts[10:]):
        counts = scan_token_counts(transducer, pa.array(batch)).tolist()
        assert counts == [
            1 + len(reference_bpe_merge(text, tied_ranks)) for text in batch
        ]

    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    encoder = BacktrackingEncoder(
        {token.encode("latin-1"): rank for token, rank in ranks.items()}
    )
    for text in texts:
        assert encoder.encode(text) == [
            ranks[token] for token in reference_bpe_merge(text, ranks)
        ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        BacktrackingEncoder({b"a": 0})
