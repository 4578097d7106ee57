"""Test the queries on the sample tables against reference SQL or reference libraries."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from aqcast.cli import get_module_jobs, main
from aqcast.llm import queries
from aqcast.llm.byte_bpe import read_ranks
from aqcast.llm.inputs import read_table, resolve_tokenizer_path
from aqcast.llm.word_cache import SPLIT_PATTERN
from tests.compare import STATEMENTS, assert_tables_equal, read_committed_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query", [queries.bm25_search, queries.embedding_neighbours, queries.jaccard_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_tables_equal(
        query(spark, sample_dir), conn.sql(STATEMENTS[query.__name__]).to_arrow_table()
    )


def test_token_counts(spark, sample_dir, texts):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_bpe_round_trip(spark, sample_dir, texts):
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_sequence_packing(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    token_ids = {
        doc_id: tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        for doc_id in texts
    }
    sequence_lengths = {}
    for piece in (
        queries.sequence_packing(spark, sample_dir).orderBy("offset").collect()
    ):
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )


def test_language_id_accuracy_on_held_out_split(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents")
    rows = queries.language_id(spark, sample_dir).join(documents, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_resampling_favours_high_quality_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_resampling(spark, sample_dir).join(labels, "doc_id").collect()
    )
    assert np.mean([row.selected for row in rows if row.quality]) > 0.98
    assert np.mean([row.selected for row in rows if not row.quality]) < 0.25


def test_main_text_matches_article_element(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").drop("url")
    for page in (
        queries.page_main_text(spark, sample_dir).join(pages, "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert page.text == "\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)


def test_url_filter_returns_verdict_for_every_page(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == read_table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in rows if row.rule is None} <= {"allow", "block"}
    assert {
        (row.rule, row.verdict) for row in rows if row.rule
    } <= queries.URL_RULES.items()


@pytest.mark.parametrize(
    "query", [queries.bpe_round_trip, queries.page_main_text, queries.token_counts]
)
def test_plan_has_single_arrow_udf_and_no_shuffle(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("by_portion(") == 1
    assert "Exchange" not in plan


def test_query_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("aqcast.cli.build_session", lambda master: spark)
    jobs = get_module_jobs(queries)
    args = ["--input", sample_dir, "--output", str(tmp_path), "--set", "k = 2"]
    main(["embedding_neighbours", *args], jobs)
    assert len(jobs) == 10
    assert {
        row["rank"]
        for row in read_committed_rows(tmp_path, "results/embedding_neighbours")
    } == {1, 2}
