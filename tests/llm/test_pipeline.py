"""Test the corpus pipeline on synthetic documents with known expected outcomes."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aqcast.llm.inputs import resolve_tokenizer_path
from aqcast.llm.packing import assemble_sequences
from tests.llm.test_importance import LABEL_SCHEMA, make_spam_text
from tests.llm.texts import collect_column_by_id, make_prose, with_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def write_input_folder(spark, input_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "row", "id", "length"
    )
    documents.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_packs_each_clean_document_once(spark, tmp_path):
    clean = [
        (i, make_prose(i, 80, lang), lang)
        for i, lang in enumerate(["en", "de", "es"] * 100)
    ]
    spam = [(1000 + i, make_spam_text(i), "en") for i in range(300)]
    edge_cases = [
        (2000, clean[0][1], None),
        (2001, clean[1][1] + " more", "de"),
        clean[2],
    ]
    edge_cases += [(2002, None, "en"), (2003, "", None), (2004, "12 34 !!", "en")]
    labels = [(row[0], 1) for row in clean[::2]] + [(row[0], 0) for row in spam[::2]]
    input_dir = write_input_folder(spark, tmp_path, clean + spam + edge_cases, labels)
    pieces = corpus_pipeline.run(spark, input_dir)

    packed_doc_ids = collect_column_by_id(pieces.where("start = 0"), "doc_id")
    assert packed_doc_ids[:300] == list(range(300))
    assert len(packed_doc_ids) < 340
    assert max(packed_doc_ids) < 2000


@pytest.mark.parametrize(
    ("stage", "kept"),
    [(0, [None, 1, 1, 4]), (1, [None, 1, 1, 3, 4]), (2, [None, 1, 2, 3, 4])],
)
def test_stage_preserves_schema_and_rows_it_cannot_evaluate(
    spark, tmp_path, stage, kept
):
    rows = [
        (None, "wind"),
        (1, "rain"),
        (1, "rain"),
        (2, None),
        (3, "42"),
        (4, make_prose(0, 50_000)),
    ]
    input_dir = write_input_folder(spark, tmp_path, [(*row, None) for row in rows], [])
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    result = corpus_pipeline.STAGES[stage][1](spark, documents, input_dir)
    assert result.dtypes == documents.dtypes
    assert collect_column_by_id(result, "doc_id") == kept


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, [], [])
    ).isEmpty()


def test_packed_pieces_contain_expected_token_ids(spark, tmp_path):
    rows = [(0, make_prose(0, 1500), "en"), (1, make_prose(1), "en")]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    packed = corpus_pipeline.pack_sequences(spark, documents, str(tmp_path))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    token_ids_by_doc = {0: [], 1: []}
    for piece in sorted(packed.collect()):
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        assert piece.ids_crc32 == crc32(piece.ids)
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    for doc_id, text, _ in rows:
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


@pytest.mark.parametrize("learned", [["en"], ["en", "de", "es"]])
def test_drops_documents_in_unknown_languages(spark, tmp_path, learned):
    known_rows = [
        (i, make_prose(i, 200, lang), lang) for i, lang in enumerate(learned * 200)
    ]
    known_rows += [
        (1000 + i, make_prose(1000 + i, 5 + i, lang), None)
        for i, lang in enumerate(learned * 9)
    ]
    # Synthetic sentences in Finnish and Russian.
    unknown_rows = [
        (
            2000,
            "Huomenna kaupungissa sataa lunta, ja illalla tuuli yltyy myrskyksi.",
            None,
        ),
        (2001, "Завтра в городе пойдёт снег, а к вечеру ветер усилится.", None),
    ]
    documents = spark.createDataFrame(
        known_rows + unknown_rows, DOCUMENT_SCHEMA
    ).coalesce(1)
    filtered = corpus_pipeline.keep_known_languages(spark, documents, str(tmp_path))
    assert collect_column_by_id(filtered, "doc_id") == [row[0] for row in known_rows]


def test_language_filter_uses_single_python_eval_node(spark, tmp_path):
    rows = [
        (i, make_prose(i, 80, lang), lang) for i, lang in enumerate(["en", "de"] * 20)
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    filtered = corpus_pipeline.keep_known_languages(spark, documents, str(tmp_path))
    assert (
        filtered._jdf.queryExecution().sparkPlan().toString().count("EvalPython") == 1
    )
    assert collect_column_by_id(filtered, "doc_id") == list(range(40))
