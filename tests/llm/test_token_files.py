"""Tests for writing and reading flat binary files of token IDs."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm.token_files import token_id_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_extra_columns,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_texts(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


@pytest.mark.parametrize(("end_id", "width"), [(0, 2), (70_000, 4)])
def test_part_files_form_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, tokenizer_file, end_id, width
):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 0, -1)
    ]
    docs_df = add_extra_columns(documents(spark, rows))
    files = write_token_files(
        docs_df, str(tmp_path), tokenizer_file, end_id, part_bytes=600_000
    )
    stored_rows = files.documents().orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4") for row in stored_rows]
    expected = zip(
        (row[0] for row in rows),
        encode_texts(tokenizer_file, (row[1] for row in rows), end_id),
    )
    actual = (
        (row.doc_id, tuple(ids.tolist())) for row, ids in zip(stored_rows, token_ids)
    )
    assert Counter(actual) == Counter(expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)

    parts = files.manifest().orderBy("part").collect()
    base_offsets = {f"{tmp_path}/parts/{part.name}": part.base for part in parts}
    part_tokens = [np.memmap(f"{path}.bin", f"<u{width}", "r") for path in base_offsets]
    start_offsets = [
        base + np.memmap(f"{path}.idx", "<u8", "r")[:-1]
        for path, base in base_offsets.items()
    ]
    assert len(parts) > 1
    assert (np.concatenate(part_tokens) == np.concatenate(token_ids)).all()
    assert np.concatenate(start_offsets).tolist() == [row.start for row in stored_rows]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    files = write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 0)
    assert files.documents().count() == 0


def test_sample_output_matches_reference_tokenizer(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir))
    )
    token_ids = [np.array(ids, "<u4") for ids in encode_texts(tokenizer_file, texts, 0)]
    start_offsets = np.cumsum([0, *map(len, token_ids)])
    expected = list(
        zip(doc_ids, start_offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    )
    assert collect_sorted_tuples(token_id_files(spark, sample_dir)) == expected
