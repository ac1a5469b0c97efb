"""Token files, packing and the encoder under them."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wareflow.llm.packing import pack, place, plan_mixture
from wareflow.llm.text_encoder import TextEncoder
from wareflow.llm.token_files import read_token_files, with_checksums, write_token_files
from wareflow.session import work_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SCHEMA = "doc_id long, text string, source string, tokens string, part int"
# Made-up texts, with columns whose names the operators use themselves.
ROWS = [(5, "One two  three.\n\n four", "a", "x", 1), (1, None, None, None, None), (2, "", "b", "x", 1),
        (3, "word " * 3000, "a", "x", 1), (4, "don't <|endoftext|> stop", "b", "x", 1), (9, "One two", "c", "x", 1)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    with open(path(request.param), encoding="utf-8") as f:
        content = f.read()
    return TextEncoder(content, most=50), Tokenizer.from_str(content)


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.one_of(st.sampled_from([*" \n\t.,!'sAaéÉß1½́\x1c\xa0日|_<>", "<|endoftext|>"]), st.characters(codec="utf-8")), max_size=60).map("".join))
def test_encoder_equals_the_library(pair, text):
    encoder, library = pair
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def expected(name, end):
    library = Tokenizer.from_file(path(name))
    return {r[0]: np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [end], "<u4") for r in ROWS}


def test_token_files_hold_every_document_in_order(spark):
    target = work_dir(spark, "test-tokens")
    write_token_files(spark.createDataFrame(ROWS, SCHEMA), target, path(FILES[0]), end_id=2)
    ids, start = expected(FILES[0], 2), 0
    got = with_checksums(read_token_files(spark, target)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == sorted(ids)
    for r in got:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids[r["doc_id"]]), zlib.crc32(ids[r["doc_id"]].tobytes()))
        start += r["n_tokens"]


def test_packed_pieces_rebuild_every_document_and_fill_sequences(spark):
    got = pack(spark.createDataFrame(ROWS, SCHEMA), path(FILES[1]), end_id=1, sequence_tokens=64, window_sequences=2).collect()
    ids, rebuilt, sequences = expected(FILES[1], 1), defaultdict(bytes), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert len(rebuilt[r["doc_id"]]) == 4 * r["start"]
        rebuilt[r["doc_id"]] += r["tokens"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert rebuilt == {i: t.tobytes() for i, t in ids.items()}
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 64 or number == max(sequences)


def test_empty_table_packs_to_nothing(spark):
    assert pack(spark.createDataFrame([], SCHEMA), path(FILES[1]), end_id=1).count() == 0


@settings(max_examples=80, deadline=None)
@given(totals=st.dictionaries(st.sampled_from("abcdefgh"), st.integers(1, 5000), min_size=1), window=st.integers(8, 300),
       weights=st.none() | st.dictionaries(st.sampled_from("abcdefgh"), st.floats(0.1, 9)))
def test_every_token_gets_one_place(totals, window, weights):
    plan = plan_mixture(totals, window, weights)
    taken = np.zeros(sum(totals.values()), int)
    for queue, n in totals.items():
        for start in range(0, n, 37):
            pieces = list(place(plan[queue], start, min(37, n - start), window))
            assert sum(length for _, length in pieces) == min(37, n - start)
            for position, length in pieces:
                taken[position : position + length] += 1
    assert (taken == 1).all()


def test_windows_hold_the_target_mixture():
    plan, window = plan_mixture({"a": 60_000, "b": 30_000, "c": 10_000}, 1000), 1000
    for queue, share in {"a": 600, "b": 300, "c": 100}.items():
        held = np.zeros(100, int)
        for position, length in place(plan[queue], 0, 100 * share, window):
            held[position // window] += length
        assert abs(held - share).max() <= 2
