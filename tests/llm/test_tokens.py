"""Tests that token IDs match the reference tokenizers and round-trip through bytes and files."""

import hashlib
import heapq
import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from paysentry.llm import queries, span_cache
from paysentry.llm.byte_bpe import (
    SPLIT_PATTERN,
    read_ranks,
    with_decoded,
    with_token_ids,
)
from paysentry.llm.huffman import BLOCK_IDS, CanonicalCode, compute_code_lengths
from paysentry.llm.queries import RANKS_FILE, TOKENIZER_FILE, vocabulary_path
from paysentry.llm.token_files import (
    read_token_files,
    tokenize,
    tokenize_to_files,
    write_token_files,
)
from paysentry.schemas import INT, LONG, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import documents, edge_case_rows, with_clashing_columns
from tests.support import (
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    collect_sorted_values,
)

TOKEN_IDS_SCHEMA = build_schema(doc_id=LONG, token_ids=ArrayType(INT))


def generate_edge_case_texts():
    """Generate synthetic texts that mix every kind of input the split pattern distinguishes."""
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\ufeff\0'.,!?;:_aZé▁1٣Ⅷ霧😀\u0301à"
    ]
    fragments += ["  ", "'s", "'ll", "'S", " the", "ing", "<unk>", "<|endoftext|>"]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(800)
    ]
    return [*random_texts, "a" * 5_000, " " * 3_000 + "x"]


def build_encoding(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, name):
    tokens = read_ranks(vocabulary_path(name))
    docs = with_clashing_columns(
        documents(spark, [*generate_edge_case_texts(), *edge_case_rows()])
    )
    encoded_df = with_decoded(with_token_ids(docs, tokens), tokens)
    assert encoded_df.columns == docs.columns
    rows = collect_rows(encoded_df)
    encode = build_encoding(tokens).encode_ordinary
    assert len(rows) == docs.count()
    for row in rows:
        assert row["token_ids"] == encode(row["text"] or ""), repr(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_small_vocabulary_ties_unreachable_tokens_and_unknown_ids(spark):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    docs = documents(spark, ["aaa", "xyz", "xyzx"])
    actual = collect_sorted_tuples(with_token_ids(docs, tokens), "doc_id", "token_ids")
    assert actual == [(0, [256, 97]), (1, [257]), (2, list(b"xyzx"))]
    token_ids_df = create_local_dataframe(
        spark, enumerate([None, [], [258], [-1], [None], [255, 257]]), TOKEN_IDS_SCHEMA
    )
    decoded = [
        value
        for _, value in collect_sorted_tuples(
            with_decoded(token_ids_df, tokens), "doc_id", "decoded"
        )
    ]
    assert decoded == [b"", b"", None, None, None, b"\xffxyz"]
    assert with_decoded(with_token_ids(docs.limit(0), tokens), tokens).isEmpty()


def test_span_cache_stays_bounded_and_returns_correct_ids(monkeypatch):
    monkeypatch.setattr(span_cache, "_CACHED_SPANS", 10)
    cache = span_cache.SpanCache(lambda spans: list("".join(spans).encode()), [1] * 256)
    for i in range(50):
        text = f"same {i}a {i}b."
        assert cache.token_ids(pa.array(["", text])).to_pylist() == [
            [],
            list(text.encode()),
        ]
    assert len(cache._known) < 15


def test_span_cache_reencodes_only_oversized_spans():
    encoder_inputs = []

    def encode(texts):
        encoder_inputs.extend(texts)
        return "".join(texts).encode()

    cache = span_cache.SpanCache(encode, [1] * 256)
    long_word = " " + "x" * 30
    for text in [f" one two{long_word}", f" two one{long_word} two"]:
        assert cache.token_ids(pa.array([text])).to_pylist() == [list(text.encode())]
    assert encoder_inputs == [f" one two{long_word}", long_word]
    assert cache.token_ids(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("slots", [1, 50, 100_000])
def test_span_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch, slots):
    monkeypatch.setattr(span_cache, "_CACHED_SPANS", slots)
    tokens = read_ranks(vocabulary_path(RANKS_FILE))
    encode = build_encoding(tokens).encode_ordinary
    cache = span_cache.SpanCache(
        lambda texts: [token_id for text in texts for token_id in encode(text)],
        [*map(len, tokens)],
    )
    shared_prefix_texts = [
        "a" * size + suffix
        for size in range(30)
        for suffix in ("", "\0", "\x17", "\x18", "b")
    ]
    for text in [*shared_prefix_texts, *generate_edge_case_texts()] * 2:
        assert cache.token_ids(pa.array([text])).to_pylist() == [encode(text)], repr(
            text
        )


def test_digests_query(spark, tiny_dir):
    encode = build_encoding(read_ranks(vocabulary_path(RANKS_FILE))).encode_ordinary
    expected = []
    for row in run_sql(tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"):
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    digests = queries.byte_bpe_digests(spark, tiny_dir)
    assert collect_sorted_tuples(
        digests
    ) == expected and "Exchange" not in get_physical_plan(digests)


@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, database=None, max_examples=40)
def test_length_limited_codes_are_optimal(counts, max_bits):
    def compute_cost(lengths):
        is_valid = (
            sum(2.0**-length for length in lengths) <= 1 and max(lengths) <= max_bits
        )
        return sum(map(int.__mul__, counts, lengths)) if is_valid else float("inf")

    min_cost = min(
        map(compute_cost, product(range(1, max_bits + 1), repeat=len(counts)))
    )
    assert (
        compute_cost(compute_code_lengths(np.array(counts), max_bits).tolist())
        == min_cost
    )


def test_non_binding_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1_000, 3_000)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 25) == cost
    with pytest.raises(ValueError, match="at most 8 bits"):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical():
    encoded = CanonicalCode(np.array([3, 1, 0, 3, 2])).encode(pa.array([[1, 4, 0, 3]]))
    assert encoded.to_pylist() == [
        {"checkpoints": [0], "bits": bytes([0b0_10_110_11, 0b1_0000000])}
    ]


@given(
    st.lists(st.integers(0, 3 * BLOCK_IDS), max_size=5), st.sampled_from([6, 12, 25])
)
@settings(deadline=None, database=None, max_examples=30)
def test_blocks_decode_independently_from_checkpoints(sizes, max_bits):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    id_lists = [
        np.random.default_rng(size).integers(0, 40, size).tolist() for size in sizes
    ]
    encoded = code.encode(pa.array(id_lists, pa.list_(pa.int32())))
    assert code.decode(np.array(sizes, int), *encoded.flatten()).to_pylist() == id_lists
    for ids, record in zip(id_lists, encoded.to_pylist(), strict=True):
        for block_index, checkpoint in enumerate(record["checkpoints"]):
            block = ids[block_index * BLOCK_IDS :][:BLOCK_IDS]
            decode_args = (
                np.array([len(block)]),
                pa.array([[checkpoint]]),
                pa.array([record["bits"]]),
            )
            assert code.decode(*decode_args).to_pylist() == [block]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("in_one_step", [False, True])
def test_token_files_preserve_all_rows_in_order(spark, tmp_path, in_one_step):
    path = vocabulary_path(TOKENIZER_FILE)
    rows = [*enumerate(generate_edge_case_texts()), *edge_case_rows()]
    docs = with_clashing_columns(documents(spark, rows))
    encoded_df = tokenize(docs, path)
    if in_one_step:
        tokenize_to_files(docs, path, f"{tmp_path}/ids")
    else:
        write_token_files(encoded_df, f"{tmp_path}/ids")
    actual = collect_sorted_tuples(
        read_token_files(spark, f"{tmp_path}/ids"), "start", "doc_id", "token_ids"
    )

    encode = Tokenizer.from_file(path).encode
    expected = [
        (r[0], [*encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows
    ]
    assert sorted((row[1:] for row in actual), key=repr) == sorted(expected, key=repr)
    assert [row[1] for row in actual] == collect_sorted_values(encoded_df, "doc_id")
    offsets = list(accumulate((len(row[2]) for row in actual[:-1]), initial=0))
    files = sorted(Path(tmp_path, "ids", "documents").glob("*.parquet"))
    assert len(files) > 4
    assert [
        n for file in files for n in pq.read_table(file)["start"].to_pylist()
    ] == offsets
    with pytest.raises(FileExistsError):
        write_token_files(encoded_df, f"{tmp_path}/ids")


@pytest.mark.parametrize(
    "lists", [[], [None, []], [[7, 7, 7]]], ids=["empty", "no ids", "one id"]
)
def test_token_files_round_trip_degenerate_inputs(spark, tmp_path, lists):
    write_token_files(
        create_local_dataframe(spark, enumerate(lists), TOKEN_IDS_SCHEMA),
        f"{tmp_path}/ids",
    )
    actual = collect_sorted_tuples(
        read_token_files(spark, f"{tmp_path}/ids"), "doc_id", "token_ids"
    )
    assert actual == [(doc_id, ids or []) for doc_id, ids in enumerate(lists)]


@pytest.mark.parametrize("texts", [[], ["a"]], ids=["empty", "one text"])
def test_end_id_above_uint16_range_is_not_truncated(spark, tmp_path, texts):
    path = vocabulary_path(TOKENIZER_FILE)
    tokenize_to_files(documents(spark, texts), path, f"{tmp_path}/ids", end_id=70_000)
    expected = [[*Tokenizer.from_file(path).encode(text).ids, 70_000] for text in texts]
    assert (
        collect_sorted_values(read_token_files(spark, f"{tmp_path}/ids"), "token_ids")
        == expected
    )


@pytest.mark.parametrize("bad_id", [None, -1, 1 << 22])
def test_invalid_ids_raise_and_leave_no_output_directory(spark, tmp_path, bad_id):
    with pytest.raises(PythonException, match="token ids must be"):
        write_token_files(
            create_local_dataframe(spark, [(0, [5, bad_id])], TOKEN_IDS_SCHEMA),
            f"{tmp_path}/ids",
        )
    assert not (tmp_path / "ids").exists()


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(documents(spark, []), vocabulary_path("word_bpe_49k.json"))


def test_index_query(spark, tiny_dir):
    encode = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE)).encode
    expected = []
    start = 0
    for row in run_sql(tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"):
        ids = [*encode(row["text"], add_special_tokens=False).ids, 0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted_tuples(queries.token_file_index(spark, tiny_dir)) == expected
