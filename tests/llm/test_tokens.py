"""Tests for encoding, decoding and token files, using the ``tokenizers`` library as the reference."""

import hashlib
import itertools
import json
import random
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    packed,
    preserves_input,
    generate_text,
    tokenizer,
)
from tests.support import get_query_plan, collect_sorted_rows
from vitalgrid.llm import jobs, word_cache
from vitalgrid.llm.addressable_codes import TokenFileReader, encode_file
from vitalgrid.llm.bpe import (
    BpeDecoder,
    BpeEncoder,
    MergeTable,
    decode_ids,
    encode_texts,
)
from vitalgrid.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from vitalgrid.llm.token_files import read_token_files, lookup_tokens, write_token_files
from vitalgrid.llm.tokenizing import build_tokenizer_encoder, resolve_vocabulary_path
from vitalgrid.sources.small_tables import create_small_table

CHARACTERS = " \n\t\x1c\x85\xa0\u2003\u3000\u0301éàßΣİ1.!,=\u0338a'"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "aaaa", "the", "<|endoftext|>", "<|"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def codecs(request):
    path = resolve_vocabulary_path(request.param)
    bpe_encoder = BpeEncoder(path)
    assert bpe_encoder.encodes_words_alone
    return (
        request.param,
        word_cache.WordCache(bpe_encoder.encode),
        build_tokenizer_encoder(path),
        BpeDecoder(path),
    )


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_encoding_and_decoding_arbitrary_text_matches_library(codecs, texts):
    name, bpe_encoder, word_encoder, decoder = codecs
    expected = [library_ids(name, text) for text in texts]
    column = pa.array(texts, pa.binary())
    assert (
        bpe_encoder.encode(column).to_pylist()
        == word_encoder.encode(column).to_pylist()
        == list(map(packed, expected))
    )
    decoded = [
        tokenizer(name).decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert decoder.decode(bpe_encoder.encode(column)).to_pylist() == decoded


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decoding_arbitrary_ids_matches_library(codecs, ids):
    name, *_, decoder = codecs
    assert decoder.decode(pa.array([packed(ids)]))[0].as_py() == tokenizer(name).decode(
        ids, skip_special_tokens=False
    )


def test_word_splitting_after_any_character_preserves_ids(codecs):
    name, bpe_encoder, word_encoder, _ = codecs
    text = "".join(
        f"a{character}. b{character}  \n" for character in map(chr, range(0x3100))
    )
    column = pa.array([text], pa.binary())
    assert (
        bpe_encoder.encode(column)[0].as_py()
        == word_encoder.encode(column)[0].as_py()
        == packed(library_ids(name, text))
    )


def test_encoding_mixed_unicode_letters_matches_library(codecs):
    name, bpe_encoder, word_encoder, _ = codecs
    letters = list(filter(str.isalpha, map(chr, range(0x900))))
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    column = pa.array([text], pa.binary())
    assert (
        bpe_encoder.encode(column)[0].as_py()
        == word_encoder.encode(column)[0].as_py()
        == packed(library_ids(name, text))
    )


def test_encoding_very_long_words_matches_library(codecs):
    name, bpe_encoder, *_ = codecs
    texts = ["a" * 30_001, "=" * 9_999, generate_text(1, 5000).replace(" ", "")]
    assert bpe_encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
        packed(library_ids(name, text)) for text in texts
    ]


def test_merges_are_batched_for_long_random_word(codecs, monkeypatch):
    name, bpe_encoder, *_ = codecs
    call_counter = itertools.count()
    original_rank_at = MergeTable._rank_at

    def counting_rank_at(*args):
        next(call_counter)
        return original_rank_at(*args)

    monkeypatch.setattr(MergeTable, "_rank_at", counting_rank_at)
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    assert bpe_encoder.encode(pa.array([word], pa.binary()))[0].as_py() == packed(
        library_ids(name, word)
    )
    assert next(call_counter) < 600


def reference_bpe_merge(
    symbols: list[int], merges: dict[tuple[int, int], int]
) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges apply. Assumes merged IDs increase with rank."""
    while pairs := [
        (merges[pair], pos)
        for pos, pair in enumerate(itertools.pairwise(symbols))
        if pair in merges
    ]:
        merged_id, pos = min(pairs)
        symbols = [*symbols[:pos], merged_id, *symbols[pos + 2 :]]
    return symbols


def test_merging_words_much_longer_than_any_token_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        merges = {}
        for _ in range(rng.randint(1, 12)):
            merges.setdefault(
                tuple(rng.choices(range(3 + len(merges)), k=2)), 3 + len(merges)
            )
        runs = [
            [[rng.randrange(3)] * rng.choice([1, 1, 2, 3, 25]) for _ in range(size)]
            for size in (30, 1, 8)
        ]
        words = [sum(word, []) for word in runs]
        table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
        ids, word_indices = table.merge(
            np.concatenate(words), np.repeat(range(3), list(map(len, words)))
        )
        assert [ids[word_indices == n].tolist() for n in range(3)] == [
            reference_bpe_merge(word, merges) for word in words
        ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize(("limit", "value"), [("CACHE_BYTES", 500), ("_SLOT_BITS", 2)])
def test_cache_overflow_and_slot_collisions_do_not_affect_ids(
    monkeypatch, limit, value
):
    monkeypatch.setattr(word_cache, limit, value)
    encoder = build_tokenizer_encoder(resolve_vocabulary_path(BYTE_VOCABULARY))
    for text in (generate_text(seed, 50) for seed in range(4)):
        assert encoder.encode(pa.array([text], pa.binary()))[0].as_py() == packed(
            library_ids(BYTE_VOCABULARY, text)
        )


def test_tokenizer_with_cross_word_normalizer_receives_unsplit_text(tmp_path):
    config = json.loads(
        Path(resolve_vocabulary_path(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "nyc",
    }
    (tmp_path / "joined.json").write_text(json.dumps(config))
    expected = Tokenizer.from_str(json.dumps(config)).encode("in new york now").ids
    encoded = build_tokenizer_encoder(str(tmp_path / "joined.json")).encode(
        pa.array([b"in new york now"])
    )
    assert encoded[0].as_py() == packed(expected)


def test_byte_level_round_trip_preserves_edge_case_rows(spark, odd_docs, no_docs):
    path = resolve_vocabulary_path(BYTE_VOCABULARY)
    result = decode_ids(encode_texts(odd_docs, path), path)
    for row in result.collect():
        assert row.ids == packed(library_ids(BYTE_VOCABULARY, row.text))
        assert row.decoded == (row.text or "")
    assert preserves_input(result, odd_docs, "ids", "decoded")
    assert decode_ids(encode_texts(no_docs, path), path).collect() == []
    assert collect_sorted_rows(
        decode_ids(create_small_table(spark, [[None]], "ids binary"), path), "decoded"
    ) == [("",)]


def test_round_trip_digests_match_library(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        ids = library_ids(WORD_VOCABULARY, text)
        decoded = (
            tokenizer(WORD_VOCABULARY).decode(ids, skip_special_tokens=False).encode()
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (packed(ids), decoded)),
            )
        )
    result = jobs.token_round_trips(spark, corpus_dir)
    assert collect_sorted_rows(result) == expected
    assert "Exchange" not in get_query_plan(result)


class CountingReader(pa.BufferReader):
    fetched = 0

    def read_at(self, size, offset):
        self.fetched += size
        return super().read_at(size, offset)


@pytest.mark.parametrize("vocabulary", [1, 256, 257, 200_000])
def test_random_token_access_reads_few_bytes(vocabulary):
    rng = np.random.default_rng(vocabulary)
    ids = rng.permutation(
        np.append(np.arange(vocabulary), rng.zipf(1.3, 5000) % vocabulary)
    ).astype("<u4")
    source = CountingReader(encode_file(np.array([5]), np.array([0, len(ids)]), ids))
    reader = TokenFileReader(source)
    assert np.array_equal(reader.read(0, len(ids)), ids)
    for start in [
        0,
        511,
        512,
        513,
        len(ids) - 1,
        *rng.integers(0, len(ids), 200).tolist(),
    ]:
        source.fetched = 0
        assert reader.read(start, start + 1)[0] == ids[start]
        assert source.fetched < 160
        assert np.array_equal(
            reader.read(start, min(start + 700, len(ids))), ids[start : start + 700]
        )
    with pytest.raises(IndexError):
        reader.read(len(ids), len(ids) + 1)


def test_rejects_truncated_file():
    content = encode_file(np.array([5]), np.array([0, 3]), np.array([7, 8, 9], "<u4"))
    with pytest.raises(ValueError, match="incomplete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_multi_file_stream_reads_back_in_order(spark, tmp_path, any_size):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(300, 10, -7)),
    ]
    path = str(tmp_path / "token stream")
    write_token_files(
        documents(spark, rows),
        path,
        resolve_vocabulary_path(BYTE_VOCABULARY),
        1,
        tokens_per_file=500,
    )

    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    ids = [[*library_ids(BYTE_VOCABULARY, text), 1] for _, text in sorted_rows]
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, packed(token_ids))
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, ids)
    ]
    assert collect_sorted_rows(read_token_files(spark, path)) == expected

    stream = list(itertools.chain(*ids))
    files = list(Path(path).rglob("*.dac"))
    assert len(files) > 10 and sum(file.stat().st_size for file in files) < 1.5 * len(
        stream
    )
    valid_positions = [*range(0, 6000, 37), len(stream) - 1]
    positions = create_small_table(
        spark,
        [[pos] for pos in [*valid_positions, 0, None, -1, len(stream)]],
        "position bigint",
    )
    assert collect_sorted_rows(lookup_tokens(positions, path)) == [
        (pos, stream[pos]) for pos in valid_positions
    ]


def test_rerun_overwrites_stream_even_with_empty_input(spark, no_docs, tmp_path):
    for docs in (documents(spark, [(1, "one")]), no_docs):
        write_token_files(
            docs, str(tmp_path), resolve_vocabulary_path(WORD_VOCABULARY), 1
        )
        assert read_token_files(spark, str(tmp_path)).count() == docs.count()


def test_corpus_token_stream_matches_library(spark, corpus_dir, corpus_texts):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = [*library_ids(WORD_VOCABULARY, text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert collect_sorted_rows(jobs.token_stream(spark, corpus_dir)) == expected
