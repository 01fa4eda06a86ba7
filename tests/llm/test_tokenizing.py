import math
import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from barloom.errors import ConfigError
from barloom.llm import byte_bpe, queries, varints
from barloom.llm.arrays import lengths_to_offsets
from barloom.llm.perfect_hash import PerfectHash
from barloom.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from barloom.llm.token_encoder import TokenEncoder, TokenizerFile
from barloom.llm.token_store import TokenReader, TokenStore
from barloom.llm.vocabularies import vocabulary_path
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows
from tests.support import get_physical_plan

TRICKY_TEXT = st.text(
    st.sampled_from(" \n\t  'sdl.é7a😀") | st.characters(codec="utf-8"), max_size=40
)


@cache
def ranks() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.load(vocabulary_path(queries.BYTE_BPE_RANKS))


@cache
def library_encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks().ranks,
        special_tokens={},
    )


@cache
def encoders(name: str) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(
        TokenizerFile.load(vocabulary_path(name), 2)
    ), Tokenizer.from_file(str(vocabulary_path(name)))


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
@settings(deadline=None)
def test_varint_packing_round_trips(sequences):
    values = np.array(sum(sequences, []), np.uint64)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    for pack, unpack in [
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ]:
        assert [array.tolist() for array in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_pre_tokenizer_matches_tiktoken_across_code_points():
    pre_tokenize = byte_bpe.pre_tokenizer()
    encoding = library_encoding()
    for code_point in [*range(0x900), *range(0xE000, 0x40000, 97)]:
        text = f"a{chr(code_point)}'s {chr(code_point)}1 "
        assert sum(
            map(encoding.encode_ordinary, pre_tokenize(text)), []
        ) == encoding.encode_ordinary(text)


def test_byte_bpe_matches_tiktoken_and_round_trips(spark):
    rows = make_edge_case_rows(long_words=150_000)
    docs = documents(spark, rows, ["block", "token_ids", "words"])
    round_trip_df = byte_bpe.encode(docs, ranks(), with_decoded=True, block_bytes=600)
    expected = [
        (i, library_encoding().encode_ordinary(text or ""), (text or "").encode())
        for i, text in rows
    ]
    assert normalize_rows(round_trip_df.collect()) == normalize_rows(expected)


def test_byte_bpe_shuffles_only_distinct_words_and_token_ids(spark):
    plan = get_physical_plan(
        byte_bpe.encode(documents(spark, []), ranks()).select(
            byte_bpe.decode("token_ids", ranks())
        )
    )
    assert plan.count(") Exchange") == 2 and "Bucketed: true" in plan


def test_decode_handles_edge_case_token_ids(spark):
    rows = [(1, []), (2, None), (3, [64, 99_999]), (4, [None]), (5, [158])]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded_df = encoded_df.select("doc_id", byte_bpe.decode("token_ids", ranks()))
    assert dict(decoded_df.collect()) == {1: b"", 2: b"", 3: None, 4: None, 5: b"\xe2"}


def test_byte_bpe_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ConfigError):
        byte_bpe.ByteBpe({b"a": 0})


def test_token_counts_match_reference_unigram_model(spark):
    model = UnigramModel.load(vocabulary_path(queries.PIECE_MODEL))
    min_log_prob = min(model.log_probabilities.values())
    fallbacks = [
        (token, min_log_prob)
        for token in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    reference_model = models.Unigram(
        [*fallbacks, *model.log_probabilities.items()], 0, True
    )
    rows = make_edge_case_rows()
    expected = [
        (i, len(reference_model.tokenize(" " + text.replace("▁", " "))) if text else 0)
        for i, text in rows
    ]
    counts_df = count_tokens(
        documents(spark, rows, ["n_tokens", "block"]), model, block_bytes=900
    )
    assert normalize_rows(
        counts_df.select("doc_id", "n_tokens").collect()
    ) == normalize_rows(expected)


def test_trie_reuses_shared_prefixes_and_breaks_ties_by_length():
    trie = PrefixTrie(
        UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0, "abc": -9.0, "c": -1.0})
    )
    assert [trie.insert(word) for word in ("abc", "ab", "abé", "abc")] == [2, 1, 3, 2]
    assert len(trie) == 4


def test_empty_tables_and_null_or_empty_text(spark):
    assert count_tokens(documents(spark, []), UnigramModel({})).collect() == []
    assert byte_bpe.encode(documents(spark, []), ranks()).collect() == []
    assert dict(
        byte_bpe.encode(documents(spark, [(1, None), (2, "")]), ranks()).collect()
    ) == {1: [], 2: []}


@pytest.mark.parametrize("name", [queries.BYTE_BPE_TOKENIZER, "word_bpe_49k.json"])
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=6))
@settings(deadline=None, max_examples=300)
def test_encoding_distinct_pieces_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.array(random.Random(count).sample(range(2**62), count), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized)(keys)) == list(range(count))
    assert len(serialized) <= 100 + math.ceil(count * 3.5 / 8)


def test_token_store_writes_ids_in_order_and_supports_key_lookup(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (500, "b"),
        (500, "a"),
    ]
    tokenizer = TokenizerFile.load(vocabulary_path(queries.BYTE_BPE_TOKENIZER), 2)
    _, reference_tokenizer = encoders(queries.BYTE_BPE_TOKENIZER)
    deduplicated_rows = sorted(
        {i: text or "" for i, text in rows if i is not None}.items()
    )
    expected = {
        i: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for i, text in deduplicated_rows
    }
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    (tmp_path / "shard-000000-lost-attempt.ids").write_bytes(b"stray")

    TokenStore.write(
        documents(spark, rows, ["shard", "file"]),
        str(tmp_path),
        tokenizer,
        keys_per_part=4,
    )
    store = TokenStore.open(tmp_path.as_uri())
    payload = b"".join(
        (tmp_path / shard["file"]).read_bytes() for shard in store.shards.values()
    )
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected.values(), [])

    keys_df = store.keys(spark).union(
        documents(spark, [(500, ""), (501, ""), (None, "")]).select("doc_id")
    )
    expected_rows = [(i, offsets[i], len(ids), ids) for i, ids in expected.items()]
    assert normalize_rows(store.read(keys_df).collect()) == normalize_rows(
        expected_rows
    )
    checksums = dict(
        store.read(keys_df, raw=True).selectExpr("doc_id", "crc32(token_ids)").collect()
    )
    assert checksums == {
        i: zlib.crc32(np.array(ids, "<u4")) for i, ids in expected.items()
    }
    with TokenReader(store) as reader:
        assert {i: reader.get(i).tolist() for i in expected} == expected
        assert all(reader.get(i) is None for i in range(1000, 1300))


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    tokenizer = TokenizerFile.load(vocabulary_path(queries.BYTE_BPE_TOKENIZER), 2)
    store = TokenStore.write(documents(spark, []), str(tmp_path), tokenizer)
    assert store.read(documents(spark, [(1, "")])).collect() == []
