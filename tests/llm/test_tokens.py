import io
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from namepulse.llm import bpe, pieces, seekable, token_shards
from namepulse.llm.token_shards import TokenStore
from tests.llm.corpus import to_multiset, rank_of, untouched, with_conflicting_columns

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = list(" \n\t\r\x0b\x85\u00a0\u2003'sSa1é!.\u0301Σ漢İ")
FRAGMENTS += ["'ll", " the", "aaa", "<|endoftext|>", "  "]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def tokenizer(request):
    definition = pieces.read_tokenizer_definition(pieces.tokenizer_file(request.param))
    return (
        Tokenizer.from_str(definition),
        bpe._Codec(definition),
        token_shards._Encoder(definition),
    )


@settings(max_examples=80, deadline=None)
@given(TEXT_BATCHES)
def test_encoders_and_decoder_match_reference_tokenizer(tokenizer, texts):
    reference, codec, encoder = tokenizer
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert codec.encode(batch).to_pylist() == expected
    ids, offsets = encoder.encode(batch)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    decoded = [
        text.decode()
        for text in codec.decode(pa.array(expected, pa.list_(pa.int32()))).to_pylist()
    ]
    assert decoded == [
        reference.decode(tokens, skip_special_tokens=False) for tokens in expected
    ]


def test_pre_tokenization_matches_reference_across_code_points(tokenizer):
    reference, codec, _ = tokenizer
    texts = [f"{c} {c}{c}.\nB{c}, \n {c}a?! a{c}a" for c in map(chr, range(0x600))]
    encoded = codec.encode(pa.array(texts).cast(pa.binary())).to_pylist()
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("added", ["a", "ing", "s."])
def test_added_tokens_are_matched_inside_words(added):
    reference = Tokenizer.from_file(pieces.tokenizer_file(WORDS))
    reference.add_special_tokens([added])
    text = "Singing kings. No more. Bananas."
    encoded = bpe._Codec(reference.to_str()).encode(pa.array([text.encode()]))
    assert encoded.to_pylist() == [reference.encode(text, add_special_tokens=False).ids]


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_for_any_merge_order(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], []
    while len(merges) < 12:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if pair not in merges:
            merges.append(pair)
            tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    rng.shuffle(merges)
    reference = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    texts = ["".join(rng.choices("aab?", k=rng.randrange(40))) for _ in range(60)]
    encoded = bpe._Codec(reference.to_str()).encode(pa.array(texts).cast(pa.binary()))
    assert encoded.to_pylist() == [reference.encode(text).ids for text in texts]


def test_encodes_and_decodes_edge_cases(spark, odd_docs, no_docs):
    path = pieces.tokenizer_file(WORDS)
    reference = Tokenizer.from_file(path)
    bpe_tokenizer = bpe.BpeTokenizer(path)
    rows = bpe_tokenizer.round_trip(with_conflicting_columns(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert untouched(row, "ids")
    ids_df = spark.createDataFrame(
        [(None,), ([320, 10**6, None, -5, 321],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe_tokenizer.decode(ids_df).collect()] == [
        "",
        reference.decode([320, 321]),
    ]
    assert bpe_tokenizer.encode(no_docs).count() == 0


def test_rejects_unsupported_tokenizer_settings(tmp_path):
    path = tmp_path / "dropout.json"
    path.write_text(Tokenizer(models.BPE(dropout=0.1)).to_str())
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeTokenizer(str(path))


def test_store_writes_all_documents_in_order_and_supports_lookup_by_id(
    spark, odd_docs, odd_rows, tmp_path, many_tasks
):
    path = pieces.tokenizer_file(BYTES)
    reference = Tokenizer.from_file(path)
    store_dir = tmp_path / "with space"
    store = TokenStore.write(
        with_conflicting_columns(odd_docs), str(store_dir), path, 0, shard_bytes=200
    )
    rows = sorted(store.read().collect(), key=lambda row: row.start)
    encoded = [(row[0], (*reference.encode(row[1] or "").ids, 0)) for row in odd_rows]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in rows) == to_multiset(
        encoded
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in odd_rows), key=rank_of
    )
    assert [row.start for row in rows[1:]] == np.cumsum([row.n_tokens for row in rows])[
        :-1
    ].tolist()
    decompressed = b"".join(
        zstandard.ZstdDecompressor()
        .stream_reader(shard.read_bytes(), read_across_frames=True)
        .readall()
        for shard in sorted((store_dir / "shards").iterdir())
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in rows for token in row.ids
    ]
    # Simulate an orphaned shard from a failed task; no manifest references it.
    (store_dir / "shards" / "0000000-00000-lost.zst").write_bytes(b"half a file")
    subset_df = store.read(
        spark.createDataFrame([(500,), (30,), (7,), (None,)], "id long"), packed=True
    )
    expected_rows = [row for row in rows if row.doc_id in (30, 500)]
    assert to_multiset(
        (r.start, zlib.crc32(r.ids)) for r in subset_df.collect()
    ) == to_multiset(
        (r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in expected_rows
    )


def test_empty_store_is_readable_and_not_overwritten(no_docs, tmp_path):
    arguments = (no_docs, str(tmp_path), pieces.tokenizer_file(BYTES), 0)
    assert TokenStore.write(*arguments).read().count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        TokenStore.write(*arguments)


def test_corruption_is_detected_per_frame():
    class NonClosingBuffer(io.BytesIO):
        def close(self):
            pass

    file = NonClosingBuffer()
    contents = [random.Random(seed).randbytes(99) for seed in range(3)]
    writer = seekable.Writer(file, 1)
    for content in contents:
        writer.add(content)
    writer.close(json.dumps("note").encode())
    # Flip one bit to corrupt the middle frame.
    corrupted = bytearray(file.getvalue())
    corrupted[150] ^= 1
    reader = seekable.Reader(pa.BufferReader(bytes(corrupted)))
    assert reader.frames(0, 1) + reader.frames(2, 3) == contents[::2]
    with pytest.raises(seekable.CorruptFileError, match="frame 1"):
        reader.frames(1, 2)
    with pytest.raises(seekable.CorruptFileError):
        seekable.Reader(pa.BufferReader(file.getvalue()[:-1]))
