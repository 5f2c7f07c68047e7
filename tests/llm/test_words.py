import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import word_ngrams, words_of
from tripmill.llm import words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "b" * 8,
    "c" * 63,
]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(
    "".join
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_shingle_hashes_map_one_to_one_to_word_ngrams(texts):
    hashes = words.shingles(pa.array(texts, pa.string()), 3)
    expected = [
        word_ngrams(tokens, min(len(tokens), 3)) if tokens else []
        for tokens in map(words_of, texts)
    ]
    assert hashes.sizes().tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (shingle for ngrams in expected for shingle in ngrams),
        )
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )


def test_chunking_preserves_row_boundaries(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 10)
    texts = ["abc", None, "x" * 35, "", "defg", "hijklm"]
    chunks = [
        c["text"].to_pylist()
        for c in words.chunk_text_batches([pa.record_batch({"text": texts})])
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts
