import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.llm.bundles import SHINGLES_PER_BUNDLE, bundled, with_shingle_ids


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.none() | st.lists(st.integers(-5, 200), max_size=30), max_size=5))
def test_bundles_encode_exactly_the_non_negative_ids(rows):
    def unpack_ids(bundles):
        return [
            bundle["bundle"] * SHINGLES_PER_BUNDLE + bit
            for bundle in bundles
            for bit in range(SHINGLES_PER_BUNDLE)
            if bundle["bits"] >> bit & 1
        ]

    actual = bundled(pa.array([[7], *rows], pa.list_(pa.int64())).slice(1)).to_pylist()
    expected = [
        row and sorted({shingle_id for shingle_id in row if shingle_id >= 0})
        for row in rows
    ]
    assert [row and unpack_ids(row) for row in actual] == expected


def test_shingle_ids_are_unique_and_bundled_by_document_set(spark):
    long_passage = list(range(-100, 100))
    phrase = list(range(500, 505))
    doc_hashes = [
        [*long_passage, 900, 900],
        [*phrase, *long_passage],
        [901, *phrase],
        [902, 903],
    ]
    # The last document is duplicated, and the first has a second row with different text.
    rows = [*enumerate(doc_hashes), (3, doc_hashes[3]), (0, [904, *phrase])]
    spans_df = spark.createDataFrame(
        [(doc_id, 0, hashes, hashes) for doc_id, hashes in rows],
        "doc_id long, first int, hashes array<long>, given array<long>",
    )
    encoded_rows = with_shingle_ids(spans_df).collect()
    pairs = {
        pair for row in encoded_rows for pair in zip(row.given, row.hashes, strict=True)
    }
    shingle_ids = dict(pairs)
    assert len(encoded_rows) == len(rows) and len(pairs) == len(shingle_ids) == len(
        set(shingle_ids.values())
    )
    assert {shingle for shingle, shingle_id in pairs if shingle_id < 0} == set(
        range(900, 905)
    )
    bundles = [
        {shingle_ids[shingle] // SHINGLES_PER_BUNDLE for shingle in span}
        for span in (long_passage, phrase)
    ]
    assert len(bundles[0]) <= 5 and len(bundles[1]) <= 2 and not bundles[0] & bundles[1]
