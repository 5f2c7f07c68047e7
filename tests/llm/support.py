"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tripmill.sources.datasets import create_literal_df

# Null, blank and very short texts, plus one consisting of a single very long word.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "\0", "Één\u00a0woord 📚", "x" * 70_000]


def random_words(seed, length: int) -> list[str]:
    """Generate seeded random words. Different seeds share words only by chance."""
    choice = random.Random(seed).choice
    syllables = "ba ké di fo gu ha jé ki lo mu na pé qi ro su ta".split()
    return [
        "".join(choice(syllables) for _ in range(choice([2, 3, 6])))
        for _ in range(length)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], *indices: int) -> list[str]:
    return [
        f"new{indices}".replace(" ", "") if i in indices else w
        for i, w in enumerate(words)
    ]


def documents(spark, texts):
    """Build a DataFrame from (`doc_id`, `text`) pairs, or from texts with ids assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def words_of(content: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (content or "").encode().lower())


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def brute_force_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    labels = {node: node for node in ids}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for source, target in edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    return labels


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString()))
