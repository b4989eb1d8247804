"""Synthetic test texts and pure-Python reference implementations of the operators."""

import re
from random import Random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "\0",
    "ÄÖ ΣΑΣ İ é 漢字。漢字。 😀😀 a    b　\n\nc",
    "it's we'll 'S !'s 1234 <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
]

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": "ka ri to mu ne shi yo ta ko".split(),
    "lo": "lö ver sch en ung ber ach ei st".split(),
    "zu": "zué qui ou ai lè pa ç eau ion".split(),
}


def generate_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    syllable_counts = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def make_docs_df(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with three partitions. IDs start at 0 unless given."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def collect_sorted(df, key="doc_id"):
    return df.toArrow().sort_by(key).to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(adjacency: list[list[int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = [None] * len(adjacency)
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += adjacency[node]
    return labels
