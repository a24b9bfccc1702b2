"""Small edge-case corpus tables and a few reference implementations.

All texts are synthetic test data.
"""

import hashlib
import math
import random
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_input, to_tuples

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "node",
    "salt",
    "score",
    "ids",
    "row",
    "count",
    "origin",
    "offset",
    "rank",
    "position",
    "a.b",
]


def random_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ["th", "e", "an", "or", "ing", "ly"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "two\twords",
    "12345 !!! ...",
    "It's  we'll 'LL '' \x00 \x1c\x85\xa0  end  \n\n ",
    "ΟΔΟΣ İstanbul é ́x 映画が好き 👩‍👩‍👧 ﬁ ࢏\U00011de0a",
    "before<|endoftext|>after <|ENDOFTEXT|> <|startoftext|>",
    "x" * 40_000,
    random_text(1, 400),
    random_text(1, 400) + " tail",
    random_text(2, 60_000),
]
EDGE_CASE_DOCUMENTS = [
    *((10 * index - 20, text, "en") for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(2**40, random_text(3, 8000), "en")] * 3,
    (7, random_text(4, 50), None),
    (7, random_text(5, 50), "en"),
    (None, random_text(1, 400), "en"),
    (None, random_text(6, 50), "en"),
    (None, None, None),
]
EDGE_CASE_LABELS = [
    (90, 1),
    (90, 1),
    (90, 0),
    (100, None),
    (None, 1),
    (110, 0),
    (-20, 1),
    (-10, 0),
    (555, 1),
    (7, 5),
]
EDGE_CASE_EMBEDDINGS = [
    (0, [1.0, 0.0, 0.0]),
    (1, [0.95, 0.3, 0.0]),
    (2, [0.8, 0.6, 0.0]),
    (3, [1e30, 0.0, 0.0]),
    (4, [1e-30, 0.0, -0.0]),
    *[(20, [0.0, 0.0, 2.0])] * 2,
    (21, [0.0, 0.0, 2.0]),
    (22, [0.0, 0.0, 2.0]),
    (-20, [-1.0, -1.0, -1.0]),
    (40, None),
    (60, [0.0, 0.0, 0.0]),
    (61, [0.0, 0.0, 0.0]),
    (80, [1.0, None, 0.0]),
    (81, [1.0, math.nan, 0.0]),
    (82, [math.inf, 0.0, 0.0]),
    (83, []),
    (100, [1.0, 0.0]),
    (None, [0.0, 0.1, 1.0]),
]


def write_corpus(corpus_dir, is_empty=False):
    tables = {
        "documents": (
            EDGE_CASE_DOCUMENTS,
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "labels": (EDGE_CASE_LABELS, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "embeddings": (
            EDGE_CASE_EMBEDDINGS,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, schema) in tables.items():
        columns = {
            column: pa.array(values, dtype)
            for (column, dtype), values in zip(schema.items(), zip(*rows))
        }
        table = pa.table(
            columns | {column: ["noise"] * len(rows) for column in CONFLICTING_COLUMNS}
        )
        pq.write_table(
            table[:0] if is_empty else table, Path(corpus_dir) / f"{name}.parquet"
        )
    return str(corpus_dir)


def input_rows(input_dir, table, *columns):
    return to_tuples(read_input(input_dir, table).select(columns))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def min_component_ids(ids, adjacency):
    """Return the smallest non-null id in each node's connected component, given a symmetric adjacency matrix."""
    labels = {}
    for start in range(len(ids)):
        if start not in labels:
            members, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()].nonzero()[0].tolist()) - members
                members |= unvisited
                stack += unvisited
            labels |= dict.fromkeys(
                members,
                min(
                    (ids[node] for node in members if ids[node] is not None),
                    default=None,
                ),
            )
    return [labels[node] for node in range(len(ids))]
