"""Small test corpora. All texts, labels and credentials here are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ke mi no su ta re lo vi ñe ça 語 Zu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    address bucket copies count digest doc draw epochs group kept label length lone minimiser place
    row score shard shard_id size slot span start text_hash threshold weight""".split()


def generate_text(seed, n_words):
    """Generate deterministic nonsense text that shares no long word sequence with other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Build edge cases: null, empty, blank and long texts, duplicate rows and IDs, and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one",
        "a\xa0b\x0bc\x1cd\0 🙂",
        generate_text("long", 90_000),
    ]
    duplicate_row = (first_id + 50, generate_text("twice", 60))
    duplicate_id_rows = [
        (first_id + 51, generate_text(seed, 60)) for seed in ("first", "second")
    ]
    null_id_rows = [(None, generate_text("nobody", 60)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *null_id_rows,
    ]


def documents(spark, rows, sources=None, partitions=3):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def stored_rows(data_dir):
    """Read the documents table in ``data_dir`` as (doc_id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def normalize_rows(rows):
    """Convert Spark rows or tuples to a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(edges):
    """Map each node to the smallest ID in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
