"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = "ka lo mi ne su ta ré vo zu pi gon sha".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_WEIGHTS = [1 / rank**0.7 for rank in range(1, len(VOCABULARY) + 1)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row rest label score cuts cleaned kept count group payload content length start terms vector".split()


def random_words(chance: random.Random, count: int) -> list[str]:
    return chance.choices(VOCABULARY, _WEIGHTS, k=count)


def prose(chance: random.Random, count: int) -> str:
    return " ".join(random_words(chance, count))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = f"edit{chance.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_docs_df(spark, rows):
    """Build a three-partition DataFrame from ``(doc_id, text)`` pairs, with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def classes_by_brute_force(ids: list, is_linked) -> list[tuple]:
    """Return each row's ID, link count, connected component and kept flag, given a predicate on two row indices."""
    nodes = [node for node, doc_id in enumerate(ids) if doc_id is not None]
    adjacency = {
        node: [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    }
    components = {}
    for root in sorted(nodes, key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = ids[root]
                stack += adjacency[node]
    return [
        (
            doc_id,
            len(adjacency.get(i, [])),
            components.get(i),
            components.get(i) == doc_id,
        )
        for i, doc_id in enumerate(ids)
    ]
