"""Small synthetic test corpora and pure-Python reference implementations of several operators."""

import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "id count score size row key shard group page line kept n_lines token_ids component_id decoded".split()

SYLLABLES = {
    "en": "th he in er an re ed on es st".split(),
    "de": "sch ein ung keit ü zu ge ber lich ach".split(),
    "el": "κα το με πο λη σι να ρο θε γι".split(),
}


def generate_sentence(seed, num_words, lang="en"):
    """Generate a sentence of synthetic words from the given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def make_edge_case_documents(first_id):
    """Build rows covering nulls in every column, empty, blank and very long text, unusual whitespace and duplicates."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "oNE",
        "É\xa0é \x00 \x1f 😀",
        "x" * 70_000,
        generate_sentence("long", 60_000),
    ]
    rows = [(first_id + i, text, "en", "odd") for i, text in enumerate(texts)]
    unlabelled = (-(2**63), generate_sentence("unlabelled", 30), None, None)
    return [
        *rows,
        unlabelled,
        unlabelled,
        (None, generate_sentence("nameless", 30), "en", "odd"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).coalesce(3)


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def get_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_connected_components(ids, edges):
    components = {id: {id} for id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {id: min(members) for id, members in components.items()}


def find_jaccard_components(rows, width, percent):
    shingle_sets = [(id, get_shingles(text, width)) for id, text, *_ in rows]
    nodes = [(id, shingles) for id, shingles in shingle_sets if id is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if x & y and 100 * len(x & y) >= percent * len(x | y)
    ]
    component_ids = find_connected_components([id for id, _ in nodes], edges)
    return [(id, len(shingles), component_ids.get(id)) for id, shingles in shingle_sets]
