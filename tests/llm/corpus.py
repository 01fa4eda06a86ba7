"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "ba be ce da do en fa ge he in ka la li ma ne no on pa re sa se ta te un ve".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "ONE",
    "Two  words",
    "tie tie tie tie tie tie",
    "it's they'll 'S don't   \n\n  x y  z \u0085 end  ",
    "Ärger ÄRGER ärger İß 日本語のテキスト 😀😀 👩‍👩‍👧 é",
    "nul\0inside \x1c\x1f ▁mark <|endoftext|> 12 345.6",
    "x" * 3000,
]


def prose(rng: random.Random, n_words: int, vocabulary: int = 3) -> str:
    """Generate sentences of random words with up to ``vocabulary`` syllables each."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, vocabulary)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows(seed: int = 0, long_words: int = 20_000) -> Rows:
    """Build rows of edge-case texts, regular texts and one very long text, plus a duplicate row and a null-ID row."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(3, 60), 1 + n % 3) for n in range(30)),
        prose(rng, long_words),
    ]
    rows = [(index * 7 - 20, text) for index, text in enumerate(texts)]
    return [*rows, rows[15], (None, "no id at all")]


def documents(
    spark: SparkSession, rows: Rows, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with string ``extra_columns`` to test name collisions."""
    schema = pa.schema({"doc_id": "int64", "text": "string"})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in extra_columns:
        table = table.append_column(name, pa.array(["own"] * len(rows), "string"))
    return spark.createDataFrame(table).coalesce(3)


def normalize_rows(rows: Iterable) -> list[str]:
    """Normalize rows for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component."""
    components = {doc_id: doc_id for doc_id in ids}
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return components
