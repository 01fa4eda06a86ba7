"""Finding benchmark text in a corpus with an Aho-Corasick automaton.

Every window of consecutive words of every test question and answer goes into an automaton. A document is normalised in
the same way and scanned, and the hits are mapped back to the original text. A benchmark too large for one automaton is
cut into parts: the distinct texts are then written out and scanned once more for each further part.
"""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barloom.errors import require
from barloom.llm.arrays import MIB
from barloom.operators.checkpoints import checkpoint_to_parquet
from barloom.operators.keys import union_all

# A word is made of ASCII letters and digits and of all characters beyond ASCII.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_SCHEMA = "array<struct<first: long, last: long, item_ids: array<string>>>"
_FINDING_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if one in ``one_word_in`` of its words, or more, lies in a window of a test item.

    A window has ``window_words`` words; a shorter item is one window. An automaton holds about ``automaton_bytes`` of
    windows, and takes some 40 times as much memory. A larger benchmark is cut into parts with one scan each.
    """

    window_words: int = 13
    one_word_in: int = 20
    automaton_bytes: int = 4 * MIB

    def __post_init__(self):
        require(
            min(self.window_words, self.one_word_in, self.automaton_bytes) >= 1,
            "all settings must be positive",
        )

    def applies(self, finding: Column) -> Column:
        """Whether a finding makes its document contaminated."""
        return (finding["n_hit"] > 0) & (
            finding["n_hit"] * self.one_word_in >= finding["n_words"]
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Every row with ``n_words``, ``n_hit``, sorted ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``; an item's question and answer may be one row or several. A span is a
    stretch of hit words, in code points of the original text, its end exclusive. A null text has no words, and an item
    without an id is found but not listed. Columns of the same names are replaced.
    """
    added = [*StructType.fromDDL(_FINDING_SCHEMA).names, "contaminated"]
    scanned = _scan_documents(documents.drop(*added), benchmark, rule)
    return scanned.select(
        "row.*", "finding.*", rule.applies(col("finding")).alias("contaminated")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """The rows that are not contaminated, unchanged."""
    return (
        _scan_documents(documents, benchmark, rule)
        .where(~rule.applies(col("finding")))
        .select("row.*")
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Every document as the struct ``row``, with its ``finding``. The last scan takes in the hits of earlier ones."""
    windows = checkpoint_to_parquet(
        _build_benchmark_ngrams(benchmark, rule.window_words)
    )
    size = F.sum(octet_length(concat_ws(" ", "window", "item_ids")))
    parts = math.ceil((windows.agg(size).first()[0] or 1) / rule.automaton_bytes)
    rows = documents.select(struct("*").alias("row"))
    text = col("row.text")

    def scanner(part: int) -> "_Scanner":
        return _Scanner(
            windows.where(pmod(xxhash64("window"), parts) == part).toArrow()
        )

    earlier = lit(None).cast(_HITS_SCHEMA)
    if parts > 1:
        texts = (
            rows.select(sha2(text, 256).alias("digest"), text)
            .groupBy("digest")
            .agg(F.min("text").alias("text"))
        )
        texts, found = checkpoint_to_parquet(texts), []
        for part in range(1, parts):
            found.append(
                checkpoint_to_parquet(
                    texts.select(
                        "digest", explode(scanner(part).hits(col("text"))).alias("hit")
                    )
                )
            )
        hits = (
            union_all(*found)
            .groupBy("digest")
            .agg(collect_list("hit").alias("earlier"))
        )
        rows = rows.join(hits, sha2(text, 256).eqNullSafe(col("digest")), "left")
        earlier = col("earlier")
    return rows.select("row", scanner(0).finding(text, earlier).alias("finding"))


def _build_benchmark_ngrams(benchmark: DataFrame, length: int) -> DataFrame:
    """Every distinct normalised window, with the ids of the items that have it."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(r"[0-9a-z\x80-\x{10FFFF}]+"), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words")).where(
        "size(words) > 0"
    )
    firsts = sequence(lit(1), greatest(F.size("words") - length + 1, lit(1)))
    windows = transform(
        firsts, lambda first: array_join(F.slice("words", first, length), " ")
    )
    listed = items.select("item_id", explode(windows).alias("window"))
    return listed.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


@dataclass(frozen=True)
class _Scanner:
    """Column functions over a bounded table of windows. Each task builds the automaton once."""

    windows: pa.Table

    def hits(self, text: Column) -> Column:
        """The first and last word of every occurrence of a window, with its items."""
        arrow_type = to_arrow_type(StructType.fromDDL(_HITS_SCHEMA))

        @arrow_udf(_HITS_SCHEMA)
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = self._automaton()
            for texts in batches:
                yield pa.array(
                    [_scan_text(automaton, text.as_py() or "")[1] for text in texts],
                    arrow_type,
                )

        return scan(text)

    def finding(self, text: Column, earlier: Column) -> Column:
        """What the occurrences of these windows, with the ``earlier`` ones, amount to."""
        arrow_type = to_arrow_type(StructType.fromDDL(_FINDING_SCHEMA))

        @arrow_udf(_FINDING_SCHEMA)
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            automaton = self._automaton()
            for texts, known in batches:
                pairs = zip(texts.fill_null(""), known.to_pylist())
                yield pa.array(
                    [
                        _build_finding(automaton, text.as_py(), hits or [])
                        for text, hits in pairs
                    ],
                    arrow_type,
                )

        # Otherwise a filter on the finding would be given a scan of its own.
        return scan.asNondeterministic()(text, earlier)

    def _automaton(self) -> ahocorasick.Automaton:
        """Windows are spelled in UTF-8 bytes, between spaces so that only whole words match."""
        automaton = ahocorasick.Automaton()
        for window, item_ids in zip(
            self.windows["window"].to_pylist(), self.windows["item_ids"].to_pylist()
        ):
            automaton.add_word(
                f" {window} ".encode().decode("latin-1"), (window.count(" "), item_ids)
            )
        automaton.make_automaton()
        return automaton


def _scan_text(automaton: ahocorasick.Automaton, text: str) -> tuple[int, list[dict]]:
    """The number of words in the text, and its hits."""
    words = text.encode().translate(_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""])
    matches = (
        list(automaton.iter(normalised.decode("latin-1"))) if len(automaton) else []
    )
    if not matches:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
    lasts = (np.searchsorted(spaces, [end for end, _ in matches]) - 1).tolist()
    hits = [
        {"first": last - gaps, "last": last, "item_ids": ids}
        for last, (_, (gaps, ids)) in zip(lasts, matches)
    ]
    return len(words), hits


def _build_finding(
    automaton: ahocorasick.Automaton, text: str, earlier: list[dict]
) -> tuple:
    n_words, hits = _scan_text(automaton, text)
    hits += earlier
    stretches: list[list[int]] = []
    for first, last in sorted((hit["first"], hit["last"]) for hit in hits):
        if stretches and first <= stretches[-1][1] + 1:
            stretches[-1][1] = max(stretches[-1][1], last)
        else:
            stretches.append([first, last])
    places = [word.span() for word in _WORD_PATTERN.finditer(text)] if hits else []
    item_ids = sorted({item_id for hit in hits for item_id in hit["item_ids"]})
    spans = [(places[first][0], places[last][1]) for first, last in stretches]
    return n_words, sum(last - first + 1 for first, last in stretches), item_ids, spans
