"""Detect benchmark test items in documents with an Aho-Corasick automaton."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from castnet.functions.literals import identifier
from castnet.llm.documents import ROW_KEY, apply_text_udf
from castnet.llm.phrases import PhraseAutomaton, merge_spans
from castnet.llm.words import WORD_NORMALIZATION_TABLE
from castnet.operators.reduce import summarize, union_all
from castnet.sources.scratch import stage

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, `end`: bigint>>"
)
_MATCHES_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"

_WORDS_COVERED = """aggregate(
    spans,
    struct(0L AS words, 0L AS reached),
    (sofar, s) -> struct(
        sofar.words + greatest(0, s.end_word - greatest(s.first_word, sofar.reached)) AS words,
        greatest(sofar.reached, s.end_word) AS reached)).words"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 21,
) -> DataFrame:
    """Return each document's benchmark matches as `(doc_id, n_words, n_hit, item_ids, spans)`.

    `benchmark` must have an `item_id` and the `item_columns`, such as a question and an answer.
    Matching ignores case (A-Z), ASCII punctuation and whitespace. Items are matched by sliding
    windows of `window` words; shorter items are matched whole. `spans` holds the matched ranges
    as word indices and as code point offsets into the original text; `n_hit` counts their words.

    An item without words matches nothing. One with a null id matches but is not in `item_ids`.

    If the windows total at most about `automaton_bytes`, one automaton holds them all and each
    text is scanned once. A larger benchmark is split into automata of that size, with one scan
    each; spans from different automata may then overlap.
    """
    match_cols = _build_match_columns(benchmark, window, item_columns, automaton_bytes)
    matches, *other_dfs = (
        docs.selectExpr(ROW_KEY, "text")
        .select("row_key", match_col.alias("m"))
        .select("row_key", "m.*")
        for match_col in match_cols
    )
    if other_dfs:
        other_matches = summarize(
            union_all([stage(df).filter("size(spans) > 0") for df in other_dfs]),
            ["row_key"],
            more_ids="flatten(collect_set(item_ids))",
            more_spans="flatten(collect_set(spans))",
        )
        matches = matches.join(other_matches, "row_key", "left").selectExpr(
            "row_key",
            "n_words",
            "sort_array(array_union(item_ids, coalesce(more_ids, array()))) AS item_ids",
            "sort_array(array_union(spans, coalesce(more_spans, array()))) AS spans",
        )
    return matches.selectExpr(
        "row_key.doc_id", "n_words", f"{_WORDS_COVERED} AS n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 21,
) -> DataFrame:
    """Return the rows of `docs`, with all columns, that have no `find_contamination` matches."""
    *earlier_cols, last_col = _build_match_columns(
        benchmark, window, item_columns, automaton_bytes
    )
    for match_col in earlier_cols:
        docs = stage(docs.filter(size(match_col["spans"]) == 0))
    return docs.filter(size(last_col["spans"]) == 0)


def _build_match_columns(
    benchmark: DataFrame, window: int, item_columns: Sequence[str], automaton_bytes: int
) -> list[Column]:
    """Shard the benchmark and return one match column for each shard's automaton."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    text_exprs = ", ".join(
        f"binary(string({identifier(name)}))" for name in item_columns
    )
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"explode(array({text_exprs})) AS item"
    )
    items = items.filter("item IS NOT NULL")
    window_bytes = (
        window * items.selectExpr("coalesce(sum(length(item)), 0)").first()[0]
    )
    n_shards = window_bytes // automaton_bytes + 1
    match_cols = []
    for shard in range(n_shards):
        rows = items.filter(
            f"pmod(xxhash64(item_id, item), {n_shards}) = {shard}"
        ).collect()
        broadcast = benchmark.sparkSession.sparkContext.broadcast(
            {"items": list(map(tuple, rows))}
        )
        match_cols.append(
            apply_text_udf(partial(_scan, broadcast, window), _MATCHES_SCHEMA)
        )
    return match_cols


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window: int
) -> PhraseAutomaton:
    item_ids_by_phrase = defaultdict(set)
    for item_id, item in items:
        words = bytes(item).translate(WORD_NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_phrase[b" ".join(words[start : start + window])].add(item_id)
    return PhraseAutomaton(item_ids_by_phrase)


def _scan(shared: Broadcast, window: int, texts: Sequence[bytes]) -> Sequence:
    # Python workers cache broadcast values across tasks, so each builds the automaton only once.
    if "automaton" not in shared.value:
        shared.value["automaton"] = _build_automaton(shared.value["items"], window)
    return list(
        zip(*(_find_matches(shared.value["automaton"], text) for text in texts))
    )


def _find_matches(automaton: PhraseAutomaton, text: bytes) -> tuple:
    words = text.translate(WORD_NORMALIZATION_TABLE).split()
    matches = list(automaton.find(words))
    if not matches:
        return len(words), [], []
    item_ids = set().union(*(ids for _, _, ids in matches)) - {None}
    offsets = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    spans = merge_spans((start, end) for start, end, _ in matches)
    spans = [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
    ]
    return len(words), sorted(item_ids), spans
