"""Document quality scoring based on histogram distance from typical prose.

Each language's reference profile has two histograms fitted on the corpus: character classes, and
the most common words versus all others. The word histogram also has a zero-probability bin for
symbol-only tokens. All-caps text and runs of symbols shift the character histogram; menus, keyword
lists and keyword stuffing shift the word histogram. The metric is Jensen-Shannon distance (0 to 1).

Only built-in Spark functions are used. Fitting shuffles only aggregates; scoring needs no shuffle.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    grouping,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from eventpulse.llm.words import WHITESPACE_TOKEN_PATTERN
from eventpulse.operators.lineage import discard, materialize
from eventpulse.operators.summaries import frequent_items, summarize, value_count

# Regex character classes, without the brackets. Unmatched characters form one additional class.
_SPACES = r"\x20\x09-\x0D"
_BREAKS = r"\x09-\x0D"
_LOWERCASE_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}¿、。，"
_CLASS_COUNT = 7

_BASE_SYMBOLS = r"[#*$%&|<>]"
_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = ("base_failed", "character_distance", "word_distance", "kept")

# Shares are summed as fixed-point integers so that profiles do not depend on row order.
_FIXED_POINT_SCALE = 10**7

# Minimum relative frequency of a common word, which caps each language at 1,000 common words.
_MIN_COMMON_SHARE = 0.001
_MAX_COMMON_LETTERS = 32

# Keeps the sketch error below a quarter of _MIN_COMMON_SHARE, so no common word is missed.
_SKETCH_COUNTERS = 10_000
_MAX_CANDIDATES = 2_000


@dataclass(frozen=True)
class ReferenceProfile:
    """Expected distributions for prose in a language. `lang=None` is the corpus-wide profile."""

    lang: str | None
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.22
    max_word_distance: float = 0.22
    # Short texts are noisier, so thresholds are widened by these multiples of the divergence
    # expected from sampling noise. Characters are correlated, so they vary more than words.
    character_leeway: float = 20.0
    word_leeway: float = 1.5


def fit_reference_profiles(
    docs: DataFrame,
    num_common_words: int = 16,
    min_chars: int = 200,
    min_documents: int = 10,
    max_languages: int = 200,
) -> list[ReferenceProfile]:
    """Fit corpus-wide and per-`lang` profiles on all texts of at least `min_chars` characters.

    Class shares are medians across documents, so they are robust to a minority of low-quality text.
    Word shares are means that weight documents equally regardless of length. The `max_languages`
    largest languages get a profile if they have at least `min_documents` documents. Documents with
    any other or a null language contribute only to the corpus-wide profile. Rows are not
    deduplicated, and empty input returns no profiles.
    """
    texts = docs.filter(length("text") >= min_chars).select(
        col("lang").cast("string"), "text"
    )
    class_shares = _let(_count_char_classes(col("text")), _normalize_counts)
    doc_shares = texts.select("lang", _evaluate_once(class_shares).alias("shares"))
    # Rounding bounds the number of distinct values the exact median has to keep in memory.
    medians = [
        F.median(F.round(col("shares")[index], 3)) for index in range(_CLASS_COUNT)
    ]
    language_stats = (
        doc_shares.rollup("lang")
        .agg(
            (grouping("lang") == 1).alias("pooled"),
            F.count("*").alias("documents"),
            array(*medians).alias("medians"),
        )
        .filter(
            col("pooled")
            | col("lang").isNotNull() & (col("documents") >= min_documents)
        )
        .orderBy(desc("documents"), "lang")
        .take(max_languages + 1)
    )
    common_words = _find_common_words(
        texts, {row.lang: row.documents for row in language_stats}
    )
    return [
        ReferenceProfile(
            row.lang,
            tuple(median / (sum(row.medians) or 1) for median in row.medians),
            dict(common_words[row.lang][:num_common_words]),
        )
        for row in language_stats
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[ReferenceProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add base metrics, distances to the nearest reference profiles, and a `kept` flag to `docs`.

    The base metrics count whitespace-delimited words (`n_words`), their characters (`word_chars`),
    the symbols `#*$%&|<>` (`n_symbols`), non-blank lines that duplicate an earlier line
    (`n_dup_lines`), and words covered by repeated trigrams (`n_repeat_words`). `base_failed` flags
    texts that are too short or too repetitive. All others are kept unless `character_distance` or
    `word_distance` exceeds its threshold.

    Distances use the nearest profile, so an incorrect or null `lang` is not penalized. The word
    check is skipped for languages without a profile. If `profiles` is empty, both distances are
    null and both checks pass. Each input row produces one output row. Null or empty text has zero
    words and fails; long text is not truncated. Other columns are preserved unless their names
    collide with the added columns.
    """
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    text = coalesce(col("text").cast("string"), lit(""))
    doc_metrics = docs.drop(*_BASE_METRICS, *_RESULT_COLUMNS).select(
        struct("*").alias("row"), inline(array(_compute_metrics(text, vocabulary)))
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    scored_docs = doc_metrics.withColumns(
        {
            "word_chars": _count_word_chars(col("class_counts")),
            "base_failed": base_failed,
            "character_distance": when(n_words > 0, _character_distance(profiles)),
            "word_distance": when(n_words > 0, _word_distance(profiles)),
        }
    )

    num_word_bins = (
        max((len(profile.word_shares) for profile in profiles), default=0) + 1
    )
    is_char_outlier = col("character_distance") > _distance_threshold(
        rules.max_character_distance,
        rules.character_leeway,
        _CLASS_COUNT,
        _array_sum("class_counts"),
    )
    is_word_outlier = col("word_distance") > _distance_threshold(
        rules.max_word_distance, rules.word_leeway, num_word_bins, n_words
    )
    lang = col("row.lang").cast("string")
    profiled_langs = [p.lang for p in profiles if p.lang is not None and p.word_shares]
    rejected = is_char_outlier | is_word_outlier & (
        lang.isNull() | lang.isin(profiled_langs)
    )
    kept = ~col("base_failed") & ~coalesce(rejected, lit(False))
    return scored_docs.withColumn("kept", kept).select(
        "row.*", *_BASE_METRICS, *_RESULT_COLUMNS
    )


def _find_common_words(
    texts: DataFrame, doc_counts: dict[str | None, int]
) -> dict[str | None, list[tuple[str, float]]]:
    """Return each language's common lowercase words and their mean shares, most frequent first.

    A word must reach the minimum share both overall and averaged per document. Only candidates from
    a frequent-items sketch are counted exactly, which avoids shuffling the full vocabulary.
    """
    profiled_lang = when(col("lang").isin(list(doc_counts)), col("lang"))
    tokenized = texts.select(
        profiled_lang.alias("lang"), _words(col("text")).alias("words")
    )
    word_weight = try_divide(lit(_FIXED_POINT_SCALE), size("words")).cast("bigint")
    # Use explode_outer: a plain explode would add a filter that tokenizes each text again.
    words = tokenized.withColumn("weight", word_weight).withColumn(
        "word", explode_outer("words")
    )
    candidates = materialize(_find_candidate_words(words))

    lang_doc_count = when(lit(False), 0)
    for lang, count in doc_counts.items():
        lang_doc_count = lang_doc_count.when(col("lang").eqNullSafe(lang), count)
    # Safe to broadcast: there are at most _MAX_CANDIDATES short words per profile.
    rows = (
        words.join(broadcast(candidates), col("word") == col("candidate"), "left")
        .groupBy("lang", "candidate")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
        .withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
        .groupBy("lang", col("candidate").alias("word"))
        .agg(F.sum("count").alias("count"), F.sum("weight").alias("weight"))
        .withColumn("total", F.sum("count").over(Window.partitionBy("lang")))
        .withColumn("share", col("weight") / _FIXED_POINT_SCALE / lang_doc_count)
        .filter(least("share", col("count") / col("total")) >= _MIN_COMMON_SHARE)
        .filter(col("word").isNotNull())
        .collect()
    )
    discard(candidates)

    common_words: dict[str | None, list[tuple[str, float]]] = {
        lang: [] for lang in doc_counts
    }
    for row in sorted(rows, key=lambda row: (-row.weight, row.word)):
        common_words[row.lang].append((row.word, row.share))
    return common_words


def _find_candidate_words(words: DataFrame) -> DataFrame:
    """Find `candidate` words that may be common in any `lang`, which also covers the whole corpus."""
    # A UTF-8 character takes up to four bytes. Longer words would only bloat the sketches.
    short_words = words.filter(octet_length("word") <= 4 * _MAX_COMMON_LETTERS)
    frequent_words = frequent_items(col("word"), _MAX_CANDIDATES, _SKETCH_COUNTERS)
    return (
        summarize(
            short_words, "lang", total=value_count(col("word")), frequent=frequent_words
        )
        .select("total", inline("frequent"))
        .filter(col("count") / col("total") >= _MIN_COMMON_SHARE / 2)
        .filter(
            col("item").rlike(rf"\A[{_LOWERCASE_LETTERS}]{{1,{_MAX_COMMON_LETTERS}}}\z")
        )
        .select(col("item").alias("candidate"))
        .distinct()
    )


def _compute_metrics(text: Column, vocabulary: list[str]) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACES}]"))
    n_dup_lines = _let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    return _let(
        _words(text),
        lambda words: struct(
            size(words).cast("bigint").alias("n_words"),
            regexp_count(text, lit(_BASE_SYMBOLS)).cast("bigint").alias("n_symbols"),
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            _repeated_trigram_words(words).cast("bigint").alias("n_repeat_words"),
            _count_char_classes(text).alias("class_counts"),
            size(F.filter(words, _is_symbol_only)).alias("bare_marks"),
            _value_counts(F.filter(words, lambda word: word.isin(vocabulary))).alias(
                "word_counts"
            ),
        ),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WHITESPACE_TOKEN_PATTERN), 0)


def _is_symbol_only(word: Column) -> Column:
    """Check whether a word has no letters or digits. Most start with a-z and skip the regex."""
    return ((word < "a") | (word >= "{")) & ~word.rlike(r"[\p{L}\p{N}]")


def _repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, using sorting to find duplicates.

    A cheap first pass sorts keys with a 32-bit hash in the high bits and the position in the low
    bits. The few remaining candidates are then sorted by their text to rule out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def build_sort_key(last_word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)[:-1], last_word), 32) + start

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    keys = transform(F.slice(words, 3, size(words)), build_sort_key)
    candidates = _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicates_by_key(
        transform(candidates, resolve_trigram), lambda trigram: trigram["run"]
    )
    positions = transform(
        duplicates, lambda trigram: array(*(trigram["start"] + n for n in range(3)))
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep values whose `key` occurs more than once. The key must be a prefix of the sort order."""

    def select_duplicates(sorted_values: Column) -> Column:
        tie_indices = F.filter(
            sequence(lit(0), size(sorted_values)),
            lambda index: key(get(sorted_values, index))
            == key(get(sorted_values, index + 1)),
        )
        dup_indices = array_union(
            tie_indices, transform(tie_indices, lambda index: index + 1)
        )
        return transform(dup_indices, lambda index: get(sorted_values, index))

    return _let(sort_array(values), select_duplicates)


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct value to its count."""

    def build_entries(arr: Column) -> Column:
        return transform(
            array_distinct(arr),
            lambda value: struct(value, size(arr) - size(array_remove(arr, value))),
        )

    return map_from_entries(_let(values, build_entries))


def _count_char_classes(text: Column) -> Column:
    """Count spaces, lowercase, line breaks, uppercase, digits, punctuation and other characters.

    Classes are stripped one at a time. Spaces and a-z go first: they form long runs that take few
    regex matches to remove, leaving little text for the slower Unicode classes.
    """

    def get_remaining_lengths(remaining: Column, classes: list[str]) -> Column:
        if not classes:
            return array(lit(0))
        stripped = regexp_replace(remaining, f"[{classes[0]}]+", "")
        return _let(
            stripped,
            lambda s: array_prepend(get_remaining_lengths(s, classes[1:]), length(s)),
        )

    # Java regex uses a lookup table for enumerated characters, which is faster than a range check.
    remaining_text = regexp_replace(text, f"[ {string.ascii_lowercase}]+", "")
    classes = [_LOWERCASE_LETTERS, _BREAKS, _UPPERCASE_LETTERS, _DIGITS, _PUNCTUATION]
    initial_lengths = array(length(text), length(replace(text, lit(" "))))
    return _let(
        concat(initial_lengths, get_remaining_lengths(remaining_text, classes)),
        lambda lengths: array(
            *(lengths[i] - lengths[i + 1] for i in range(_CLASS_COUNT))
        ),
    )


def _count_word_chars(class_counts: Column) -> Column:
    n_spaces = class_counts[0]
    n_breaks = class_counts[2]
    return _array_sum(class_counts).cast("bigint") - n_spaces - n_breaks


def _character_distance(profiles: Sequence[ReferenceProfile]) -> Column:
    expected = lit([list(profile.class_shares) for profile in profiles])
    distances = transform(
        expected.cast("array<array<double>>"),
        lambda shares: _jensen_shannon(_normalize_counts(col("class_counts")), shares),
    )
    return array_min(distances)


def _word_distance(profiles: Sequence[ReferenceProfile]) -> Column:
    share_maps = [
        map_from_arrays(lit(list(shares)), lit(list(shares.values())))
        for shares in (profile.word_shares for profile in profiles)
        if shares
    ]

    def get_word_share(word: Column) -> Column:
        return coalesce(try_element_at("word_counts", word), lit(0)) / col("n_words")

    def append_other_bin(shares: Column) -> Column:
        return array_append(shares, greatest(1 - _array_sum(shares), lit(0.0)))

    def compute_distance(share_map: Column) -> Column:
        observed = transform(map_keys(share_map), get_word_share)
        observed = array_append(observed, col("bare_marks") / col("n_words"))
        expected = array_append(map_values(share_map), 0.0)
        return _jensen_shannon(
            _let(observed, append_other_bin), append_other_bin(expected)
        )

    return array_min(
        transform(
            array(*share_maps).cast("array<map<string, double>>"), compute_distance
        )
    )


def _jensen_shannon(left: Column, right: Column) -> Column:
    def kl_term(p: Column, q: Column) -> Column:
        return coalesce(p * log2(try_divide(2 * p, p + q)), lit(0.0))

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_array_sum(terms), lit(0.0)))


def _distance_threshold(
    max_distance: float, leeway: float, num_bins: int, sample_size: Column
) -> Column:
    sampling_divergence = try_divide(
        lit((num_bins - 1) / (8 * math.log(2))), sample_size
    )
    return sqrt(max_distance**2 + leeway * sampling_divergence)


def _normalize_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Catalyst does not inline it at each reference."""
    return explode(array(value))
