"""Detect benchmark questions in a corpus, including variants with substituted numbers, names or units.

Texts are normalized to templates of lowercase words and typed placeholders. Benchmark and document windows are
joined on their template hash, and matches with the same offset form an alignment. An alignment is accepted if it is
long enough and its substitutions are consistent: "Ann ... Ann ... Bob" may become "Eve ... Eve ... Tom", but not
three different names.

Each text is tokenized word by word and, if the result differs, again with values such as "Mary Ann" or "twenty-five"
as single tokens. This allows substitutions of a different length without losing matches to misdetected boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import (
    count_covered_positions,
    let,
    find_matches,
    text_or_empty,
    get_window_items,
    window_starts,
)
from eventlens.llm.frames import (
    ROW_KEY,
    null_safe_join,
    prepare_lookup_table,
    pack_rows,
    row_key_columns,
)

# Spelled-out numbers that appear in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen
""".split()

# Units of currency, length, mass, volume and time. UNIT_NOUNS also match with a plural "s".
UNIT_SYMBOLS = "$ € £ ¥ % ° percent mm cm km ft foot feet inch inches mph mg kg lb lbs oz ml".split()
UNIT_NOUNS = """
    cent dollar euro millimeter centimeter meter kilometer metre kilometre yard mile gram kilogram ounce pound ton
    liter litre cup pint gallon second minute hour day week month year degree
""".split()

# Common sentence-initial words that should not be treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and as at before but by each every find for from he her his how if in it its of on she so
    that the their then there these they this to we what when where which while who why with you
""".split()

# Abbreviated titles, treated as part of the following name.
TITLES = "Mr Mrs Ms Dr Prof".split()

_DIGITS = r"[0-9]++(?:[.,][0-9]+)*+"
_TOKEN = rf"\p{{L}}+|{_DIGITS}|[$€£¥%°]"
_NAME = r"^\p{Lu}.*\p{Ll}"
# A three-letter lookahead rejects most words before they are compared with every number word.
_NUMBER_START = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_PART = (
    rf"(?:{_DIGITS}|(?i:(?={_NUMBER_START})(?:{'|'.join(NUMBER_WORDS)}))(?!\p{{L}}))"
)
_NUMBER_SEPARATOR = "[ /:-]"
_MULTI_TOKEN_NUMBER = rf"{_NUMBER_PART}(?:(?:(?<=hundred|thousand) and |{_NUMBER_SEPARATOR}){_NUMBER_PART}){{1,7}}"
_NAME_PART = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(SENTENCE_OPENERS)})(?!\p{{L}}))\p{{L}}++"
)
_MULTI_TOKEN_NAME = (
    rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.|{_NAME_PART})(?:[ -]{_NAME_PART}){{1,3}}"
)
_MULTI_TOKEN_VALUE = f"{_MULTI_TOKEN_NUMBER}|{_MULTI_TOKEN_NAME}"


@dataclass(frozen=True, kw_only=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    Windows span ``window`` tokens, or the whole item if it is shorter. A window with fewer than ``min_fixed_words``
    non-placeholder words is too generic as a template and must match verbatim. Items with fewer tokens than that
    are skipped. An alignment must cover ``min_tokens`` tokens or the whole item. Its consistency is 1 if original
    and substituted values map one-to-one, and decreases with each value that maps to more than one counterpart.
    """

    window: int = 8
    min_fixed_words: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.85

    def __post_init__(self) -> None:
        if not 1 <= self.min_fixed_words <= self.window:
            raise ValueError("min_fixed_words must be from 1 to the window length")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it fully or partly contains.

    The result has ``doc_id``, ``item_id`` and the longest alignment's ``matched_tokens``, item ``coverage`` and
    ``reparameterised`` flag; ties prefer verbatim matches. Punctuation and whitespace are ignored, and lowercase and
    uppercase versions of an item also match. Clean documents are omitted. Null and empty texts on either side never
    match, null ids are preserved, duplicate rows are reported once, and empty inputs produce an empty result.
    """
    best = F.max(F.struct("matched_tokens", "verbatim", "coverage")).alias("best")
    pairs = (
        _find_alignments(documents, benchmark, config)
        .groupBy("doc_id", "item_id")
        .agg(best)
    )
    reparameterised = (~F.col("best.verbatim")).alias("reparameterised")
    return pairs.select(
        "doc_id", "item_id", "best.matched_tokens", "best.coverage", reparameterised
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text is flagged by `find_contamination`, keeping clean rows even if they share the same id."""
    contaminated_keys = prepare_lookup_table(
        _find_alignments(documents, benchmark, config).select(*ROW_KEY).distinct()
    )
    return null_safe_join(
        pack_rows(documents, *row_key_columns()),
        contaminated_keys,
        ROW_KEY,
        "left_anti",
    ).select("row.*")


def shape(token: Column) -> Column:
    """Replace a number, unit or name with its placeholder, and lowercase any other token."""

    def get_case_variants(vocabulary: list[str]) -> list[str]:
        return sorted(
            {
                variant
                for word in vocabulary
                for variant in (word, word.capitalize(), word.upper())
            }
        )

    units = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
    vocab_placeholder = F.when(
        token.isin(get_case_variants(NUMBER_WORDS)), "<number>"
    ).otherwise("<unit>")
    starts_with_lower = (token >= "a") & (token < "{")
    starts_with_digit = (token < ":") & (token >= "0")
    has_separator = token.contains(" ") | token.contains("-")
    return (
        F.when(token.isin(get_case_variants(NUMBER_WORDS + units)), vocab_placeholder)
        .when(
            starts_with_digit
            | (has_separator & token.rlike(f"^{_MULTI_TOKEN_NUMBER}")),
            "<number>",
        )
        .when(
            ~starts_with_lower
            & ~token.isin(get_case_variants(SENTENCE_OPENERS))
            & token.rlike(_NAME),
            "<name>",
        )
        .otherwise(F.lower(token))
    )


def _tokenize_variants(text: Column) -> Column:
    """Emit a (``reading``, ``tokens``) row with multi-word values merged and, if there are any, a word-by-word row."""

    def build_variants(tokens: Column) -> Column:
        has_multi_word_value = F.concat_ws("", tokens).rlike(_NUMBER_SEPARATOR)
        return F.when(
            has_multi_word_value, F.array(tokens, find_matches(text, _TOKEN))
        ).otherwise(F.array(tokens))

    return F.posexplode(
        let(
            find_matches(text, f"(?! )(?:{_MULTI_TOKEN_VALUE}|{_TOKEN})"),
            build_variants,
        )
    ).alias("reading", "tokens")


def _explode_windows(
    tokenized: DataFrame, window_sizes: Column, max_size: int
) -> DataFrame:
    """Explode ``tokens`` into one row per sliding window for each of ``window_sizes``, preserving other columns.

    Adds the window's ``size`` and ``start``, its template hash ``key``, and its pipe-delimited slot ``values``.
    """
    tokens, shapes, size, start = map(F.col, ("tokens", "shapes", "size", "start"))
    windows = (
        tokenized.withColumn(
            "shapes", F.transform(tokens, lambda token: F.xxhash64(shape(token)))
        )
        .withColumn("size", F.explode(window_sizes))
        .withColumn("start", F.explode(window_starts(tokens, size)))
    )
    hashes = [
        F.when(size > i, h)
        for i, h in enumerate(get_window_items(shapes, start, max_size))
    ]
    placeholders = [
        F.xxhash64(F.lit(name)) for name in ("<number>", "<unit>", "<name>")
    ]
    slot_values = (
        F.when(h.isin(*placeholders), token)
        for h, token in zip(hashes, get_window_items(tokens, start, max_size))
    )
    window_columns = {
        "key": F.xxhash64(*hashes),
        "values": F.lower(F.concat_ws("|", *slot_values)),
    }
    return windows.withColumns(window_columns).drop("tokens", "shapes")


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the window index for the original, lowercase and uppercase versions of each benchmark item."""
    case_variants = F.explode(
        F.array(text_or_empty(), F.lower(text_or_empty()), F.upper(text_or_empty()))
    )
    items = benchmark.select("item_id", case_variants.alias("text")).select(
        "item_id", _tokenize_variants(F.col("text"))
    )
    metadata = F.xxhash64("tokens").alias("spelling"), F.size("tokens").alias(
        "item_tokens"
    )
    items = items.select("item_id", "tokens", *metadata).filter(
        F.col("item_tokens") >= config.min_fixed_words
    )
    windows = _explode_windows(
        items.distinct(),
        F.array(F.least("item_tokens", F.lit(config.window))),
        config.window,
    )
    return windows.withColumnsRenamed({"start": "item_start", "values": "item_values"})


def _find_alignments(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the alignments that meet the thresholds. Each aggregates at most one entry per window of its item."""
    index = prepare_lookup_table(_build_benchmark_index(benchmark, config))
    window_sizes = F.lit(sorted(index.agg(F.collect_set("size")).first()[0])).cast(
        "array<int>"
    )
    tokenized = documents.select(
        *row_key_columns(), _tokenize_variants(text_or_empty())
    )
    matches = (
        _explode_windows(tokenized, window_sizes, config.window)
        .drop("size")
        .join(index, "key")
    )

    item_values, doc_values = (
        find_matches(F.col(name), "[^|]+") for name in ("item_values", "values")
    )
    is_verbatim = F.col("values") == F.col("item_values")
    valid_matches = matches.filter(
        is_verbatim | (F.col("size") - F.size(item_values) >= config.min_fixed_words)
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    slot_pairs = F.collect_set(
        F.arrays_zip(item_values.alias("original"), doc_values.alias("found"))
    )
    alignments = valid_matches.groupBy(
        *ROW_KEY, "reading", "item_id", "spelling", "item_tokens", "size", offset
    ).agg(
        count_covered_positions(F.collect_set("item_start"), F.col("size")).alias(
            "matched_tokens"
        ),
        count_covered_positions(
            F.collect_set(F.when(is_verbatim, F.col("item_start"))), F.col("size")
        ).alias("verbatim_tokens"),
        F.array_distinct(F.flatten(slot_pairs)).alias("slots"),
        F.bool_and(is_verbatim).alias("verbatim"),
    )

    min_tokens = F.least("item_tokens", F.lit(config.min_tokens))
    num_distinct_values = F.least(
        *(
            F.size(F.array_distinct(F.col("slots")[side]))
            for side in ("original", "found")
        )
    )
    is_consistent = num_distinct_values >= config.min_consistency * F.size("slots")
    is_match = (F.col("verbatim_tokens") >= min_tokens) | (
        (F.col("matched_tokens") >= min_tokens) & is_consistent
    )
    return alignments.filter(is_match).withColumn(
        "coverage", F.col("matched_tokens") / F.col("item_tokens")
    )
