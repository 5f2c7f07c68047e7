"""Benchmark contamination detection, including copies with different numbers, names and units.

Texts are normalized to templates, where those tokens become typed placeholders (slots). Template
windows are hashed and joined, and aligned windows are checked for slot consistency: a variant of a
question substitutes each value the same way throughout. A Bloom filter over the benchmark windows
drops non-matching corpus windows before the shuffle. The implementation uses only DataFrame
expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    initcap,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripmill.functions import quoted, let_bind
from tripmill.llm.bloom import BlockedBloomFilter
from tripmill.llm.words import select_texts_with_id
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import stash

# Slot type codes. A template represents every other token by its hash.
NUMBER, NAME, UNIT = 1, 2, 3

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time and money that form their plural with an s.
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()

# Irregular units, abbreviations and symbols.
OTHER_UNITS = """
    inch inches foot feet yen percent mm cm km ft mg kg oz lb lbs ml sec min hr hrs mph kph
    $ £ ¥ € ₹ %
""".split()

# Words that often start a sentence in a question. They aren't treated as names when capitalized.
SENTENCE_START_WORDS = """
    a after all an and at but by calculate do does each every find for from given he her his how i
    if in is it on she so suppose that the their then there these they this to we what when where
    which who why with you
""".split()

# Matches a word, a number with its separators, or a currency or percent sign.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}]*+|[0-9]++(?:[.,/:][0-9]++)*+|[$£¥€₹%]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows of `window` tokens must cover `min_tokens` of the item, or all of a shorter item. Aligned
    windows count if together they have `min_literals` non-slot tokens and at least `min_consistency`
    of their slots follow a single substitution. Otherwise only the strong (`firm`) matches count, if
    they are consistent. A window is strong if it matches verbatim or has `min_literals` on its own.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.9


def tokenize(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, dropping punctuation and whitespace."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)


def to_template(tokens: Column) -> Column:
    """Map each token to its slot type, or to a hash of its lowercase form if it is not a slot.

    A word is treated as a name if only its first letter is uppercase.
    """
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]

    def encode_token(token: Column, lower: Column) -> Column:
        is_capitalized = (
            (token != lower) & (token == initcap(token)) & (length(token) > 1)
        )
        return (
            when(token.between("0", ":") | lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(units), UNIT)
            .when(is_capitalized & ~lower.isin(SENTENCE_START_WORDS), NAME)
            .otherwise(xxhash64(lower))
        )

    return zip_with(
        tokens, transform(tokens, lambda token: F.lower(token)), encode_token
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document and item. `benchmark` needs `item_id` and `text`.

    `matched_tokens` out of `item_tokens` were found between the zero-based document positions
    `first_token` and `last_token`. `changed_slots` is 0 for a verbatim copy. An item shorter than a
    window matches wherever a document contains all of it. Null and empty texts never match. Items
    with identical tokens are reported once, under their smallest ID. Duplicate documents count once,
    documents with a null ID are dropped, and other columns are ignored.
    """
    index = stash(_build_benchmark_index(benchmark, config))
    might_match = BlockedBloomFilter.of(index, "key").might_contain(col("key"))
    tokenized = select_texts_with_id(docs).select(
        "doc_id", tokenize(col("text")).alias("tokens")
    )
    template_key, exact_key, is_strong = _window_keys(config.window, config)
    keys = [template_key, when(~is_strong, exact_key)]
    lengths = index.select("item.item_tokens").filter(
        col("item_tokens") < config.window
    )
    short_widths = sorted(width for (width,) in lengths.distinct().collect())
    keys += [key for width in short_widths for key in _window_keys(width, config)[:2]]
    windows = _explode_windows(tokenized, min(short_widths, default=config.window))
    windows = windows.withColumn("key", explode(array(*keys)))
    candidates = windows.filter(might_match).select(
        "doc_id", "key", "start", _window_words(config).alias("seen")
    )

    # One row per matched token. Windows are aligned if they have the same offset from the item.
    aligned_tokens = (
        candidates.join(broadcast_if_small(index), "key")
        .withColumn("seen", F.slice("seen", 1, size("words")))
        .select(
            "*", posexplode(arrays_zip("words", "kinds", "seen")).alias("step", "token")
        )
        .selectExpr(
            "doc_id",
            "item",
            "firm",
            "start - item_start AS shift",
            "item_start + step AS place",
            "token.kinds AS kind",
            "token.words AS asked",
            "token.seen AS seen",
        )
    )
    slot = when(_is_slot(col("kind")), struct("place", "kind", "asked", "seen"))
    alignments = aligned_tokens.groupBy("doc_id", "item", "shift").agg(
        collect_set("place").alias("places"),
        collect_set(slot).alias("slots"),
        collect_set(when(col("firm"), col("place"))).alias("firm_places"),
        collect_set(when(col("firm"), slot)).alias("firm_slots"),
    )
    all_consistent, strong_consistent = (
        _slot_consistency(col(name)) >= config.min_consistency
        for name in ("slots", "firm_slots")
    )
    accept_all = (
        size("places") - size("slots") >= config.min_literals
    ) & all_consistent
    positions = when(accept_all, col("places")).when(
        strong_consistent, col("firm_places")
    )
    is_changed = expr(
        "exists(slots, slot -> slot.place = place AND slot.asked != slot.seen)"
    )
    matches = (
        alignments.withColumn("place", explode(positions))
        .groupBy("doc_id", "item")
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            size(collect_set(when(is_changed, col("place")))).alias("changed_slots"),
            expr("min(place + shift) AS first_token"),
            expr("max(place + shift) AS last_token"),
        )
    )
    has_min_tokens = col("matched_tokens") >= least(
        "item.item_tokens", lit(config.min_tokens)
    )
    metric_cols = matches.columns[2:]
    return matches.filter(has_min_tokens).select(
        "doc_id", "item.item_id", "item.item_tokens", *metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    contaminated_ids = stash(
        find_contamination(docs, benchmark, config).select("doc_id").distinct()
    )
    clean_docs = docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")
    return clean_docs.select(*map(quoted, docs.columns))


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each window of each benchmark item under every join key that a copy could have.

    The keys hash its template, its template after lowercasing (which hides names), and its words.
    An item with fewer than `min_literals` non-slot tokens in total can only match by its words.
    """
    by_tokens = benchmark.groupBy(tokenize(col("text").cast("string")).alias("tokens"))
    items = by_tokens.agg(F.min("item_id").alias("item_id")).filter(size("tokens") > 0)
    item = struct("item_id", size("tokens").alias("item_tokens"), xxhash64("tokens"))
    lower_tokens = transform("tokens", lambda token: F.lower(token))
    num_literals = size(
        F.filter(to_template(lower_tokens), lambda kind: ~_is_slot(kind))
    )
    case_variants = items.select(
        item.alias("item"),
        (num_literals >= config.min_literals).alias("worded"),
        posexplode(array("tokens", lower_tokens)).alias("folded", "tokens"),
    )
    template_key, exact_key, is_strong = _window_keys(config.window, config)
    keyed = _explode_windows(case_variants, config.window).select(
        "item",
        col("start").alias("item_start"),
        _window_words(config).alias("words"),
        stack(
            lit(2), when(col("worded"), template_key), is_strong, exact_key, lit(True)
        ).alias("key", "firm"),
        F.slice("template", col("start") + 1, config.window).alias("kinds"),
        "folded",
    )
    windows = keyed.filter("key IS NOT NULL").groupBy(
        "key", "item", "item_start", "words"
    )
    return windows.agg(
        min_by("kinds", "folded").alias("kinds"), F.max("firm").alias("firm")
    )


def _explode_windows(tokenized: DataFrame, width: int) -> DataFrame:
    """Return one row per sliding window, with its `start` offset into `tokens` and `template`."""
    last_start = greatest(size("template") - width, lit(0))
    templates = tokenized.withColumn("template", to_template(col("tokens")))
    return templates.withColumn("start", explode(sequence(lit(0), last_start)))


def _window_keys(width: int, config: MatchConfig) -> tuple[Column, Column, Column]:
    """Return a window's template hash, its word hash, and whether it meets `min_literals`."""
    kinds = [get("template", col("start") + offset) for offset in range(width)]
    num_literals = sum(when(~_is_slot(kind), 1).otherwise(0) for kind in kinds)
    words = (F.lower(get("tokens", col("start") + offset)) for offset in range(width))
    return xxhash64(*kinds), xxhash64(*words), num_literals >= config.min_literals


def _window_words(config: MatchConfig) -> Column:
    window = F.slice("tokens", col("start") + 1, config.window)
    return split(F.lower(array_join(window, " ")), " ")


def _is_slot(kind: Column) -> Column:
    return (kind >= NUMBER) & (kind <= UNIT)


def _slot_consistency(slots: Column) -> Column:
    """Return one minus the ratio of substitution conflicts to slots.

    A conflict is an additional replacement for the same value, or two names mapped to one value.
    """

    def count_distinct(structs: Column, *fields: str) -> Column:
        values = transform(
            structs, lambda slot: struct(*(slot[field] for field in fields))
        )
        return size(array_distinct(values))

    one_to_many = count_distinct(slots, "asked", "seen") - count_distinct(
        slots, "asked"
    )
    many_to_one = let_bind(
        F.filter(slots, lambda slot: slot["kind"] == NAME),
        lambda names: count_distinct(names, "asked", "seen")
        - count_distinct(names, "seen"),
    )
    return 1 - (one_to_many + many_to_one) / greatest(size(slots), lit(1))
