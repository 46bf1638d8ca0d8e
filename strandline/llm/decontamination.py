"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Texts are converted to templates in which those three token types are typed slots. Sliding windows over the templates
are hashed and joined. Matches at the same offset form an alignment, whose slots must be substituted consistently. No
Python runs on executors.

An item is aligned only where one of its anchor windows matches. Boilerplate shared by many items, such as an
instruction, is then checked at its expected position, so it neither fans out the join to all of those items nor flags
the document as a leak.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.groups import filter_by_id
from strandline.operators.joins import skew_safe_join
from strandline.runtime import materialize

# Words and symbols treated as units when they follow a number. Plurals ending in -s are added automatically.
UNITS = """
% percent $ € £ ¥ dollar cent euro pound pence yen rupee
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
inch inches ft foot feet yard mile
mg g kg milligram gram kilogram ton tonne oz ounce lb
ml mL l milliliter liter millilitre litre cup pint quart gallon
ms sec second min minute h hr hour day week month year
mph kph degree celsius fahrenheit kelvin watt volt joule calorie byte kb kB mb gb acre hectare
""".split()
# The Bloom filter has at most 2**FILTER_WORD_BITS 64-bit words, regardless of benchmark size.
FILTER_WORD_BITS = 21

_NUMBER, _NAME, _UNIT = 1, 2, 3
_CURRENCIES = "$€£¥"
# Scripts without spaces, in which each character is a token: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿ぁ-ヺ㐀-鿿豈-﫿\x{20000}-\x{323AF}"
_LETTER_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]"
_CAPITALISED_PATTERN = rf"\p{{Lu}}\p{{Ll}}{_LETTER_PATTERN}*"
_TOKEN_PATTERN = rf"{_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN}){{0,2}}|{_LETTER_PATTERN}+|[0-9]+(?:[.,/:][0-9]+)*|[%{_CURRENCIES}{_UNSPACED_SCRIPT_RANGES}]"

# Matches a run of capitalised words that is too long to be a name.
_TITLE_CASE_PATTERN = r"\p{Lu}(?<!\p{L}.)(?:[\p{L}\p{M}'’-]*+\P{L}++\p{Lu}){3}"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    An alignment must cover `min_tokens` tokens, or all of a shorter item. A window with fewer than `min_literals`
    literal (non-slot) tokens is too generic as a template, so it is extended in each direction until it has that many.
    The unextended window matches only if its slot values match too.

    Text shared by more than `max_sharing` differently worded items does not count towards a leak. An item shorter than
    a window must occur verbatim, and one with fewer than `min_words` words must be the document's entire text.
    """

    window: int = 8
    min_tokens: int = 13
    min_literals: int = 4
    max_sharing: int = 3
    min_words: int = 3


def _tokenize_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with its `tokens` and their `codes`: the slot type, or the hash of a literal token.

    A name is up to three capitalised words. Punctuation, whitespace and the case of literal tokens are ignored.
    """
    units = [*UNITS, *[f"{unit}s" for unit in UNITS if unit.isalpha()]]

    def is_number(token: Column) -> Column:
        return F.ascii(token).between(ord("0"), ord("9"))

    def encode_token(token: Column, index: Column) -> Column:
        lowercased = F.lower(token)
        is_unit = token.isin(*_CURRENCIES) | is_number(
            F.get("tokens", index - 1)
        ) & lowercased.isin(units)
        is_name = (token != lowercased) & (token != F.upper(token))
        # Fast path: most tokens start with a lowercase ASCII letter and need no case conversion.
        fast_path = F.when(
            (token >= "a") & (token < "{") & ~token.isin(units), F.xxhash64(token)
        )
        code = (
            fast_path.when(is_number(token), _NUMBER)
            .when(is_unit, _UNIT)
            .when(is_name, _NAME)
        )
        return code.otherwise(F.xxhash64(lowercased))

    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn("codes", F.transform("tokens", encode_token))


def _is_slot(code: Column) -> Column:
    return code.between(_NUMBER, _UNIT)


def _explode_windows(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per window with its `start` and `template` hash, retaining the text's arrays without copying."""
    last_start = F.size("codes") - config.window
    # Use explode_outer so that Catalyst does not recompute each template just to check that it is non-empty.
    starts = F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    template_hash = F.xxhash64(
        *[F.get("codes", F.col("start") + i) for i in range(config.window)]
    )
    return (
        _tokenize_templates(texts)
        .withColumn("start", starts)
        .dropna(subset=["start"])
        .withColumn("template", template_hash)
    )


def _extend_windows(
    windows: DataFrame, config: MatchConfig, max_extension: Column
) -> DataFrame:
    """Return each window, plus its shortest forward and backward extensions if it has too few literal tokens.

    An extension adds at most `max_extension` tokens. Each row spans `first` to `last` in `near_codes` and
    `near_tokens`. These start at token index `origin` and are sliced first to avoid copying a long text per window.
    """
    start = F.col("start")
    min_literals = config.min_literals
    n_literals = sum(
        (~_is_slot(F.get("codes", start + i))).cast("int") for i in range(config.window)
    )
    margin = F.when(n_literals < min_literals, max_extension).otherwise(0)
    with_origin = windows.withColumn("margin", margin).withColumn(
        "origin", F.greatest(start - F.col("margin"), F.lit(0))
    )
    first = start - F.col("origin")
    last = first + config.window - 1
    bounds = (F.col("origin") + 1, last + 1 + F.col("margin"))
    with_context = with_origin.withColumns(
        {f"near_{name}": F.slice(name, *bounds) for name in ("codes", "tokens")}
    )

    def find_extension_bound(begin: Column, end: Column) -> Column:
        literal_indices = F.filter(
            F.sequence(begin, end), lambda index: ~_is_slot(F.get("near_codes", index))
        )
        return F.get(literal_indices, min_literals - 1)

    def make_span(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("first"), end.alias("last"))

    extensions = [
        make_span(first, find_extension_bound(first, F.size("near_codes") - 1)),
        make_span(find_extension_bound(last, F.lit(0)), last),
    ]
    spans = F.when(
        F.col("margin") > 0, F.array(make_span(first, last), *extensions)
    ).otherwise(F.array(make_span(first, last)))
    return with_context.select("*", F.inline_outer(spans)).dropna(
        subset=["first", "last"]
    )


def _build_keyed_windows(
    windows: DataFrame, config: MatchConfig, max_extension: Column
) -> DataFrame:
    """Return the windows and their extensions with `start`, `kinds`, lowercase `values` and the join `key`."""
    bounds = (F.col("first") + 1, F.col("last") - F.col("first") + 1)
    codes, tokens = (F.slice(name, *bounds) for name in ("near_codes", "near_tokens"))
    values = F.split(F.lower(F.array_join(tokens, "\t")), "\t")
    span_cols = {
        "start": F.col("origin") + F.col("first"),
        "kinds": codes,
        "values": values,
    }
    extended = _extend_windows(windows, config, max_extension).withColumns(span_cols)
    n_literals = F.size(F.filter("kinds", lambda code: ~_is_slot(code)))
    join_key = F.when(n_literals >= config.min_literals, F.xxhash64("kinds")).otherwise(
        F.xxhash64("values")
    )
    return extended.withColumn("key", join_key)


def _expand_case_variants(docs: DataFrame) -> DataFrame:
    """Return each text, plus a lowercase variant if it contains Title Case, where every word would parse as a name."""
    lowercase_flags = F.when(
        F.col("text").rlike(_TITLE_CASE_PATTERN), F.lit([False, True])
    ).otherwise(F.lit([False]))
    variants = docs.select(
        "doc_id", "text", F.explode_outer(lowercase_flags).alias("is_lowered")
    )
    return variants.withColumn(
        "text", F.when(F.col("is_lowered"), F.lower("text")).otherwise(F.col("text"))
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return one row per distinct text with its smallest id, `n_copies`, `n_tokens` and template hash (`wording`).

    Items in the same `family` differ only in their slot values, and repeat values at the same positions.
    """
    by_text = benchmark.select("item_id", "text").distinct().groupBy("text")
    deduplicated = by_text.agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("n_copies")
    )
    slot_tokens = F.filter("tokens", lambda _, index: _is_slot(F.get("codes", index)))
    slot_values = F.transform(slot_tokens, lambda token: F.lower(token))
    tokenized = _tokenize_templates(
        deduplicated.withColumn("written", F.col("text"))
    ).withColumn("slots", slot_values)
    family_hash = F.xxhash64(
        "codes", F.transform("slots", lambda value: F.array_position("slots", value))
    )
    derived_cols = {
        "n_tokens": F.size("codes"),
        "wording": F.xxhash64("codes"),
        "family": family_hash,
    }
    return tokenized.withColumns(derived_cols).select(
        "item_id", "n_copies", "written", *derived_cols
    )


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Build windows for each item variant (`form`): the original, and lowercase to match copies with changed case."""
    variants = items.withColumn(
        "text", F.explode(F.array_distinct(F.array("written", F.lower("written"))))
    )
    windows = _explode_windows(
        variants.withColumn("form", F.xxhash64("written", "text")).drop("written"),
        config,
    )
    return _build_keyed_windows(
        windows.withColumn("item_tokens", F.size("codes")), config, F.col("item_tokens")
    ).select(
        *[
            "template",
            "key",
            "item_id",
            "n_copies",
            "form",
            "wording",
            "family",
            "kinds",
            "item_tokens",
        ],
        F.col("start").alias("item_start"),
        F.col("values").alias("item_values"),
    )


def _item_token_span() -> Column:
    return F.struct(
        F.col("item_start").alias("first"),
        (F.col("item_start") + F.size("kinds") - 1).alias("last"),
    )


def _covered_tokens(condition: Column) -> Column:
    """Aggregate the distinct item token indices covered by the windows that satisfy `condition`."""
    spans = F.collect_set(F.when(condition, _item_token_span()))
    return F.array_distinct(
        F.flatten(
            F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
        )
    )


def _mark_anchors(
    windows: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the windows with an `is_anchor` flag, and the `shared` token indices of each item variant.

    A variant's anchors are its non-boilerplate windows, or its rarest windows if it has none. Within a family, only
    the item with the smallest id anchors each key.
    """
    wording_counts = windows.groupBy("key").agg(
        F.count_distinct("wording").alias("n_wordings")
    )
    first_ids = windows.groupBy("key", "family").agg(F.min("item_id").alias("first_id"))
    with_counts = windows.join(wording_counts, "key").join(first_ids, ["key", "family"])
    n_wordings = F.col("n_wordings")
    shared_tokens = _covered_tokens(n_wordings > config.max_sharing).alias("shared")
    min_wordings = F.min(n_wordings).alias("rarest")
    variant_stats = materialize(
        with_counts.groupBy("form").agg(shared_tokens, min_wordings)
    )
    is_distinctive = n_wordings <= F.greatest("rarest", F.lit(config.max_sharing))
    is_anchor = (is_distinctive & F.col("item_id").eqNullSafe(F.col("first_id"))).alias(
        "is_anchor"
    )
    return materialize(
        with_counts.join(variant_stats, "form").select(*windows.columns, is_anchor)
    ), variant_stats.drop("rarest")


def _apply_bloom_filter(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Drop nearly all non-matching windows map-side, using a broadcast blocked Bloom filter of bounded size."""
    word_index = F.shiftrightunsigned("template", 64 - FILTER_WORD_BITS).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(template >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    filter_words = items.groupBy(word_index).agg(F.bit_or(mask).alias("set_bits"))
    probed = windows.withColumn("word", word_index).join(
        F.broadcast(filter_words), "word"
    )
    return probed.filter(F.col("set_bits").bitwiseAND(mask) == mask)


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value maps to a single document value, and that distinct names stay distinct."""

    def is_unique(pairs: Column, field: str) -> Column:
        return F.size(
            F.array_distinct(F.transform(pairs, lambda pair: pair[field]))
        ) == F.size(pairs)

    name_pairs = F.filter(substitutions, lambda pair: pair["kinds"] == _NAME)
    return is_unique(substitutions, "item_values") & is_unique(name_pairs, "values")


def _match_candidates(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join candidates to anchor windows, then add the non-anchor matches at the same alignment offset."""
    offset = F.col("start") - F.col("item_start")
    anchor_matches = skew_safe_join(
        candidates, item_windows.filter("is_anchor"), ["key"], is_stored=True
    ).withColumn("offset", offset)
    non_anchors = item_windows.filter("NOT is_anchor")
    join_cols = ["doc_id", "is_lowered", "key", "start"]
    if non_anchors.isEmpty():
        return anchor_matches
    alignments = anchor_matches.select(
        "doc_id", "is_lowered", "form", "offset"
    ).distinct()
    expected = skew_safe_join(alignments, non_anchors, ["form"], is_stored=True)
    expected = expected.withColumn(
        "start", F.col("offset") + F.col("item_start")
    ).withColumn("place", F.struct(*join_cols))
    non_anchor_matches = expected.join(
        candidates.select(F.struct(*join_cols).alias("place"), "values"), "place"
    )
    return anchor_matches.unionByName(non_anchor_matches.drop("place"))


def _find_template_alignments(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows, shared_tokens = _mark_anchors(
        materialize(_build_item_windows(items, config)), config
    )
    doc_windows = _apply_bloom_filter(
        _explode_windows(_expand_case_variants(docs), config), item_windows
    )
    # An extension longer than the longest benchmark window cannot match.
    max_length = item_windows.agg(F.max(F.size("kinds"))).first()[0] or config.window
    candidates = _build_keyed_windows(
        doc_windows, config, F.lit(max_length - config.window)
    )
    matches = _match_candidates(
        materialize(
            candidates.select("doc_id", "is_lowered", "key", "start", "values")
        ),
        item_windows,
    )
    substitutions = F.filter(
        F.arrays_zip("kinds", "item_values", "values"),
        lambda token: _is_slot(token["kinds"]),
    )
    alignments = matches.groupBy(
        "doc_id", "is_lowered", "item_id", "n_copies", "form", "item_tokens", "offset"
    ).agg(
        _covered_tokens(F.lit(True)).alias("matched"),
        _covered_tokens(F.col("values") == F.col("item_values")).alias("verbatim"),
        _is_consistent_substitution(
            F.array_distinct(F.flatten(F.collect_set(substitutions)))
        ).alias("is_consistent"),
    )

    def has_min_coverage(covered_col: str) -> Column:
        """Check the coverage thresholds. Items with few distinctive tokens must match more of their boilerplate too."""
        n_total = F.col("item_tokens")
        min_tokens = F.lit(config.min_tokens)
        n_distinctive = n_total - F.size("shared")
        n_required = (
            F.when(n_distinctive == 0, n_total)
            .when(n_distinctive < config.window, F.least(n_total, min_tokens))
            .otherwise(0)
        )
        return (
            F.size(F.array_except(covered_col, "shared"))
            >= F.least(n_distinctive, min_tokens)
        ) & (F.size(covered_col) >= n_required)

    return skew_safe_join(alignments, shared_tokens, ["form"], is_stored=True).select(
        *["doc_id", "is_lowered", "item_id", "n_copies", "offset"],
        F.size("matched").alias("n_matched"),
        F.size("verbatim").alias("n_verbatim"),
        F.size(F.array_intersect("matched", "shared")).alias("n_shared"),
        "is_consistent",
        (
            has_min_coverage("verbatim")
            | has_min_coverage("matched") & F.col("is_consistent")
        ).alias("is_leak"),
    )


def _find_short_item_alignments(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame | None:
    """Find full-length matches of items shorter than a window. Return None if there are no such items."""
    items = items.select("item_id", "n_copies", F.lower("written").alias("text"))
    # Safe to collect: the number of distinct lengths is less than the window size.
    lengths = _tokenize_templates(items).agg(F.collect_set(F.size("tokens"))).first()[0]
    if not lengths:
        return None
    prefix_config = replace(config, window=min(lengths))
    length = F.col("length")
    span_hash = F.xxhash64(length, F.slice("tokens", F.col("start") + 1, length))
    items = materialize(
        _explode_windows(items, prefix_config)
        .filter("start = 0")
        .withColumn("length", F.size("tokens"))
    )
    prefix_matches = _apply_bloom_filter(
        _explode_windows(
            docs.select("doc_id", F.lower("text").alias("text")), prefix_config
        ),
        items,
    )
    spans = prefix_matches.withColumn("length", F.explode(F.lit(lengths)))
    spans = spans.filter((length >= config.min_words) | (length == F.size("tokens")))
    items = items.select("item_id", "n_copies", span_hash.alias("template"))
    candidates = _apply_bloom_filter(
        spans.select("doc_id", "start", "length", span_hash.alias("template")), items
    )
    return skew_safe_join(
        materialize(candidates), items, ["template"], is_stored=True
    ).selectExpr(
        *[
            "doc_id",
            "true AS is_lowered",
            "item_id",
            "n_copies",
            "start AS offset",
            "length AS n_matched",
        ],
        *[
            "length AS n_verbatim",
            "0 AS n_shared",
            "true AS is_consistent",
            "true AS is_leak",
        ],
    )


def find_benchmark_alignments(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find every position where a document matches a distinctive window of a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `offset` (the document token aligned with the item's first token), `n_matched` and
    `n_verbatim` (item tokens matched as a template and verbatim), `n_shared` (matched tokens that are boilerplate),
    `is_consistent` and `is_leak`. A leak has enough coverage either verbatim, or as a template with consistent slots.
    Items with identical text are aligned once under their smallest id, with their count in `n_copies`; items that
    differ only in slot values also use the smallest id. `is_lowered` marks matches against the lowercase variant of a
    text, in which names must match the item's names.
    """
    items = materialize(_deduplicate_items(benchmark))
    alignments = _find_template_alignments(docs, items, config)
    short_alignments = _find_short_item_alignments(
        docs, items.filter(F.col("n_tokens").between(1, config.window - 1)), config
    )
    return (
        alignments
        if short_alignments is None
        else alignments.unionByName(short_alignments)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag the documents that leak a benchmark item.

    Returns one row per input row: `doc_id`, `contaminated`, `n_items` (the number of leaked items), and the `item_id`
    and `n_matched` token count of the longest leak. Ties go to the smallest `item_id`.

    Null or empty texts and items never match, and long texts are not truncated. Rows with the same id, including null,
    are treated as one document, and duplicate items count once. Other columns are ignored. An empty benchmark leaves
    every document clean, and empty input produces an empty result.
    """
    leaks = find_benchmark_alignments(docs, benchmark, config).filter("is_leak")
    longest_leaks = leaks.groupBy("doc_id", "item_id").agg(
        *[F.max(name).alias(name) for name in ("n_copies", "n_matched")]
    )
    leak_stats = longest_leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sum("n_copies").alias("n_items"),
        F.min(F.struct(-F.col("n_matched"), "item_id"))["item_id"].alias("item_id"),
        F.max("n_matched").alias("n_matched"),
    )
    joined = docs.select("doc_id").join(
        leak_stats, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_items", "n_matched")
    ]
    return joined.select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), *counts, "item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` considers clean, preserving all columns."""
    leaks = find_benchmark_alignments(docs, benchmark, config).filter("is_leak")
    return filter_by_id(docs, leaks.select("doc_id").distinct(), "anti")
