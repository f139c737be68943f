"""Detect benchmark contamination in documents using a prefix-filtered set similarity join in plain Spark SQL.

A benchmark item window and a document window of the same length are both sets of (shingle, offset) pairs. The item
window is contained if the document window has enough of its shingles. A match can miss only a few shingles, so it
must include one of the rarest, and only those are joined. Length and positional filters prune the candidates, and
the rest are verified word by word.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.corpus import select_document_texts
from rentlake.llm.joins import broadcast_if_small, bloom_filter_join
from rentlake.scratch import materialize

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Join one more shingle than the prefix requires, so the positional filter can reject chance matches.
_EXTRA_PREFIX = 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Return each document's `n_words`, sorted matching word positions (`hit_words`) and sorted matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. Words are compared after lowercasing A-Z and removing ASCII
    punctuation. Each item is split into sliding windows of `window` words; a shorter item is a single window. A
    document window matches if it has at least a `containment` fraction of an item window's shingles at the same
    offsets. A containment of 1 requires identical words.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate items count
    once; an item with a null id still matches words but is not listed. Documents with a null id are dropped,
    duplicate ids count once, and other columns are not read. Empty `documents` yields no rows, and an empty
    `benchmark` yields no matches.
    """
    if not (window > 0 and shingle > 0 and 0 < containment <= 1):
        raise ValueError(
            "Expected a positive window and shingle, and a containment above 0 and at most 1."
        )
    texts = _ensure_parallelism(select_document_texts(documents))
    item_windows = materialize(_build_item_windows(benchmark, window))
    window_shingles = materialize(
        _build_window_shingles(item_windows, shingle, containment)
    )
    scan_results = materialize(_find_shingle_matches(texts, window_shingles))
    matches = scan_results.filter(F.col("token").isNotNull())
    candidates = _find_candidate_windows(
        matches, materialize(_select_prefix_shingles(window_shingles, matches))
    )
    hits = materialize(
        _verify_candidates(texts, candidates, item_windows, shingle, containment)
    )

    hit_words = hits.select(
        "doc_id",
        F.explode(F.sequence("start", F.col("start") + F.size("words") - 1)).alias(
            "at"
        ),
    )
    hit_items = hits.select("doc_id", "words").distinct().join(item_windows, "words")
    return (
        scan_results.groupBy("doc_id")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(
            hit_words.groupBy("doc_id").agg(_sorted_set("at").alias("hit_words")),
            "doc_id",
            "left",
        )
        .join(
            hit_items.groupBy("doc_id").agg(_sorted_set("item_id").alias("item_ids")),
            "doc_id",
            "left",
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
        )
    )


def _ensure_parallelism(texts: DataFrame) -> DataFrame:
    """Repartition if there are too few non-empty partitions to keep the cores busy. The check reads only the ids."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_nonempty_partitions = texts.select(F.spark_partition_id()).distinct().count()
    return texts.repartition(n_cores) if n_nonempty_partitions * 2 <= n_cores else texts


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (`item_id`, `words`) windows, with a hash of the words as `window_id`."""
    items = benchmark.select(
        "item_id", _tokenize(F.col("text").cast("string")).alias("words")
    )
    starts = _window_starts(F.size("words"), F.least(F.size("words"), F.lit(window)))
    windows = items.select("*", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start") + 1, window).alias("words")
    )
    return windows.distinct().withColumn("window_id", F.xxhash64("words"))


def _build_window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per `token` and `offset` of each distinct window, with the window's `allowed_misses`."""
    length = F.size("words")
    width = F.least(length, F.lit(shingle_words))
    offsets = F.explode(_window_starts(length, width)).alias("offset")
    return (
        item_windows.select("window_id", "words")
        .distinct()
        .select("*", offsets)
        .select(
            "window_id",
            "offset",
            length.alias("length"),
            width.alias("width"),
            _allowed_misses(length - width + 1, containment).alias("allowed_misses"),
            F.xxhash64(F.slice("words", F.col("offset") + 1, width)).alias("token"),
        )
    )


def _find_shingle_matches(texts: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Return every `position` where a document contains a benchmark `token`, with the document's `n_words`.

    Each document's first position is kept even without a match, so the same pass yields all word counts.
    """
    # Safe to collect: the number of distinct widths is bounded by the shingle size.
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [1]
    benchmark_tokens = materialize(window_shingles.select("token").distinct())
    position = F.explode_outer(_window_starts(F.col("n_words"), F.col("width"))).alias(
        "position"
    )
    shingles = (
        texts.select("doc_id", _tokenize("text").alias("words"))
        .select(
            "*",
            F.size("words").alias("n_words"),
            F.explode(F.lit(widths)).alias("width"),
        )
        .select("*", position)
        .select(
            "doc_id",
            "n_words",
            "position",
            _shingle_hash_at("words", F.col("position"), widths).alias("shingle"),
        )
    )
    joined = bloom_filter_join(
        shingles,
        benchmark_tokens.withColumn("shingle", F.col("token")),
        "shingle",
        "left",
    )
    return joined.filter(
        F.col("token").isNotNull() | (F.coalesce("position", F.lit(0)) == 0)
    ).drop("shingle")


def _select_prefix_shingles(window_shingles: DataFrame, found: DataFrame) -> DataFrame:
    """Select each window's `prefix_size` rarest shingles by corpus frequency, omitting any that never occur."""
    frequencies = materialize(
        found.groupBy("token").agg(F.count("*").alias("frequency"))
    )
    prefix_size = F.least(
        F.col("allowed_misses") + 1 + _EXTRA_PREFIX,
        F.col("length") - F.col("width") + 1,
    )
    by_rarity = Window.partitionBy("window_id").orderBy(
        F.col("frequency").asc_nulls_first(), "token", "offset"
    )
    return (
        window_shingles.join(frequencies, "token", "left")
        .withColumns(
            {"rarity": F.row_number().over(by_rarity), "prefix_size": prefix_size}
        )
        .filter(
            (F.col("rarity") <= F.col("prefix_size")) & F.col("frequency").isNotNull()
        )
        .select(
            "token", "window_id", "offset", "length", "prefix_size", "allowed_misses"
        )
    )


def _find_candidate_windows(found: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `start` of each document window that may contain an item window."""
    aligned = found.join(broadcast_if_small(prefixes), "token").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    is_in_bounds = (F.col("start") >= 0) & (
        F.col("start") + F.col("length") <= F.col("n_words")
    )
    # Too many misses within the prefix rule out a candidate, even if every remaining shingle matches.
    can_reach_overlap = F.col("prefix_size") - F.col("count") <= F.col("allowed_misses")
    grouped = aligned.filter(is_in_bounds).groupBy(
        "doc_id", "start", "length", "window_id", "prefix_size", "allowed_misses"
    )
    return (
        grouped.count()
        .filter(can_reach_overlap)
        .select("doc_id", "start", "length", "window_id")
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    item_windows: DataFrame,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Compare candidates word by word and return the `doc_id`, `start` and item `words` of confirmed matches."""
    spans = F.collect_list(F.struct("start", "length", "window_id")).alias("places")
    candidate_docs = materialize(candidates.groupBy("doc_id").agg(spans))
    passages = (
        bloom_filter_join(texts, candidate_docs, "doc_id")
        .select("doc_id", "places", _tokenize("text").alias("all_words"))
        .select("doc_id", "all_words", F.inline("places"))
        .select(
            "doc_id",
            "start",
            "window_id",
            F.slice("all_words", F.col("start") + 1, "length").alias("passage"),
        )
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    offsets = _window_starts(F.size("words"), width)
    mismatches = F.filter(
        offsets,
        lambda i: F.slice("words", i + 1, width) != F.slice("passage", i + 1, width),
    )
    windows = materialize(item_windows.select("window_id", "words").distinct())
    is_contained = F.size(mismatches) <= _allowed_misses(F.size(offsets), containment)
    return (
        passages.join(windows, "window_id")
        .filter(is_contained)
        .select("doc_id", "start", "words")
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into words. One pass lowercases A-Z and maps separators to spaces, avoiding a regex split."""
    cleaned = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(cleaned, " "), "")


def _window_starts(length: Column, width: Column) -> Column:
    """Return the zero-based start of each `width`-word window in `length` words, or null if there are none."""
    return F.when(
        (length > 0) & (length >= width), F.sequence(F.lit(0), length - width)
    )


def _shingle_hash_at(words_col: str, position: Column, widths: Sequence[int]) -> Column:
    """Hash `width` words starting at `position`. Equivalent to hashing the slice, without building the array."""
    hashes = {
        width: F.xxhash64(
            *(F.col(words_col)[position + offset] for offset in range(width))
        )
        for width in widths
    }
    return F.coalesce(
        *(
            F.when(position.isNotNull() & (F.col("width") == width), hashes[width])
            for width in widths
        )
    )


def _allowed_misses(shingles: Column, containment: float) -> Column:
    return (
        shingles - F.ceil(shingles * F.lit(containment).cast("decimal(7, 6)"))
    ).cast("int")


def _sorted_set(column: str) -> Column:
    return F.sort_array(F.collect_set(column))
