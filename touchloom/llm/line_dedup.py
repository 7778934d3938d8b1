"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as a set of words. With words sorted by ascending corpus frequency, two similar lines must share
one of their first few words, so only lines with a common *prefix* token are compared (PPJoin: Xiao, Wang, Lin and
Yu, 2008). Length and positional filters, plus a bitmap of each line's rarer words, then prune nearly all dissimilar
pairs without reading their text. The filters have no false negatives. The remaining candidates are verified on
their full word sets, with each word represented by a 64-bit hash.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    document_key,
    lookup_join,
    wrap_rows,
)
from touchloom.llm.text import evaluate_once, is_not_blank, split_line, split_lines
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize, scratch_scope, temporary_settings

SIMILARITY_THRESHOLD = 0.8
HOT_TOKEN_LINES = 128
JOIN_PASSES = 2

_COUNT_SLOTS = 1 << 18
# Spark aggregates in a fast hash map until it fills up, and the default capacity fits only a quarter of the slots.
_AGG_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        _COUNT_SLOTS.bit_length()
    )
}
_LEVEL_BITS = 7
_LEVELS_PER_DOUBLING = 3
_PIVOTS_PER_HOT_TOKEN = 8
_LINES_PER_BLOCK = 16_384
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_BITMAP_COLUMNS = ("bitmap_low", "bitmap_high")
_BITMAP_BITS = 64 * len(_BITMAP_COLUMNS)
_SUMMARY_COLUMNS = ("line_id", "size", *_BITMAP_COLUMNS)


def remove_repeated_lines(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Apply ``dedup_lines`` to ``docs``, preserving all rows and columns and updating ``n_chars`` on changed rows."""
    cleaned = dedup_lines(docs, similarity)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("removed_lines") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def dedup_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    hot_token_lines: int = HOT_TOKEN_LINES,
    join_passes: int = JOIN_PASSES,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``similarity`` with any earlier line.

    Lines are ordered by ``doc_id`` and then by position in the text. The earlier line may be in the same
    document, and may itself be removed. Returns ``row`` (a struct of all columns), the new ``text``, and
    ``removed_lines`` (zero-based line numbers). ``hot_token_lines`` and ``join_passes`` do not affect the result.

    Blank lines and null or empty texts are preserved. If all lines are removed, the row is kept with empty text.
    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are treated as one
    document and get the same result. Empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    with scratch_scope(docs.sparkSession) as persist_result:
        join = _SimilarityJoin(
            docs,
            _JaccardThreshold(
                *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
            ),
        )
        # Keep the first occurrence of each exact duplicate, unless it is itself a near duplicate of an earlier line.
        duplicates = join.distinct.filter("copies > 1").select(
            *_DIGEST_COLUMNS, F.col("place").alias("spared")
        )
        to_remove = materialize(
            union_by_name(
                [
                    duplicates,
                    join.later_lines(hot_token_lines, join_passes).select(
                        *_DIGEST_COLUMNS
                    ),
                ]
            )
        )
        removed = lookup_join(
            _explode_lines(docs).drop("line"), to_remove, _DIGEST_COLUMNS
        ).filter("NOT place <=> spared")
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed")
        removals = persist_result(
            removed.select("place.*").groupBy(*DOCUMENT_KEY).agg(line_numbers)
        )

    rows = lookup_join(wrap_rows(docs, *document_key()), removals, DOCUMENT_KEY, "left")
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        _drop_lines(F.col("row.text"), F.col("removed"))
    )
    return rows.select(
        "row", text.alias("text"), F.ifnull("removed", F.array()).alias("removed_lines")
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def concat_kept_lines(all_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(kept_indices, lambda line_no: all_lines[line_no])
        )

    return evaluate_once(split_lines(text), concat_kept_lines)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus sort key (``place``) and a 128-bit digest."""
    texts = docs.select(*document_key(), "text")
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(split_lines("text")).alias("line_no", "line")
    )
    sort_key = corpus_sort_key("text_hash", "line_no").alias("place")
    digest = (
        F.xxhash64(F.lit(col_name), "line").alias(col_name)
        for col_name in _DIGEST_COLUMNS
    )
    return lines.filter(is_not_blank(F.col("line"))).select(sort_key, "line", *digest)


def _build_word_frequency_levels(docs: DataFrame) -> Column:
    """Build a fixed-length array of corpus word frequencies, indexed by the low bits of the word hash.

    Each entry stores a log-scale level in the high bits of a long, so it can be prepended to the word hash.

    An array lookup avoids joining every word in the corpus to its count and regrouping by line. Words that collide
    on a slot share a count, which is harmless: any consistent global token order keeps the join exact.
    """
    all_lines = docs.select(F.explode(split_lines("text")).alias("line"))
    words = all_lines.select(F.explode(split_line(F.col("line"))).alias("word")).filter(
        F.octet_length("word") > 0
    )
    slots = words.select(_hash_slot(F.xxhash64("word")).alias("slot"))
    counts = (
        union_by_name(
            [slots, docs.sparkSession.range(_COUNT_SLOTS, numPartitions=1).toDF("slot")]
        )
        .groupBy("slot")
        .count()
    )
    level = F.least(
        F.floor(_LEVELS_PER_DOUBLING * F.log2("count")), F.lit(2**_LEVEL_BITS - 1)
    )
    by_slot = F.sort_array(F.collect_list(F.shiftleft("slot", _LEVEL_BITS + 1) + level))
    levels = F.transform(by_slot, lambda entry: F.shiftleft(entry, 63 - _LEVEL_BITS))
    with temporary_settings(docs.sparkSession, _AGG_HASH_MAP_CONF):
        return materialize(counts.agg(levels.alias("levels"))).scalar()


def _word_hashes() -> Column:
    """Return the distinct word hashes of the ``line`` column."""
    hashes = F.transform(split_line(F.col("line")), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _hash_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(_COUNT_SLOTS - 1)


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filter bounds for a Jaccard threshold of ``shared / total``. Integer arithmetic keeps borderline pairs exact."""

    shared: int
    total: int

    def probe_prefix(self, size: Column) -> Column:
        """Return the prefix length within which any similar line must share a token."""
        return (
            F.call_function(
                "div", size * (self.total - self.shared), F.lit(self.total)
            ).cast("int")
            + 1
        )

    def index_prefix(self, size: Column) -> Column:
        """Return the prefix length within which any similar line of equal or greater size must share a token."""
        slack = size * (self.total - self.shared)
        return (
            F.call_function("div", slack, F.lit(self.total + self.shared)).cast("int")
            + 1
        )

    def shortest_match(self, size: Column) -> Column:
        """Return the minimum token count of a similar line."""
        return size - self.probe_prefix(size) + 1

    def longest_match(self, size: Column, position: Column) -> Column:
        """Return the maximum token count of a similar line that shares no token before ``position``."""
        return (
            F.call_function(
                "div",
                (size - position) * (self.total + self.shared),
                F.lit(self.shared),
            )
            - size
        )

    def is_met(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether two sets with the given sizes and ``overlap`` meet the threshold."""
        return (
            overlap.cast("long") * (self.total + self.shared)
            >= (left_size + right_size).cast("long") * self.shared
        )


class _SimilarityJoin:
    """A set-similarity self-join over the distinct lines of a corpus."""

    def __init__(self, docs: DataFrame, threshold: _JaccardThreshold):
        self._docs = docs
        self._threshold = threshold
        self.distinct = materialize(self._summaries(_build_word_frequency_levels(docs)))

    def later_lines(self, hot_token_lines: int, passes: int) -> DataFrame:
        """Return the ``line_id`` and digest of each distinct line that is similar to an earlier one.

        One match is enough to remove a line. Near duplicates that share a hot token are resolved first, against a
        few early pivot lines and then against each other. In the main join they appear only on the index side,
        where the remaining lines can still match them. This avoids a quadratic self-join on hot tokens.
        """
        pivot_pairs = self._crowd_pairs(hot_token_lines)
        hot_lines = self._lines_of(pivot_pairs)
        pivot_matches = self._verified(pivot_pairs, hot_lines)
        residual_matches = self._stragglers(hot_lines, pivot_matches)
        flags = hot_lines.select("line_id", F.lit(True).alias("crowded"))
        flagged = lookup_join(self.distinct, flags, ["line_id"], "left").withColumn(
            "crowded", F.isnotnull("crowded")
        )

        size = F.col("size")
        index_prefix = self._threshold.index_prefix(size)
        min_size = F.when(
            F.col("crowded"), self._threshold.shortest_match(size)
        ).otherwise(size)
        max_size = self._threshold.longest_match(size, F.col("position"))
        # Each line probes only its own size band, but is indexed in every band that could contain a match.
        banded = flagged.withColumn("band", _size_band(min_size))
        probes = _build_postings(banded.filter("NOT crowded"), F.size("prefix"), "band")
        index = _build_postings(
            banded,
            F.when(F.col("crowded"), F.size("prefix")).otherwise(index_prefix),
            "crowded",
            "band",
        )
        index = index.withColumn(
            "band", F.explode(F.sequence("band", _size_band(max_size)))
        )
        is_candidate = (
            F.expr(
                "other.crowded OR other.size < one.size OR other.size = one.size AND other.line_id < one.line_id"
            )
            & self._positions_allow()
            & self._summaries_allow()
        )
        # Each pass joins a subset of the tokens and frees its shuffle files, which bounds disk usage.
        predicates = (F.col("token") % passes == pass_no for pass_no in range(passes))
        sides = (
            (
                _rekey_by_band(probes.filter(in_pass)),
                _rekey_by_band(index.filter(in_pass)),
            )
            for in_pass in predicates
        )
        pairs = union_by_name(
            materialize(_pairs(one, other, is_candidate)) for one, other in sides
        )
        return union_by_name(
            [
                pivot_matches,
                residual_matches,
                self._verified(pairs, self._lines_of(pairs)),
            ]
        )

    def _summaries(self, frequency_levels: Column) -> DataFrame:
        """Return one row per distinct line, with its first ``place``, ``copies``, ``_SUMMARY_COLUMNS`` and ``prefix``."""

        def to_sortable_token(word_hash: Column) -> Column:
            # Making the tokens non-nullable lets Spark sort them as primitives.
            level = F.coalesce(F.col("commonness")[_hash_slot(word_hash)], F.lit(0))
            return level.bitwiseOR(F.shiftrightunsigned(word_hash, _LEVEL_BITS + 1))

        def build_bitmap(head: Column, col_index: int) -> Column:
            masks = F.array(
                *(
                    F.expr(f"{int(bit // 64 == col_index)}L << {bit % 64}")
                    for bit in range(_BITMAP_BITS)
                )
            )

            def toggle_bit(acc: Column, token: Column) -> Column:
                return acc.bitwiseXOR(masks[token.bitwiseAND(_BITMAP_BITS - 1)])

            return F.aggregate(head, F.lit(0).cast("long"), toggle_bit).alias(
                _BITMAP_COLUMNS[col_index]
            )

        occurrences = _explode_lines(self._docs).withColumn(
            "commonness", frequency_levels
        )
        tokens = F.sort_array(F.transform(_word_hashes(), to_sortable_token))
        tokenised = occurrences.select(
            "place", *_DIGEST_COLUMNS, tokens.alias("tokens")
        )
        size = F.size("tokens").cast("long")
        # Slice the head in a separate projection. Inside the functions below, each slice would copy the whole line.
        head = F.slice("tokens", 1, self._head_size(size))
        heads = tokenised.select(
            "place", *_DIGEST_COLUMNS, size.alias("size"), head.alias("head")
        )
        bitmaps = (
            build_bitmap(F.col("head"), col_index)
            for col_index in range(len(_BITMAP_COLUMNS))
        )
        prefix_tokens = F.slice("head", 1, self._threshold.probe_prefix(F.col("size")))
        prefix = F.transform(
            prefix_tokens, lambda token: token.bitwiseAND(2**31 - 1)
        ).cast("array<int>")
        summaries = heads.select(
            "place", *_DIGEST_COLUMNS, "size", *bitmaps, prefix.alias("prefix")
        )
        by_line = summaries.groupBy(
            *_DIGEST_COLUMNS, "size", *_BITMAP_COLUMNS, "prefix"
        )
        distinct = by_line.agg(
            F.min("place").alias("place"), F.count("*").alias("copies")
        )
        return distinct.withColumn("line_id", F.monotonically_increasing_id())

    def _positions_allow(self) -> Column:
        """Build the positional filter: enough tokens must remain, assuming the join token is the first one shared."""
        return self._is_enough(
            F.expr("least(one.size - one.position, other.size - other.position)")
        )

    def _summaries_allow(self) -> Column:
        """Build the length and bitmap filters, which check that ``one`` and ``other`` can reach the required overlap.

        Each token in a line's *head* (its rarest tokens) flips one bit, so the Hamming distance between the bitmaps
        is a lower bound on the number of differing head tokens. Any other shared token lies beyond the head that
        ends first.
        """
        sizes = F.col("one.size"), F.col("other.size")
        head_sizes = [self._head_size(size) for size in sizes]
        hamming_distance = sum(
            F.expr(f"bit_count(one.{col_name} ^ other.{col_name})")
            for col_name in _BITMAP_COLUMNS
        )
        max_head_overlap = F.shiftright(sum(head_sizes) - hamming_distance, 1)
        max_tail_overlap = F.greatest(
            sizes[0] - head_sizes[0], sizes[1] - head_sizes[1]
        )
        return self._is_enough(F.least(*sizes)) & self._is_enough(
            max_head_overlap + max_tail_overlap
        )

    def _is_enough(self, overlap: Column) -> Column:
        return self._threshold.is_met(overlap, F.col("one.size"), F.col("other.size"))

    def _head_size(self, size: Column) -> Column:
        return F.least(2 * self._threshold.probe_prefix(size), size.cast("int"))

    def _crowd_pairs(self, hot_token_lines: int) -> DataFrame:
        """Pair each line that has a hot token (in over ``hot_token_lines`` prefixes) with that token's earlier pivots."""
        postings = _build_postings(
            self.distinct, self._threshold.index_prefix(F.col("size")), "place"
        )
        hot_tokens = materialize(
            postings.groupBy("token").count().filter(F.col("count") > hot_token_lines)
        )
        hottest_token = F.max(F.struct("count", "token"))["token"].alias("token")
        hot_lines = materialize(
            lookup_join(postings, hot_tokens, ["token"])
            .groupBy(*_SUMMARY_COLUMNS, "place")
            .agg(hottest_token)
        )
        salted_groups = hot_lines.groupBy(
            "token", F.pmod(F.xxhash64("place"), F.lit(_PIVOTS_PER_HOT_TOKEN))
        )
        pivots = salted_groups.agg(
            F.min(F.struct("place", *_SUMMARY_COLUMNS)).alias("leader")
        ).select("token", "leader.*")
        return materialize(
            _pairs(
                hot_lines,
                pivots,
                F.expr("other.place < one.place") & self._summaries_allow(),
            )
        )

    def _stragglers(self, hot_lines: DataFrame, pivot_matches: DataFrame) -> DataFrame:
        """Return the ``hot_lines`` that are not in ``pivot_matches`` but are similar to an earlier hot line.

        Word sets are compared inside a semi join, which emits no pairs and stops at a line's first match. Each
        token's postings are salted into blocks to bound task memory, and unmatched lines are replicated to each block.
        """
        if hot_lines.isEmpty():
            return pivot_matches
        summaries = lookup_join(
            self.distinct, hot_lines.select("line_id", "words"), ["line_id"]
        )
        flags = pivot_matches.select("line_id", F.lit(True).alias("settled"))
        summaries = materialize(
            lookup_join(summaries, flags, ["line_id"], "left").withColumn(
                "open", F.isnull("settled")
            )
        )
        postings = _build_postings(
            summaries,
            F.size("prefix"),
            "place",
            *_DIGEST_COLUMNS,
            "prefix",
            "words",
            "open",
        )
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("lines"), F.bool_or("open").alias("wanted")
        )
        n_blocks = F.ceil(F.col("lines") / _LINES_PER_BLOCK).alias("blocks")
        probe_tokens = materialize(
            token_stats.filter("wanted AND lines > 1").select("token", n_blocks)
        )
        postings = lookup_join(postings, probe_tokens, ["token"]).withColumn(
            "rarer", F.slice("prefix", 1, F.col("position"))
        )

        probes = (
            postings.filter("open")
            .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
            .alias("one")
        )
        index = postings.withColumn(
            "block", F.expr("pmod(xxhash64(line_id), blocks)")
        ).alias("other")
        is_candidate = (
            F.expr("other.place < one.place")
            & self._positions_allow()
            & self._summaries_allow()
        )
        # Compare each pair only on its first shared token.
        is_similar = (
            is_candidate
            & ~F.arrays_overlap("one.rarer", "other.rarer")
            & self._words_agree()
        )
        same_block = F.expr("one.token = other.token AND one.block = other.block")
        matched = probes.join(index.hint("merge"), same_block & is_similar, "left_semi")
        return materialize(matched.select("line_id", *_DIGEST_COLUMNS).distinct())

    def _lines_of(self, pairs: DataFrame) -> DataFrame:
        """Fetch only the lines referenced by ``pairs`` from the corpus, with their word hashes as ``words``."""
        if pairs.isEmpty():
            return self.distinct.select(
                "line_id", "place", *_DIGEST_COLUMNS, F.array().alias("words")
            ).filter("false")
        ids = pairs.select(
            F.explode(F.array("one_id", "other_id")).alias("line_id")
        ).distinct()
        line_keys = materialize(
            lookup_join(
                self.distinct.select("line_id", "place.*"),
                ids,
                ["line_id"],
                "left_semi",
            )
        )
        source_docs = lookup_join(
            self._docs.select(*document_key(), "text"),
            line_keys,
            DOCUMENT_KEY,
            "left_semi",
        )
        lines = lookup_join(
            _explode_lines(source_docs).select("*", "place.*"),
            line_keys,
            line_keys.drop("line_id").columns,
        )
        # Duplicate corpus rows yield the same lines. Deduplicate before hashing, as text is cheaper to shuffle.
        deduplicated = lines.select(
            "line_id", "place", *_DIGEST_COLUMNS, "line"
        ).distinct()
        return materialize(
            deduplicated.withColumn("words", _word_hashes()).drop("line")
        )

    def _words_agree(self) -> Column:
        return self._is_enough(F.size(F.array_intersect("one.words", "other.words")))

    def _verified(self, pairs: DataFrame, word_sets: DataFrame) -> DataFrame:
        """Verify candidate ``pairs`` against their full ``word_sets`` and return the later line of each match."""
        if pairs.isEmpty():
            return self.distinct.select("line_id", *_DIGEST_COLUMNS).filter("false")
        candidates = pairs.distinct()
        for side in ("one", "other"):
            line = F.struct("*", F.size("words").alias("size")).alias(side)
            candidates = skew_join(
                candidates,
                word_sets.select(F.col("line_id").alias(f"{side}_id"), line),
                [f"{side}_id"],
            )
        matches = candidates.filter(self._words_agree())
        duplicates = matches.selectExpr(
            "if(one.place > other.place, one, other) AS later"
        )
        return materialize(
            duplicates.select("later.*").select("line_id", *_DIGEST_COLUMNS).distinct()
        )


def _build_postings(
    summaries: DataFrame, prefix_length: Column, *extra_columns: str
) -> DataFrame:
    tokens = F.posexplode(F.slice("prefix", 1, prefix_length)).alias(
        "position", "token"
    )
    return summaries.select(*_SUMMARY_COLUMNS, *extra_columns, tokens)


def _size_band(size: Column) -> Column:
    return F.log2(size).cast("int")


def _rekey_by_band(postings: DataFrame) -> DataFrame:
    """Combine ``token`` and ``band`` into a single join key. Spark sorts by one key much faster than by two."""
    return postings.withColumn("token", F.col("token").bitwiseXOR(F.col("band")))


def _pairs(one: DataFrame, other: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct line pairs that share a token and satisfy ``condition``. AQE handles skew from hot tokens."""
    joined = one.alias("one").join(
        other.alias("other").hint("merge"),
        F.expr("one.token = other.token") & condition,
    )
    return joined.selectExpr(
        "one.line_id AS one_id", "other.line_id AS other_id"
    ).distinct()
