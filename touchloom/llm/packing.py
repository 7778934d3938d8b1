"""Bin-pack document pieces into training sequences with a grouping genetic algorithm (Falkenauer, 1996).

Pieces are sorted by length and assigned round-robin to *pools* of bounded size, so all pools have a similar length
distribution. Each pool is optimised by several *islands*, one Spark group each. After each epoch, an island's best
packing migrates to the next island through the shuffle. The initial population includes best-fit decreasing and
selection is elitist, so no pool's result is worse than that baseline.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.llm.corpus import lookup_join
from touchloom.llm.prefix_sums import with_prefix_sums
from touchloom.llm.tokenizing import MAX_SEQUENCE_LENGTH
from touchloom.operators.joins import union_by_name
from touchloom.sources.scratch import materialize, scratch_scope

_INDIVIDUAL_SCHEMA = "pool long, island int, lengths array<int>, n_bins int, fill double, bins array<int>"
_INJECTED_BINS = 4
_DISSOLVED_BINS = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm. For any settings, the cost is linear in the number of pieces."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 3
    epochs: int = 3
    generations: int = 12
    seed: int = 0


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def pack_pieces(
    pieces: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    config: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_length``; any other length raises
    ``ValueError``. Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Every row is assigned exactly once, including duplicates and null ids. Ties are broken by id, so the result is
    deterministic. Empty input gives an empty result.
    """
    indexed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("piece_no"),
        )
    )
    piece_lengths = indexed_pieces.selectExpr(
        "piece_no", "int(row.length) AS length", "row.doc_id", "row.piece"
    )
    is_valid = F.ifnull(F.col("length").between(1, max_length), F.lit(False))
    num_short, num_invalid = piece_lengths.agg(
        F.count_if(F.col("length") < max_length), F.count_if(~is_valid)
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {max_length}"
        )
    num_pools = max(math.ceil(num_short / config.pool_pieces), 1)

    with scratch_scope(pieces.sparkSession) as persist_result:
        ranked = with_prefix_sums(
            piece_lengths, ["length", "doc_id", "piece", "piece_no"]
        )
        items = ranked.where(F.col("length") < max_length).selectExpr(
            "piece_no",
            "length",
            f"rows_before % {num_pools} AS pool",
            f"int(rows_before div {num_pools}) AS item",
        )
        binned = items.join(
            _find_best_packing(items, max_length, config), ["pool", "item"]
        )
        end_offset = F.sum("length").over(
            Window.partitionBy("pool", "bin").orderBy(F.desc("item"))
        )
        sequence_id = F.col("pool") * config.pool_pieces + F.col("bin")
        short_pieces = binned.select(
            "piece_no",
            sequence_id.alias("sequence_id"),
            (end_offset - F.col("length")).alias("offset"),
        )
        full_pieces = ranked.where(F.col("length") == max_length).selectExpr(
            "piece_no",
            f"rows_before + {num_pools * config.pool_pieces} AS sequence_id",
            "0L AS offset",
        )
        assignments = persist_result(union_by_name([short_pieces, full_pieces]))
    packed = lookup_join(indexed_pieces, assignments, ["piece_no"])
    passthrough_fields = F.col("row").dropFields("sequence_id", "offset")
    return packed.withColumn("row", passthrough_fields).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence: concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .withColumn("ids", concatenated_ids)
        .selectExpr(
            "sequence_id",
            "length",
            "ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _find_best_packing(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``bin`` for each ``pool`` and ``item``, using the pool's best packing across all islands."""
    # Items are numbered by ascending length, so the sorted lengths line up with the item indices.
    pools = items.groupBy("pool").agg(
        F.sort_array(F.collect_list("length")).alias("lengths")
    )
    individuals = pools.withColumn(
        "island", F.explode(F.lit(list(range(config.islands))))
    )
    for epoch in range(config.epochs):
        individuals = _run_epoch(individuals, epoch, capacity, config)
    best_bins = F.min(F.struct("n_bins", -F.col("fill"), "bins"))["bins"]
    best_packings = individuals.groupBy("pool").agg(best_bins.alias("bins"))
    return best_packings.select("pool", F.posexplode("bins").alias("item", "bin"))


def _run_epoch(
    individuals: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_island(island_pdf: pd.DataFrame) -> pd.DataFrame:
        pool_id, island_id, lengths = (
            island_pdf[name].iloc[0] for name in ("pool", "island", "lengths")
        )
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        parents = island_pdf["bins"] if epoch else island.founders(config.population)
        population = island.evolve(list(parents), config.population, config.generations)
        assignments = [(island_id, bins) for bins in population] + [
            ((island_id + 1) % config.islands, population[0])
        ]
        return pd.DataFrame(
            [
                (pool_id, target_island, lengths, *island.measure(bins), bins)
                for target_island, bins in assignments
            ]
        )

    return individuals.groupBy("pool", "island").applyInPandas(
        evolve_island, _INDIVIDUAL_SCHEMA
    )


class Island:
    """Evolves packings of items with the given ``lengths``. A packing is an array that maps each item to its bin."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = np.asarray(lengths, dtype=np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            math.ceil(self._lengths.sum() / capacity),
            (2 * self._lengths > capacity).sum(),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then best-fit with increasingly noisy sort orders."""
        unassigned = np.full(len(self._lengths), -1)
        noise_factors = (
            self._random.normal(1, 0.01 * index, len(unassigned))
            for index in range(population_size)
        )
        return [
            self._best_fit(
                unassigned, np.argsort(-self._lengths * noise, kind="stable")
            )
            for noise in noise_factors
        ]

    def evolve(
        self, parents: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, breeding one child per generation. Stops at a proven optimum."""
        ranked = sorted(map(self._ranked, parents))[:population_size]
        for _ in range(generations):
            if ranked[0][0] == self._fewest_bins:
                break
            # Select the recipient parent by binary tournament, and the donor uniformly at random.
            first, second, third = self._random.integers(len(ranked), size=3)
            recipient, donor = (
                np.frombuffer(ranked[index][-1], np.int32)
                for index in (min(first, second), third)
            )
            ranked = sorted(
                {*ranked, self._ranked(self.mutate(self.cross(recipient, donor)))}
            )[:population_size]
        return [np.frombuffer(genes, np.int32) for *_, genes in ranked]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled ``donor`` bins intact, and repack the overlapping ``recipient`` bins."""
        loads = self._loads(donor)
        injected = np.isin(
            donor,
            self._random.choice(np.flatnonzero(loads >= loads.mean()), _INJECTED_BINS),
        )
        child = np.where(np.isin(recipient, recipient[injected]), -1, recipient)
        child[injected] = donor[injected] + recipient.max() + 1
        return self._rehouse(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few random bins, weighted by free space, and reinsert their items."""
        free_space = self._capacity - self._loads(packing) + 1 / len(packing)
        removed_bins = self._random.choice(
            len(free_space), _DISSOLVED_BINS, p=free_space / free_space.sum()
        )
        return self._rehouse(np.where(np.isin(packing, removed_bins), -1, packing))

    def measure(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the bin count and the mean squared fill, which rewards concentrating free space in a few bins."""
        loads = self._loads(packing)
        return len(loads), float(np.mean((loads / self._capacity) ** 2))

    def _ranked(self, packing: np.ndarray) -> tuple[int, float, bytes]:
        num_bins, fill = self.measure(packing)
        return num_bins, -fill, packing.astype(np.int32).tobytes()

    def _rehouse(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items: swap each with a shorter item if that improves a bin's fill, then run best-fit."""
        free_space = self._capacity - self._loads(packing)
        assigned = np.flatnonzero(packing >= 0)
        candidates = assigned[free_space[packing[assigned]] > 0]
        for item in self._longest_first(packing < 0) if len(candidates) else ():
            gain = self._lengths[item] - self._lengths[candidates]
            gain[gain > free_space[packing[candidates]]] = 0
            if gain[best_index := gain.argmax()] > 0:
                evicted, candidates[best_index] = candidates[best_index], item
                packing[item], packing[evicted] = packing[evicted], -1
                free_space[packing[item]] -= gain[best_index]
        return self._best_fit(packing, self._longest_first(packing < 0))

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` to the tightest bin that fits it, then renumber the bins consecutively."""
        packing, loads = packing.copy(), self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        free_list = sorted(
            zip(
                (self._capacity - loads[open_bins]).tolist(),
                open_bins.tolist(),
                strict=True,
            )
        )
        bin_ids = []
        for length in self._lengths[items].tolist():
            index = bisect_left(free_list, (length,))
            free_space, bin_id = (
                free_list.pop(index)
                if index < len(free_list)
                else (self._capacity, len(loads) + len(bin_ids))
            )
            bin_ids.append(bin_id)
            if free_space > length:
                insort(free_list, (free_space - length, bin_id))
        packing[items] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _longest_first(self, mask: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(mask)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)
