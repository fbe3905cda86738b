"""Grouping genetic algorithm for bin packing, run by one island on one shard of items.

A packing is an array of bin indices, one per item, with items sorted by descending size. Genes
are whole bins, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996).
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 6
_ELIMINATED_BINS = 4
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings of ``sizes`` into bins of ``capacity``."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population, starting with best-fit decreasing.

        Unless that packing is optimal, add best-fit packings of slightly perturbed item orders.
        """
        empty_packing = np.full(len(self.sizes), _UNASSIGNED)
        population = [self._best_fit(empty_packing, np.arange(len(self.sizes)))]
        while len(population) < population_size and not self.is_optimal(population[0]):
            noisy_sizes = self.sizes * self.random.normal(
                1, _ORDER_NOISE, len(self.sizes)
            )
            population.append(self._best_fit(empty_packing, np.argsort(-noisy_sizes)))
        return population

    def evolve(
        self, population: list[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted by ascending cost.

        Each generation's child replaces the worst packing if its cost is lower and not a duplicate.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_get_cost
        )
        for _ in range(generations):
            if self.is_optimal(ranked[0][1]):
                break
            first, second, donor = self.random.integers(len(ranked), size=3)
            child = self.crossover(ranked[min(first, second)][1], ranked[donor][1])
            cost = self.cost(child)
            if cost < ranked[-1][0] and cost not in map(_get_cost, ranked):
                insort(ranked, (cost, child), key=_get_cost)
                ranked.pop()
        return [packing for _, packing in ranked]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled donor bins into the receiver and repairing it.

        Receiver bins that contain an injected item are removed to avoid duplicates. As a mutation,
        a few underfilled bins are also removed. The displaced items are then reinserted.
        """
        donor_loads = self.loads(donor)
        loads = self.loads(receiver)
        gain = np.bincount(donor, donor_loads[donor] - loads[receiver])
        well_filled = donor_loads >= donor_loads.mean()
        injected = self._draw(
            well_filled * (np.maximum(gain, 0) + 0.01), _INJECTED_BINS
        )[donor]

        removed = self._draw(self.capacity - loads, _ELIMINATED_BINS)
        removed[receiver[injected]] = True
        child = np.where(removed[receiver], _UNASSIGNED, receiver)
        child[injected] = len(loads) + donor[injected]
        child = self._exchange(_renumber_bins(child))
        return self._best_fit(child, np.flatnonzero(child == _UNASSIGNED))

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio.

        The second term favors packings that concentrate their free space in a few bins.
        """
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count reaches its lower bound.

        The bound comes from the total size and the number of items larger than half a bin.
        """
        volume_bound = -(-self.sizes.sum() // self.capacity)
        return packing.max() < max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins chosen by weighted random sampling."""
        selected = np.zeros(len(weights), bool)
        cumulative = np.cumsum(weights)
        samples = (
            self.random.random(self.random.integers(1, max_bins + 1)) * cumulative[-1]
        )
        selected[np.searchsorted(cumulative, samples)] = True
        return selected

    def _exchange(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the smaller item that gives the tightest fit, if any."""
        free_space = self.capacity - self.loads(packing)
        assigned = np.flatnonzero(packing != _UNASSIGNED)
        assigned = assigned[free_space[packing[assigned]] > 0]
        bins = packing[assigned]
        sizes = self.sizes[assigned]
        for item in np.flatnonzero(packing == _UNASSIGNED) if len(assigned) else ():
            size_delta = self.sizes[item] - sizes
            remaining = free_space[bins] - size_delta
            remaining[(size_delta <= 0) | (remaining < 0)] = self.capacity
            best = remaining.argmin()
            if remaining[best] < self.capacity:
                packing[item], packing[assigned[best]] = bins[best], _UNASSIGNED
                free_space[bins[best]], assigned[best], sizes[best] = (
                    remaining[best],
                    item,
                    self.sizes[item],
                )
        return packing

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self.capacity - self.loads(packing)
        usable = np.flatnonzero(
            free_space >= self.sizes[items].min(initial=self.capacity)
        )
        open_bins = sorted(
            zip(free_space[usable].tolist(), usable.tolist(), strict=True)
        )
        n_bins, assignments = len(free_space), []
        for size in self.sizes[items].tolist():
            index = bisect_left(open_bins, (size,))
            if index < len(open_bins):
                remaining, bin_id = open_bins.pop(index)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return packing


def _get_cost(entry: tuple[float, np.ndarray]) -> float:
    return entry[0]


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Renumber bins consecutively, dropping empty ones."""
    used = np.bincount(packing + 1)[1:] > 0
    return np.concatenate([[_UNASSIGNED], np.cumsum(used) - 1])[packing + 1]
