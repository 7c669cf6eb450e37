"""Random forests and boosted trees, many grown in step.

All trees of a call grow one level at a time. A level takes one sum over the rows: for every
open node, the gradients, weights and rows by input and bin. Its size depends on the nodes
and bins, not on the rows. A forest is the case where the gradient is the weighted label:
the best cut by gradients is then the best cut by Gini impurity.

Samples and candidate inputs are drawn by hashes of the row, tree and node. So the first
trees of a long ensemble are the short one, and a deep tree cut off at some depth, or at
nodes with few rows, is the tree grown under that limit.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np

from panelrisk.operators.blocks import Block, InOneTask, Spread, uniform

BINS = 32
NODES_PER_PASS = 8192
ROWS_IN_CACHE = 1 << 14
MOVES_IN_STEP = 5
"""Levels whose moves are made again for each sum rather than kept beside the rows."""
MOST_LEAVES = 1 << 14
"""A node is only split if it has more rows than a share of this many; it bounds the size of a model."""


@dataclass
class Trees:
    """Nodes of several trees. An inner node sends a row to ``left`` if its input is at most ``cut``, else to the next one."""

    roots: np.ndarray
    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray  # 0 in boosted trees, which are limited by weight instead

    def ways(self, smallest: int = 0) -> tuple[np.ndarray, ...]:
        """Input, cut and next node of every node; nodes without a cut, or of fewer than ``smallest`` rows, lead to themselves."""
        inner = (self.feature >= 0) & (self.rows >= smallest)
        return np.where(inner, self.feature, 0).astype(np.int64), np.where(inner, self.cut, np.inf), np.where(inner, self.left, np.arange(len(inner))).astype(np.int64)

    def leaves(self, x: np.ndarray, depth: int) -> np.ndarray:
        """The value of every tree (first axis) for every row, with trees cut off at ``depth``."""
        ways = self.ways()
        return np.stack([self.value[at] for root in self.roots for level, at in enumerate(walk(x, root, depth, *ways)) if level == depth])

    def sums(self, x: np.ndarray, parts: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], np.ndarray]:
        """For parts of the ensemble, the sum of the trees' values for every row. A part is a number of trees, the
        first ones, cut off at a depth and at nodes of fewer than so many rows. All parts are read off the same walk."""
        found, least = {}, self.rows[self.feature >= 0].min(initial=np.iinfo(np.int64).max)
        size_of = {part: part[2] if part[2] > least else 0 for part in parts}  # no node is that small: nothing to cut off
        for smallest in set(size_of.values()):
            alike = [part for part in parts if size_of[part] == smallest]
            ways, depths = self.ways(smallest), {depth for _, depth, _ in alike}
            so_far = {depth: np.zeros(len(x)) for depth in depths}
            for number, root in enumerate(self.roots[:max(part[0] for part in alike)], 1):
                for level, at in enumerate(walk(x, root, max(depths), *ways)):
                    if level in depths:
                        so_far[level] += self.value[at]
                found |= {part: so_far[part[1]].copy() for part in alike if part[0] == number}
        return found

    def only(self, tree: int, members: np.ndarray) -> Trees:
        """One tree alone, given the nodes it has."""
        new = np.cumsum(np.isin(np.arange(len(self.feature)), members)) - 1
        left = np.where(self.left[members] < 0, -1, new[self.left[members]])
        return Trees(new[self.roots[[tree]]], *(a[members] for a in (self.feature, self.cut)), left, self.value[members], self.rows[members])

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, body: bytes) -> Trees:
        return cls(**np.load(io.BytesIO(body)))


def walk(x: np.ndarray, root: int, depth: int, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> Iterator[np.ndarray]:
    """The node of every row at each level from the root to ``depth``."""
    values, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    at, moving = np.full(len(x), root), True
    yield at
    for _ in range(depth):
        if moving:
            after = picked(left, at) + (picked(values, first + picked(feature, at)) > picked(cut, at))
            at, moving = after, not np.array_equal(at, after)
        yield at


def joined(parts: list[Trees]) -> Trees:
    """The trees of all parts, in order."""
    starts = np.cumsum([0, *(len(p.feature) for p in parts)])[:-1]
    moved_on = [replace(p, roots=p.roots + start, left=np.where(p.left < 0, -1, p.left + start)) for p, start in zip(parts, starts, strict=True)]
    return Trees(**{name: np.concatenate([getattr(p, name) for p in moved_on]) for name in vars(parts[0])})


def binned(block: Block, edges: list[np.ndarray]) -> Block:
    """Number the inputs' values by the edges that they exceed."""
    return block.with_state(bins=np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, block.x.T, strict=True)]).astype(np.uint8))


def only_binned(block: Block, edges: list[np.ndarray]) -> Block:
    """Rows with the bins of their inputs in place of the inputs, an eighth of the size."""
    return replace(binned(block, edges), x=np.empty((len(block.label), 0)), ids=None)


def cut_by_bins(trees: Trees, edges: list[np.ndarray]) -> Trees:
    """The same trees for inputs given as bins."""
    cut = trees.cut.copy()
    for i, e in enumerate(edges):
        cut[trees.feature == i] = np.searchsorted(e, cut[trees.feature == i])
    return replace(trees, cut=cut)


def histogram(block: Block, inputs: np.ndarray, low: int) -> np.ndarray:
    """Sums of gradient and weight, and of rows for samples, by candidate input, node and bin, for the nodes from ``low`` on."""
    nodes, slots = inputs.shape
    bins, counted = block.state["bins"], "times" in block.state
    out = np.zeros((2 + counted, slots, nodes, BINS))
    for tree, place in enumerate(block.state["at"]):
        inside = (place >= low) & (place < low + nodes)
        count = np.count_nonzero(inside)
        if not count:
            continue
        first, last = 0, nodes
        if len(block.state["at"]) > 1:  # a tree's nodes are numbered in a row
            first = np.where(inside, place, low + nodes).min() - low
            last = np.where(inside, place, 0).max() - low + 1
        own = inputs[first:last]
        alike = (own == own[0]).all()
        size = (last - first + 1) * BINS
        sums = np.zeros((slots, size), complex)
        # going over all rows is faster than picking most of them; the others share a spare node
        whole = alike and 2 * count > len(place)
        for rows in pieces(len(place)) if whole else [np.flatnonzero(inside)]:
            node = place[rows] - np.int64(low + first)
            if whole and count < len(place):
                node[~inside[rows]] = last - first
            cells, pulled = node * BINS, pulls(block, tree, rows)
            for slot in range(slots):
                if alike:
                    bin_of = bins[own[0, slot]][rows] if whole else picked(bins[own[0, slot]], rows)
                else:
                    bin_of = picked(bins.ravel(), picked(own[:, slot] * len(place), node) + rows)
                cell = cells + bin_of
                np.add.at(sums[slot], cell, pulled)
                if counted:
                    out[2, slot, first:last] += np.bincount(cell, minlength=size)[:size - BINS].reshape(-1, BINS)
        out[:2, :, first:last] = np.stack([sums.real, sums.imag])[..., :size - BINS].reshape(2, slots, -1, BINS)
    return out


def pieces(rows: int) -> list[slice]:
    """Runs of rows whose intermediate results stay in a processor's cache."""
    return [slice(low, low + ROWS_IN_CACHE) for low in range(0, rows, ROWS_IN_CACHE)]


def picked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at these places, which must exist: ``clip`` only saves NumPy a slower check."""
    return values.take(places, mode="clip")


def pulls(block: Block, tree: int, rows: slice | np.ndarray) -> np.ndarray:
    """Gradient and weight of rows in a tree, as real and imaginary part so that one pass sums both;
    a sample's follow from how often each row was drawn."""
    if "times" not in block.state:
        return block.state["pull"][tree][rows].view(complex)  # NumPy adds many times slower if the type came with pickled rows
    weight = block.state["times"][tree][rows] * block.state["row_weight"][rows]
    out = np.empty(len(weight), complex)
    out.real, out.imag = weight * block.label[rows], weight
    return out


def best_cuts(sums: np.ndarray, shrink: float, least_weight: float, least_rows: int) -> tuple[np.ndarray, ...]:
    """Per node: whether a cut helps, its candidate input and bin, and the sums left of it."""
    def worth(part: np.ndarray) -> np.ndarray:
        return part[0]**2 / np.maximum(part[1] + shrink, 1e-12)

    left = np.cumsum(sums, -1)[..., :-1]
    whole = sums[:, 0].sum(-1)
    right = whole[:, None, :, None] - left
    allowed = np.minimum(left[1], right[1]) >= least_weight
    if len(sums) > 2:
        allowed &= np.minimum(left[2], right[2]) >= max(least_rows, 1)
    gain = np.where(allowed, worth(left) + worth(right), -np.inf).transpose(1, 0, 2).reshape(whole.shape[1], -1)
    at = gain.argmax(1)
    nodes = np.arange(len(at))
    slot, cut = at // (BINS - 1), at % (BINS - 1)
    return gain[nodes, at] > worth(whole) + 1e-9 * whole[1], slot, cut, left[:, slot, nodes, cut]


def moved(block: Block, feature: np.ndarray, cut: np.ndarray, goes_to: np.ndarray) -> Block:
    """Send rows to the open nodes of the next level; -1 where there is none."""
    bins, new = block.state["bins"], np.full(block.state["at"].shape, -1, np.int32)
    first, by_side = feature * bins.shape[1], goes_to.ravel()
    for place, after in zip(block.state["at"], new, strict=True):
        for part in pieces(len(place)):
            rows = np.flatnonzero(place[part] >= 0) + part.start
            if len(rows):
                node = picked(place, rows).astype(np.int64)
                right = picked(bins.ravel(), picked(first, node) + rows) > picked(cut, node)
                after[rows] = picked(by_side, 2 * node + right)
    return block.with_state(at=new)


@dataclass
class Waiting:
    """Nodes that could be split further: their numbers, trees, levels, and the turns taken to them from the root."""

    node: np.ndarray
    tree: np.ndarray
    level: np.ndarray
    path: np.ndarray


def grow(rows: InOneTask | Spread, edges: list[np.ndarray], depth: np.ndarray, candidates, shrink: float = 0.0, least_weight: float = 0.0,
         least_rows: int = 1, smallest: int = 2, waits: int = 0, path: np.ndarray | None = None) -> tuple[Trees, np.ndarray, Waiting]:
    """Grow ``len(depth)`` trees from rows that have a gradient and weight for each; also returns each node's tree.

    ``least_rows`` and ``smallest`` are for samples; other rows need a ``least_weight`` above 0.
    ``candidates(tree, path)`` gives the inputs that each node may be cut by. Nodes of at most ``waits`` rows
    are left as they are and returned; a tree that starts at such a node is given its ``path``.
    """
    cuts = np.full((len(edges), BINS), np.inf)
    for i, e in enumerate(edges):
        cuts[i, :len(e)] = e
    tree, path, open_nodes = np.arange(len(depth)), np.ones(len(depth), np.uint64) if path is None else path, np.arange(len(depth))
    sums, levels, start, kept, spent = None, [], 0, None, None
    waiting = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0, np.uint64))]
    for level in range(int(depth.max(initial=0)) + 1):
        feature, cut, left = np.full(len(tree), -1), np.zeros(len(tree)), np.full(len(tree), -1)
        inputs = candidates(tree[open_nodes], path[open_nodes])
        found = [rows.total(partial(histogram, inputs=inputs[low:low + NODES_PER_PASS], low=low)) for low in range(0, len(inputs), NODES_PER_PASS)]
        if spent:
            spent.release()
            spent = None
        if level == 0:
            sums = np.concatenate([f[:, 0].sum(-1) for f in found], 1)
        parts = [best_cuts(f, shrink, least_weight, least_rows) for f in found]
        helps, slot, place = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, int) for i in range(3))
        helps = helps.astype(bool) & (level < depth[tree[open_nodes]])
        split = open_nodes[helps]
        chosen = inputs[np.arange(len(inputs)), slot] if len(inputs) else np.empty(0, int)
        feature[split], cut[split] = chosen[helps], cuts[chosen[helps], place[helps]]
        left[split] = start + len(tree) + 2 * np.arange(len(split))
        levels.append((feature, cut, left, sums, tree))
        start += len(tree)
        if not len(split):
            break
        low = np.concatenate([p[3] for p in parts], 1)[:, helps]
        sums = np.stack([low, sums[:, split] - low], 2).reshape(len(low), -1)
        tree, path = np.repeat(tree[split], 2), np.repeat(path[split], 2) * np.uint64(2) + np.tile(np.array([0, 1], np.uint64), len(split))
        mixed = (sums[0] > 1e-9) & (sums[0] < sums[1] - 1e-9) if not shrink else np.ones(len(tree), bool)
        stays_open = (level + 1 < depth[tree]) & mixed
        if len(sums) > 2:
            stays_open &= sums[2] >= smallest
            later = np.flatnonzero(stays_open & (sums[2] <= waits))
            waiting.append((start + later, tree[later], np.full(len(later), level + 1), path[later]))
            stays_open[later] = False
        next_nodes = np.flatnonzero(stays_open)
        if not len(next_nodes):
            levels.append((np.full(len(tree), -1), np.zeros(len(tree)), np.full(len(tree), -1), sums, tree))
            break
        number = np.full(len(tree), -1, np.int32)
        number[next_nodes] = np.arange(len(next_nodes))
        goes_to = np.full((len(open_nodes), 2), -1, np.int32)
        goes_to[helps] = number.reshape(-1, 2)
        keep = level % MOVES_IN_STEP == MOVES_IN_STEP - 1
        rows, open_nodes = rows.updated(partial(moved, feature=chosen, cut=place, goes_to=goes_to), keep), next_nodes
        if keep:
            kept, spent = rows, kept  # the first rows belong to the caller
    for own in filter(None, (kept, spent)):
        own.release()
    feature, cut, left, tree = (np.concatenate([level[i] for level in levels]) for i in (0, 1, 2, 4))
    sums = np.concatenate([level[3] for level in levels], 1)
    counts = sums[2] if len(sums) > 2 else np.zeros(len(tree))
    return Trees(np.arange(len(depth)), feature.astype(np.int8), cut, left.astype(np.int32), sums[0] / np.maximum(sums[1] + shrink, 1e-12), counts.astype(np.int64)), tree, Waiting(*map(np.concatenate, zip(*waiting, strict=True)))


def sampled(block: Block, trees: range, left_out: int, weights: tuple[float, float]) -> Block:
    """Each tree's bootstrap sample of the rows outside a fold: how often a row is drawn follows a Poisson law."""
    share = np.exp(-1) * np.cumsum([1, 1, 1 / 2, 1 / 6, 1 / 24, 1 / 120, 1 / 720])
    times = np.searchsorted(share, uniform(block.key, np.array(trees)[:, None])) * (block.fold != left_out)
    at = np.where(times > 0, np.arange(len(trees), dtype=np.int32)[:, None], np.int32(-1))
    return block.with_state(at=at, times=times.astype(np.uint8), row_weight=np.where(block.label == 1, weights[1], weights[0]))


@dataclass
class Forest:
    """How the trees of a random forest grow; its probability is the mean of their values."""

    edges: list[np.ndarray]
    left_out: int
    weights: tuple[float, float]
    inputs: int
    depth: int
    least_rows: int
    row_count: int

    def candidates(self, numbers: np.ndarray, tree: np.ndarray, path: np.ndarray) -> np.ndarray:
        draws = np.stack([uniform(path, numbers[tree], 7 + i) for i in range(len(self.edges))], 1)
        return draws.argsort(1)[:, :self.inputs]

    def from_sample(self, rows: InOneTask | Spread, numbers: np.ndarray, depth: int, **more) -> tuple[Trees, Waiting]:
        found, _, waiting = grow(rows, self.edges, np.full(len(numbers), depth), partial(self.candidates, numbers), least_rows=self.least_rows,
                                 smallest=max(2, -(-self.row_count // MOST_LEAVES)), **more)
        return found, waiting

    def trees(self, rows: InOneTask | Spread, trees: range, waits: int = 0) -> tuple[Trees, Waiting]:
        """The given trees, but for the branches below nodes of at most ``waits`` rows."""
        start = rows.updated(lambda block: sampled(binned(block, self.edges), trees, self.left_out, self.weights))
        found = self.from_sample(start, np.array(trees), self.depth, waits=waits)
        start.release()
        return found

    def branch(self, rows: np.ndarray, number: int, level: int, path: int) -> Trees:
        """What grows from a node, given its rows (see ``rows_by_node``)."""
        label = rows[:, 0].astype(float)
        none = np.empty(0)
        block = Block(np.empty((len(rows), 0)), label, none, none).with_state(
            bins=np.ascontiguousarray(rows[:, 2:].T), times=rows[None, :, 1], at=np.zeros((1, len(rows)), np.int32),
            row_weight=np.where(label == 1, self.weights[1], self.weights[0]))
        return self.from_sample(InOneTask(block), np.array([number]), self.depth - level, path=np.array([path], np.uint64))[0]

    def rows_by_node(self, block: Block, numbers: range, top: Trees, waiting: Waiting) -> Iterator[tuple[int, np.ndarray]]:
        """For each waiting node of the numbered trees its rows of the block's samples: label, how often drawn, and bins, a byte each."""
        block = binned(block.only(block.fold != self.left_out), self.edges)
        bins = block.state["bins"].T
        rows, ways = np.column_stack([block.label.astype(np.uint8), np.zeros(len(bins), np.uint8), bins]), cut_by_bins(top, self.edges).ways()
        place = np.full(len(top.feature), -1)
        place[waiting.node] = np.arange(len(waiting.node))
        for number, root in zip(numbers, top.roots, strict=True):
            times = sampled(block, range(number, number + 1), self.left_out, self.weights).state["times"][0]
            drawn = np.flatnonzero(times)
            for at in walk(bins[drawn], root, int(waiting.level.max(initial=0)), *ways):
                pass
            order = np.argsort(place[at], kind="stable")
            drawn, node = drawn[order], place[at][order]
            own = rows[drawn]
            own[:, 1] = times[drawn]
            for low, high in pairwise([*np.flatnonzero(np.diff(node, prepend=-2)), len(node)]):
                if node[low] >= 0:
                    yield int(node[low]), own[low:high]


def with_branches(top: Trees, nodes: np.ndarray, branches: list[Trees]) -> Trees:
    """Trees with a branch in the place of each of these nodes."""
    starts = len(top.feature) + np.cumsum([0, *(len(b.feature) - 1 for b in branches)])
    left = [np.where(b.left < 0, -1, b.left + start - 1) for b, start in zip(branches, starts, strict=False)]
    parts = [replace(b, left=own) for b, own in zip(branches, left, strict=True)]
    out = {}
    for name in ("feature", "cut", "left", "value", "rows"):
        first = getattr(top, name).copy()
        first[nodes] = [getattr(p, name)[0] for p in parts]
        out[name] = np.concatenate([first, *(getattr(p, name)[1:] for p in parts)])
    return Trees(top.roots, **out)


def next_round(block: Block, done: Trees | None, rates: np.ndarray, depth: int, number: int, share: np.ndarray, left_out: int,
               weights: tuple[float, float]) -> Block:
    """Add the last trees to the margins, and take the log loss's gradients there on a new sample."""
    before = block.state.get("margin")
    shape = len(rates), len(block.label)
    margin, pull, at = np.zeros(shape), np.empty(shape, complex), np.empty(shape, np.int32)
    for part in pieces(len(block.label)):
        if done:
            margin[:, part] = before[:, part] + rates[:, None] * done.leaves(block.state["bins"][:, part].T, depth)
        label, p = block.label[part], 1 / (1 + np.exp(-margin[:, part]))
        weight = np.where(label == 1, weights[1], weights[0])
        pull.real[:, part], pull.imag[:, part] = weight * (label - p), weight * p * (1 - p)
        drawn = np.broadcast_to(block.fold[part] != left_out, p.shape)
        if share.min() < 1:
            drawn = drawn & (uniform(block.key[part], number) < share[:, None])
        at[:, part] = np.where(drawn, np.arange(len(rates), dtype=np.int32)[:, None], np.int32(-1))
    return block.with_state(margin=margin, pull=pull, at=at)


def boosted(rows: InOneTask | Spread, edges: list[np.ndarray], settings: list[dict], rounds: int, left_out: int,
            weights: tuple[float, float]) -> list[Trees]:
    """Boosted trees of each setting (``max_depth``, ``learning_rate``, ``subsample``, ``colsample_bytree``);
    the log-odds are the learning rate times the sum of their values."""
    rates, share, depth = (np.array([s[name] for s in settings]) for name in ("learning_rate", "subsample", "max_depth"))
    wanted = np.array([max(1, int(s["colsample_bytree"] * len(edges))) for s in settings])
    state, done, kept = rows.updated(partial(only_binned, edges=edges)), None, [[] for _ in settings]
    for number in range(rounds):
        order = uniform(np.arange(len(edges)), number, 99).argsort()
        slots = np.minimum(np.arange(wanted.max()), wanted[:, None] - 1)  # fewer inputs: the last one again
        before, state = state, state.updated(partial(next_round, done=done and cut_by_bins(done, edges), rates=rates, depth=int(depth.max()), number=number, share=share,
                                      left_out=left_out, weights=weights))
        done, tree, _ = grow(state, edges, depth, lambda t, _, by_tree=order[slots]: by_tree[t], shrink=1.0, least_weight=1.0)
        before.release()
        for i, found in enumerate(kept):
            found.append(done.only(i, np.flatnonzero(tree == i)) if len(settings) > 1 else done)
    state.release()
    return [joined(found) for found in kept]
