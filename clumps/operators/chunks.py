"""Points packed into small boxes, which are compared with many centres at little cost.

The points of a task are divided into chunks that lie close together. A chunk's bounding box
rules out every centre that is farther than another one from all of the box. Where a
single centre is left, the whole chunk goes to it without any distance, with its stored sum.

Sums are exact: every coordinate is split into whole numbers of fixed units, which are
added as integers. A mean is therefore the same for any order and partitioning of the points.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

CHUNK = 1024
# Points of a chunk when one task makes all rounds of a fit.
SMALL_CHUNK = 128
# Points that are divided into chunks together.
BUFFER = 1 << 17

# Units of the integers, from the largest down: coordinates up to 2e96 are added in full, to within 2^-64.
DIGIT_BITS = 32
UNITS = [2.0 ** (DIGIT_BITS * k) for k in range(9, -3, -1)]


def digits(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The whole numbers of each unit that make up ``x``, for all units that occur."""
    reach, rest = np.abs(x).max(initial=0.0), x
    for place, unit in enumerate(UNITS):
        if reach >= unit:
            whole = np.trunc(rest / unit)
            rest = rest - whole * unit
            yield place, whole


def exact_sums(x: np.ndarray, pick: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``x`` by ``pick`` (0 to n-1), as integers of (row, coordinate, unit)."""
    sums = np.zeros((n, x.shape[1], len(UNITS)), np.int64)
    for place, whole in digits(x):
        for j in range(x.shape[1]):
            sums[:, j, place] = np.bincount(pick, whole[:, j], n)
    return sums


def carried(sums: np.ndarray) -> np.ndarray:
    """The same sums, with all integers but the first below one unit of the place before, so that many can be added."""
    sums = sums.copy()
    for place in range(len(UNITS) - 1, 0, -1):
        carry = sums[..., place] >> DIGIT_BITS
        sums[..., place] -= carry << DIGIT_BITS
        sums[..., place - 1] += carry
    return sums


def mean(sums: list[list[int]], n: int) -> list[float]:
    """The exactly rounded mean of each coordinate."""
    last = round(np.log2(UNITS[-1]))
    total = lambda places: sum(int(whole) << (DIGIT_BITS * (len(UNITS) - 1 - place)) for place, whole in enumerate(places))
    return [total(places) / (n << -last) for places in sums]


def chunks_of(x: np.ndarray, size: int = CHUNK) -> Iterator[np.ndarray]:
    """Row numbers of chunks, by halving along the widest coordinate. All but the last one have ``size`` rows."""
    waiting = [np.arange(len(x))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            yield rows
            continue
        part = x[rows]
        value = part[:, np.ptp(part, axis=0).argmax()]
        half = -(-len(rows) // size) // 2 * size
        order = np.argpartition(value, half)
        waiting += [rows[order[half:]], rows[order[:half]]]


def pack(batches: Iterable[pd.DataFrame], by: list[str], coords: list[str]) -> Iterator[pd.DataFrame]:
    """One row per chunk: its ``by`` values, size, bounds, exact sums and coordinates."""

    def packed(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for key, group in rows.groupby(by, sort=False, dropna=False) if by else [((), rows)]:
            x, made = group[coords].to_numpy(np.float64), []
            for chunk in chunks_of(x):
                part = x[chunk]
                sums = exact_sums(part, np.zeros(len(part), np.int64), 1).ravel()
                made.append((*key, len(part), part.min(axis=0), part.max(axis=0), sums, part.tobytes()))
            yield pd.DataFrame(made, columns=[*by, "n", "low", "high", "sums", "data"])

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BUFFER:
            yield from packed(pd.concat(held, ignore_index=True))
            held = []
    if sum(map(len, held)):
        yield from packed(pd.concat(held, ignore_index=True))


def possible_centres(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each box, which centres may be the nearest one of a point in it.

    The difference of two squared distances is linear in the point, so it is largest in a corner. Each
    centre is compared with the one nearest to the box's middle; ties and rounding count for it.
    """
    middle = (low + high) / 2
    best = centres[((middle[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)][:, None]
    toward = centres - best
    corner = np.where(toward > 0, high[:, None], low[:, None])
    # Positive where the corner lies nearer to the centre than to the best one.
    gain = (toward * (2 * corner - centres - best)).sum(axis=2)
    rounding = (np.abs(toward) * (2 * np.abs(corner) + np.abs(centres) + np.abs(best))).sum(axis=2)
    return gain >= -1e-12 * rounding


def nearest_in_chunks(x: np.ndarray, possible: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest of its chunk's ``possible`` centres for every point of ``x`` (chunk, point, coordinate); ties: the first one."""
    best, pick = np.full(x.shape[:2], np.inf), np.zeros(x.shape[:2], np.int64)
    place = np.cumsum(possible, axis=1)
    for k in range(1, place[:, -1].max(initial=0) + 1):
        chunk, centre = np.nonzero(possible & (place == k))
        d2 = np.zeros((len(chunk), x.shape[1]))
        for j in range(x.shape[2]):
            d2 += (x[chunk, :, j] - centres[centre, j][:, None]) ** 2
        closer = (d2 < best[chunk]) | (k == 1)
        best[chunk] = np.where(closer, d2, best[chunk])
        pick[chunk] = np.where(closer, centre[:, None], pick[chunk])
    return pick


def lloyd_rounds(
    x: np.ndarray, centres: np.ndarray, max_iter: int, tol: float, digits: int, counts: np.ndarray | None = None, sums: np.ndarray | None = None, reach: np.ndarray | float = np.inf
) -> tuple[np.ndarray, int, bool]:
    """Rounds of one k-means fit, for points that fit into a task; means are rounded to ``digits`` decimals.

    A chunk is looked at again only when one of several centres in its reach has moved, and sums
    change only by the points that change their centre. ``counts`` and ``sums`` are those of further points, which
    keep their centres while no centre is farther than ``reach`` from its start; the rounds end when one is.
    Returns the centres, the number of rounds and whether the fit has converged.
    """
    n, dims = x.shape
    order = np.concatenate(list(chunks_of(x, SMALL_CHUNK)))
    order = np.concatenate([order, np.repeat(order[-1:], -n % SMALL_CHUNK)])
    x = x[order].reshape(-1, SMALL_CHUNK, dims)
    low, high, flat = x.min(axis=1), x.max(axis=1), x.reshape(-1, dims)
    real = (np.arange(len(flat)) < n).reshape(x.shape[:2])
    start, label = centres, np.full(x.shape[:2], -1)
    counts = np.zeros(len(centres), np.int64) if counts is None else counts
    sums = np.zeros((len(centres), dims, len(UNITS)), np.int64) if sums is None else sums
    before, moving = np.zeros((len(x), len(centres)), bool), np.ones(len(centres), bool)
    for made in range(1, max_iter + 1):
        possible = possible_centres(low, high, centres)
        again = (possible != before).any(axis=1) | ((possible & moving).any(axis=1) & (possible.sum(axis=1) > 1))
        again, before = np.flatnonzero(again), possible
        new, old = nearest_in_chunks(x[again], possible[again], centres), label[again]
        label[again] = new
        chunk, point = np.nonzero((new != old) & real[again])
        new, old, changed = new[chunk, point], old[chunk, point], x[again[chunk], point]
        left = old >= 0
        counts = counts + np.bincount(new, minlength=len(centres)) - np.bincount(old[left], minlength=len(centres))
        sums = carried(sums + exact_sums(changed, new, len(centres)) - exact_sums(changed[left], old[left], len(centres)))
        after = centres.copy()
        for k in np.union1d(new, old[left]) if made > 1 else range(len(centres)):
            if counts[k]:
                after[k] = [round(v, digits) for v in mean(sums[k], int(counts[k]))]
        moving = (after != centres).any(axis=1)
        farthest = ((after - centres) ** 2).sum(axis=1).max()
        centres = after
        if farthest <= tol * tol:
            return centres, made, True
        if (distances(centres - start) > reach).any():
            return centres, made, False
    return centres, max_iter, False


def distances(difference: np.ndarray) -> np.ndarray:
    return np.sqrt((difference**2).sum(axis=-1))


def lasting_centre(near: np.ndarray, far: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Per row the centre that stays the nearest one while every centre moves by at most its ``reach``, or -1.

    ``near`` and ``far`` are the least and greatest distance of the row's points to each centre.
    """
    rows, most, least = np.arange(len(near)), far + reach, near - reach
    pick = most.argmin(axis=1)
    least[rows, pick] = np.inf
    return np.where(least.min(axis=1) > most[rows, pick] * (1 + 1e-9), pick, -1)


def part_lasting(batches: Iterable[pd.DataFrame], models: dict, by: list[str], dims: int) -> Iterator[pd.DataFrame]:
    """Per fit: the points that keep their nearest centre for some rounds, added up, and all others as they are.

    ``models`` maps a fit's key to its centres and to how far each of them may move. Rows have a centre's ``place`` and
    the count and exact sums of its points, or place -1 and points as ``data``.
    """
    columns, found = [*by, "place", "n", "sums", "data"], {}
    for batch in batches:
        if not len(batch):
            continue
        own = bool(by) and all(name in batch.columns for name in by)
        for key, rows in batch.groupby(by, sort=False, dropna=False) if own else [(key, batch) for key in models]:
            if key not in models:
                continue
            centres, reach = models[key]
            counts, sums = found.setdefault(key, (np.zeros(len(centres), np.int64), np.zeros((len(centres), dims, len(UNITS)), np.int64)))
            low, high = (np.stack(rows[name].to_numpy())[:, None] for name in ("low", "high"))
            near = distances(np.maximum(np.maximum(low - centres, centres - high), 0))
            far = distances(np.maximum(np.abs(low - centres), np.abs(high - centres)))
            others = []
            for place, n, total, data in zip(lasting_centre(near, far, reach), rows["n"], rows["sums"], rows["data"]):
                if place >= 0:
                    counts[place] += n
                    sums[place] += total.reshape(dims, -1)
                    continue
                x = np.frombuffer(data, np.float64).reshape(-1, dims)
                apart = distances(x[:, None] - centres)
                pick = lasting_centre(apart, apart, reach)
                lasts = pick >= 0
                counts += np.bincount(pick[lasts], minlength=len(centres))
                sums += exact_sums(x[lasts], pick[lasts], len(centres))
                if not lasts.all():
                    others.append((*key, -1, len(x) - lasts.sum(), None, x[~lasts].tobytes()))
            sums[:] = carried(sums)
            yield pd.DataFrame(others, columns=columns)
    for key, (counts, sums) in found.items():
        yield pd.DataFrame([(*key, place, counts[place], sums[place].ravel(), None) for place in np.flatnonzero(counts)], columns=columns)


def nearest_sums(batches: Iterable[pd.DataFrame], models: dict, by: list[str], dims: int) -> Iterator[pd.DataFrame]:
    """Per fit and centre: how many points are nearest to it, and their exact sums.

    ``models`` maps a fit's key to its centre ids, ascending, and their coordinates. When the chunks lack
    the ``by`` columns, every fit uses all of them. Of equally near centres the first one counts.
    """
    found: dict = {}
    for batch in batches:
        if not len(batch):
            continue
        own = bool(by) and all(name in batch.columns for name in by)
        groups = batch.groupby(by, sort=False, dropna=False) if own else [(key, batch) for key in models]
        for key, rows in groups:
            if key not in models:
                continue
            ids, centres = models[key]
            counts, sums = found.setdefault(key, (np.zeros(len(ids), np.int64), np.zeros((len(ids), dims, len(UNITS)), np.int64)))
            possible = possible_centres(np.stack(rows["low"].to_numpy()), np.stack(rows["high"].to_numpy()), centres)
            for may, n, total, data in zip(possible, rows["n"], rows["sums"], rows["data"]):
                left = np.flatnonzero(may)
                if len(left) == 1:
                    counts[left] += n
                    sums[left[0]] += total.reshape(dims, -1)
                    continue
                x = np.frombuffer(data, np.float64).reshape(-1, dims)
                d2 = np.zeros((len(x), len(left)))
                for j in range(dims):
                    d2 += (x[:, j : j + 1] - centres[left, j]) ** 2
                pick = d2.argmin(axis=1)
                counts[left] += np.bincount(pick, minlength=len(left))
                sums[left] += exact_sums(x, pick, len(left))
            sums[:] = carried(sums)
    for key, (counts, sums) in found.items():
        yield _rows(by, [key] * len(counts), models[key][0], counts, sums)


def add_up(batches: Iterable[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of ``nearest_sums`` with those of the same fit and centre added."""
    found: dict = {}
    for batch in batches:
        keys = zip(*(batch[name] for name in by)) if by else [()] * len(batch)
        for key, center_id, n, sums in zip(keys, batch["center_id"], batch["n"], batch["sums"]):
            sums = np.asarray(sums).reshape(-1, len(UNITS))
            old = found.get((key, center_id))
            found[key, center_id] = (n, sums) if old is None else (old[0] + n, carried(old[1] + sums))
    if found:
        yield _rows(by, [key for key, _ in found], [c for _, c in found], np.array([n for n, _ in found.values()]), np.stack([s for _, s in found.values()]))


def _rows(by: list[str], keys: list[tuple], ids: Iterable[int], counts: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    rows = pd.DataFrame({"center_id": ids, "n": counts, "sums": list(sums.reshape(len(sums), -1))})
    for i, name in enumerate(by):
        rows.insert(i, name, [key[i] for key in keys])
    return rows[rows["n"] > 0]
