"""Chain seed matches between two documents and align each chain into passages."""

from collections.abc import Callable, Iterator, Sequence
from itertools import compress, count, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

from risecast.llm.words import BASE

# A passage extends past its outer seeds while each edit is followed by over two matching words.
EXTENSION_EDIT_COST = 3

# (document position, source position)
Match = tuple[int, int]
# (document position, source position, cumulative edits)
Point = tuple[int, int, int]


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """Fenwick tree for exclusive prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, least: tuple) -> None:
        self._least = least
        self._nodes = [least] * (size + 1)

    def enter(self, index: int, value: tuple) -> None:
        nodes = self._nodes
        index += 1
        while index < len(nodes) and nodes[index] < value:
            nodes[index] = value
            index += index & -index

    def below(self, index: int) -> tuple:
        nodes, best = self._nodes, self._least
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def build_collinear_chains(matches: Sequence[Match], max_gap: int) -> list[list[Match]]:
    """Partition matches into chains that increase in both documents, highest score first.

    Each match scores ``2 * max_gap``, and each step is penalized by the words it spans in both
    documents. The penalty separates into one term per endpoint, so a match's best predecessor is a
    prefix maximum over source positions. Chains are split at steps longer than ``max_gap`` words.
    """
    # Fast path: matches are usually collinear already, and every step increases the score.
    matches = sorted(matches)
    if matches and all(
        0 < x - a < max_gap and 0 < y - b < max_gap
        for (a, b), (x, y) in pairwise(matches)
    ):
        return [matches]
    matches = sorted(matches, key=lambda match: (match[0], -match[1]))
    rank = {
        source: i for i, source in enumerate(sorted({source for _, source in matches}))
    }
    tree = PrefixMaxTree(len(rank), least=(0, -1))
    scores, predecessors = [], []
    for i, (position, source) in enumerate(matches):
        value, best = tree.below(rank[source])
        prefix_score = value - position - source
        scores.append(2 * max_gap + max(prefix_score, 0))
        predecessors.append(best if prefix_score >= 0 else -1)
        tree.enter(rank[source], (scores[i] + position + source, i))

    chains, unvisited = [], set(range(len(matches)))
    for i in sorted(unvisited, key=lambda end: -scores[end]):
        successor = None
        while i in unvisited:
            unvisited.remove(i)
            position, source = matches[i]
            if (
                successor is None
                or max(successor[0] - position, successor[1] - source) > max_gap
            ):
                chains.append([])
            chains[-1].append(matches[i])
            successor, i = matches[i], predecessors[i]
    return [chain[::-1] for chain in chains]


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Match],
    seed_words: int,
    reach: int,
    min_similarity: float,
    end_words: int | None = None,
) -> Iterator[Passage]:
    """Verify the seeds, align the gaps between them, and extend the ends by up to ``reach`` words.

    Yields the whole chain as one passage if its similarity (one minus word edits per word) is at
    least ``min_similarity``, and otherwise each maximal segment that meets the threshold. If the
    chain leaves a diagonal whose exact match continues past those passages, that run is yielded too.

    An extension is accepted regardless of its edit penalty if it ends in ``end_words`` matching
    words, which defaults to the seed length.
    """
    end_words = end_words or seed_words

    def is_similar(length, edits):
        return (length - edits) / length >= min_similarity

    def extend_left(x: int, y: int, edits: int) -> list[Point]:
        before = words[max(0, x - reach) : x][::-1], source[max(0, y - reach) : y][::-1]
        return [
            (x - a, y - b, edits - cost)
            for a, b, cost in _find_extensions(*before, end_words)
        ]

    def extend_right(x: int, y: int, edits: int) -> list[Point]:
        x, y = x + seed_words, y + seed_words
        after = words[x : x + reach], source[y : y + reach]
        return [
            (x + a, y + b, edits + cost)
            for a, b, cost in _find_extensions(*after, end_words)
        ]

    def make_passage(start: Point, end: Point) -> Passage:
        return Passage(start[0], end[0], start[1], end[1], end[2] - start[2])

    def find_longest_segments() -> Iterator[Passage]:
        starts_by_run = [outer_starts, *[extend_left(*first) for first, _ in runs[1:]]]
        ends_by_run = [*[extend_right(*last) for _, last in runs[:-1]], outer_ends]
        ends = np.array([end for run_ends in ends_by_run for end in run_ends])
        for run_starts, run_ends in zip(starts_by_run, ends_by_run):
            for start in run_starts:
                valid_ends = ends[
                    is_similar(ends[:, 0] - start[0], ends[:, 2] - start[2])
                ]
                if len(valid_ends):
                    yield make_passage(
                        start, valid_ends[valid_ends[:, 0].argmax()].tolist()
                    )
            ends = ends[len(run_ends) :]

    # The first and last seed of each exact-match run.
    runs: list[list[Point]] = []
    breakpoints: set[Match] = set()
    for x, y in chain:
        if (
            x + seed_words > len(words)
            or words[x : x + seed_words] != source[y : y + seed_words]
        ):
            continue
        last_x, last_y, edits = runs[-1][1] if runs else (x, y, 0)
        if last_x - last_y != x - y:
            breakpoints |= {(last_x, last_y), (x, y)}
            # Repetitive text matches at many offsets. Switching diagonals would add spurious edits.
            ungapped = words[last_x : x + seed_words]
            if ungapped == source[last_y : last_y + len(ungapped)]:
                continue
        gap_edits = edit_distance(words[last_x:x], source[last_y:y])
        if gap_edits or not runs:
            runs.append([(x, y, edits + gap_edits)] * 2)
        else:
            runs[-1][1] = (x, y, edits)
    if not runs:
        return

    outer_starts = extend_left(*runs[0][0])
    outer_ends = extend_right(*runs[-1][1])
    full = make_passage(outer_starts[-1], outer_ends[-1])
    segments = (
        [full]
        if is_similar(full.end - full.start, full.edits)
        else find_longest_segments()
    )
    passages: list[Passage] = []
    for passage in sorted(segments, key=lambda p: (p.start, -p.end, p.edits)):
        if not passages or passage.end > passages[-1].end:
            passages.append(passage)
    yield from passages

    def is_covered(start: int, end: int) -> bool:
        return any(
            passage.start <= start and end <= passage.end for passage in passages
        )

    for x, y in breakpoints:
        if not is_covered(x - reach, x + seed_words + reach):
            run = make_passage(extend_left(x, y, 0)[0], extend_right(x, y, 0)[0])
            if not is_covered(run.start, run.end):
                yield run


def edit_distance(a: list[int], b: list[int], limit: int | None = None) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1`` if ``limit`` is given."""
    if a == b:
        return 0
    # For equal lengths a shift costs two edits, so a Hamming distance of up to two is exact.
    if len(a) != len(b) or (edits := sum(map(ne, a, b))) > 2:
        # Strip the common prefix and suffix, which do not affect the distance.
        for _ in range(2):
            prefix_len = _common_prefix_length(a, b)
            a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
        edits = _prefix_distances(a, b)(len(a), len(b))
    return edits if limit is None else min(edits, limit + 1)


def extension_edits(a: np.ndarray, b: np.ndarray, end_words: int) -> np.ndarray:
    """Compute the minimum edits to extend a seed by 0, 1, 2... words of ``a`` for a batch of pairs.

    ``a`` and ``b`` have the same shape, with one column per pair. An extension must end in
    ``end_words`` matching words, or its cost is infinite. The DP tables are filled by anti-diagonal.
    """
    size = len(a)
    dtype = np.min_scalar_type(2 * len(a) + end_words)
    sentinel = dtype.type(np.iinfo(dtype).max)
    edits, runs = np.zeros((2, 3, size + 1, a.shape[1]), dtype)
    best = np.full_like(edits[0], sentinel)
    best[0], runs[0, 0], edits[1] = 0, end_words, 1
    for diagonal in range(2, 2 * size + 1):
        curr = diagonal % 3
        prev = (diagonal - 1) % 3
        prev2 = (diagonal - 2) % 3
        low = max(1, diagonal - size)
        high = min(size, diagonal - 1)
        cells = slice(low, high + 1)
        above = slice(low - 1, high)
        equal = (a[above] == b[above][::-1]).view(np.uint8)
        indel_cost = np.minimum(edits[prev, above], edits[prev, cells]) + 1
        np.minimum(indel_cost, edits[prev2, above] + 1 - equal, out=edits[curr, cells])
        np.multiply(runs[prev2, above] + 1, equal, out=runs[curr, cells])
        is_short_run = (runs[curr, cells] < end_words).view(np.uint8)
        np.minimum(
            best[cells], edits[curr, cells] | is_short_run * sentinel, out=best[cells]
        )
        if diagonal <= size:
            edits[curr, 0] = edits[curr, diagonal] = diagonal
            runs[curr, 0] = 0
    return np.where(best == sentinel, np.float32("inf"), best)


def exact_extensions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each row pair, or -1 if edits might extend the match.

    ``a`` and ``b`` must be padded with two different negative values.
    """
    prefix_lens = np.logical_and.accumulate(a == b, axis=1).sum(axis=1)
    size = a.shape[1] - EXTENSION_EDIT_COST + 1
    keys = []
    is_past_prefix = np.arange(size) >= prefix_lens[:, None]
    for side, words in enumerate((a, b)):
        hashes = np.zeros((len(words), size), np.uint32)
        for offset in range(EXTENSION_EDIT_COST):
            hashes += words.view(np.uint32)[:, offset : offset + size]
            hashes *= np.uint32(BASE >> 32)
        is_run = is_past_prefix & (words[:, EXTENSION_EDIT_COST - 1 :] >= 0)
        keys.append((hashes >> 1 << 1 | side) * is_run)
    # After sorting, a run shared by both sides gives adjacent keys that differ only in the low bit.
    keys = np.sort(np.hstack(keys), axis=1)
    return np.where((keys[:, 1:] ^ keys[:, :-1] == 1).any(axis=1), -1, prefix_lens)


def _find_extensions(a: list[int], b: list[int], end_words: int) -> list[Point]:
    """Return prefix alignments of increasing length as (length in ``a``, length in ``b``, edits).

    The first is exact. The rest end in a matching run that either outweighs the edit penalty or is
    at least ``end_words`` long.
    """
    prefix_len = _common_prefix_length(a, b)
    a = a[prefix_len:]
    b = b[prefix_len:]
    extensions = [(prefix_len, prefix_len, 0)]
    best = 0
    if runs := _common_runs(a, b, end_words):
        distance = _prefix_distances(a[: max(runs)[0]], b)
        for i, edits, j in sorted((i, distance(i, j), j) for i, j in runs):
            score = min(i, j) - EXTENSION_EDIT_COST * edits
            if prefix_len + i > extensions[-1][0] and (score > best or runs[i, j]):
                extensions.append((prefix_len + i, prefix_len + j, edits))
                best = score
    return extensions


def _common_prefix_length(a: list[int], b: list[int]) -> int:
    """Return the length of the common prefix, in words."""
    return next(compress(count(), map(ne, a, b)), min(len(a), len(b)))


def _common_runs(a: list[int], b: list[int], n: int) -> dict[Match, bool]:
    """Map the end positions of each common run to whether it has at least ``n`` words.

    Only runs long enough to offset the penalty of one edit are included.
    """
    size = EXTENSION_EDIT_COST
    runs = {}
    ngram_index = {}
    if min(len(a), len(b)) < size:
        return runs
    shifted_a = [a[k:] for k in range(size)]
    shifted_b = [b[k:] for k in range(size)]
    if common := set(zip(*shifted_a)).intersection(zip(*shifted_b)):
        # Group positions by the next word so the many runs that keep matching are skipped at once.
        for j in compress(count(size), map(common.__contains__, zip(*shifted_b))):
            by_next_word = ngram_index.setdefault(tuple(b[j - size : j]), {})
            by_next_word.setdefault(b[j] if j < len(b) else None, []).append(j)
        for i in compress(count(size), map(common.__contains__, zip(*shifted_a))):
            for word, ends in ngram_index[tuple(a[i - size : i])].items():
                if i == len(a) or word != a[i]:
                    for j in ends:
                        runs[i, j] = min(i, j) >= n and a[i - n : i] == b[j - n : j]
    return runs


def _prefix_distances(a: list[int], b: list[int]) -> Callable[[int, int], int]:
    """Return a function giving the edit distance between ``a[:i]`` and ``b[:j]``.

    Uses Myers' bit-vector algorithm: each DP row is stored as bitmasks of its +1 deltas (``vp``)
    and -1 deltas (``vn``).
    """
    match_masks, full_mask = {}, (1 << len(b)) - 1
    for j, word in enumerate(b):
        match_masks[word] = match_masks.get(word, 0) | 1 << j
    rows = [(full_mask, 0)]
    for word in a:
        (vp, vn), eq = rows[-1], match_masks.get(word, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        rows.append(((hn | ~(d0 | hp)) & full_mask, hp & d0 & full_mask))

    def distance(i: int, j: int) -> int:
        (vp, vn), prefix_mask = rows[i], (1 << j) - 1
        return i + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()

    return distance
