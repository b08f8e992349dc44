"""A linear-chain conditional random field over the tokens of many texts at once.

Tokens are runs of letters, digits and ``+/_.-``, and single other characters.
Each is described by its shape, by the words around it and by the kind of
file. All steps are array operations over a batch of texts, the Viterbi
algorithm included, so the length of single texts does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from riskloom.llm.words import scramble

OUTSIDE, BEGIN, INSIDE = range(3)
#: Places, counted from the token, whose words describe it.
AROUND = (-4, -3, -2, -1, 1, 2)
#: Sizes of the features that are no words: a constant, shape, changes between digits and others, signs, and two of the file.
SHAPES = (1, 7 * 5 * 4, 7, 16, 4, 4)
NEVER = -1e9
#: Tokens in a row that the Viterbi algorithm goes through at a time; rows are worked on side by side.
ROW = 512

SPACE, WORD, SIGN = range(3)
_CLASS = np.array([SPACE if chr(c).isspace() or c < 32 else WORD if chr(c).isalnum() or chr(c) in "+/_.-" else SIGN for c in range(128)], np.int8)
#: Bits of a character: digit, capital, small letter, and which of ``+_.-`` it is.
_FLAGS = np.array([sum(bool(is_so) << i for i, is_so in enumerate([c < 128 and chr(c).isdigit(), c < 128 and chr(c).isupper(), c < 128 and chr(c).islower(), *(chr(c) == sign for sign in "+_.-")])) for c in range(129)], np.uint8)
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Tokens:
    """Tokens of a batch: their text's number, start and end in it, the hash of their lower-case form, and other features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    shape: np.ndarray


@lru_cache(4)
def _powers_to(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; lengths are rounded up, so that they can be kept."""
    return _powers_to(base, 1 << max(10, n.bit_length()))[:n]


def file_kind(text: str) -> tuple[int, int]:
    """How many assignments and how much code a text seems to have, both from 0 to 3."""
    lines = text.count("\n") + 1
    return min(3, 4 * text.count("=") // lines), min(3, 4 * (text.count(";") + text.count("{")) // lines)


def tokenize(texts: list[str], kinds: list[tuple[int, int]] | None = None) -> Tokens:
    """All tokens of ``texts``; ``kinds`` are their :func:`file_kind`, if known."""
    kinds = [file_kind(t) for t in texts] if kinds is None else kinds
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    kind = np.full(len(codes) + 2, SPACE, np.int8)
    kind[1:-1] = np.where(codes < 128, _CLASS[np.minimum(codes, 127)], SIGN)
    here = kind[1:-1]
    start = np.flatnonzero((here == SIGN) | ((here == WORD) & (kind[:-2] != WORD)))
    end = np.flatnonzero((here == SIGN) | ((here == WORD) & (kind[2:] != WORD))) + 1
    text = np.searchsorted(firsts, start, "right") - 1
    if not len(start):
        return Tokens(text, start, end, np.zeros(0, np.uint64), np.zeros((0, len(SHAPES)), np.int64))

    flags = _FLAGS[np.minimum(codes, 128)]
    digit = flags & 1
    changed = np.concatenate([[0], (digit[1:] != digit[:-1]) & (here[1:] == WORD) & (here[:-1] == WORD)])
    # what follows a token up to the next one is white space, which adds nothing
    has, digits, changes = np.bitwise_or.reduceat(flags, start), np.add.reduceat(digit.astype(np.int32), start), np.add.reduceat(changed.astype(np.int32), start)
    size = np.searchsorted([3, 6, 8, 12, 20, 32], end - start, "right")
    about = np.array(kinds, np.int64).reshape(-1, 2)[text]
    shape = np.stack([0 * start, (size * 5 + 4 * digits // (end - start)) * 4 + (has >> 1 & 3), np.minimum(changes, 6), has >> 3, about[:, 0], about[:, 1]], 1)

    small = (codes + np.uint32(1) + np.uint32(16) * (flags & 2)).astype(np.uint64) * (here != SPACE)
    word = scramble(np.add.reduceat(small * _powers(_BASE, len(codes)), start) * _powers(pow(_BASE, -1, 2**64), len(codes))[start])
    return Tokens(text, start - firsts[text], end - firsts[text], word, shape)


def best_tags(scores: np.ndarray, moves: np.ndarray, row: int = ROW) -> np.ndarray:
    """The most likely tags of a chain that starts and ends outside (Viterbi).

    The chain is cut into rows. First every row's best ways from each tag to
    each tag are found, side by side; these give the tag that each row ends on,
    and a second pass then follows the way within the rows.
    """
    n = len(scores)
    rows = -(-(n + 1) // row)
    padded = np.full((rows * row, 3), NEVER)
    padded[n:, OUTSIDE] = 0.0
    padded[:n] = scores
    padded = np.ascontiguousarray(padded.reshape(rows, row, 3).transpose(1, 2, 0))
    ways = np.where(np.eye(3, dtype=bool), 0.0, NEVER)[:, :, None].repeat(rows, 2)  # from the tag before the row to the current one
    came = np.zeros((row, 3, 3, rows), np.int8)
    for i in range(row):
        steps = np.empty_like(ways)
        for tag in range(3):
            best = ways[:, 0] + moves[0, tag]
            for before in (1, 2):
                other = ways[:, before] + moves[before, tag]
                came[i, :, tag][other > best] = before
                best = np.maximum(best, other)
            steps[:, tag] = best + padded[i, tag]
        ways = steps
    reached, entered = np.array([0.0, NEVER, NEVER]), []
    for r in range(rows):
        steps = reached[:, None] + ways[:, :, r]
        entered.append(steps.argmax(axis=0))
        reached = steps.max(axis=0)
        reached = reached - reached.max()
    last, first, tag = np.empty(rows, np.int64), np.empty(rows, np.int64), OUTSIDE
    for r in range(rows - 1, -1, -1):
        last[r], first[r] = tag, entered[r][tag]
        tag = first[r]
    tags, side = np.empty((rows, row), np.int64), np.arange(rows)
    for i in range(row - 1, -1, -1):
        tags[:, i] = last
        last = came[i][first, last, side]
    return tags.ravel()[:n]


@dataclass
class TagModel:
    """The field: known words (sorted hashes), one row of weights per feature and one column per tag, and weights of moves between tags."""

    vocabulary: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def features(self, tokens: Tokens) -> np.ndarray:
        """Row numbers of ``weights`` for every token. Row 0 is that of unknown words and of places beyond the text."""
        columns = list((tokens.shape + 1 + np.cumsum([0, *SHAPES[:-1]])).T)
        for rows, where in self.words_around(tokens):
            columns.append(np.zeros(len(tokens.text), np.int64))
            columns[-1][where] = rows
        return np.stack(columns, 1)

    def words_around(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every place around a token: rows of ``weights`` of the known words there, and the tokens they describe."""
        place = np.searchsorted(self.vocabulary, tokens.word)
        known = np.flatnonzero(np.append(self.vocabulary, np.uint64(0))[place] == tokens.word)
        for i, shift in enumerate(AROUND):
            where = known - shift
            inside = (where >= 0) & (where < len(place))
            inside[inside] = tokens.text[where[inside]] == tokens.text[known[inside]]
            yield 1 + sum(SHAPES) + i * len(self.vocabulary) + place[known[inside]], where[inside]

    def tag(self, tokens: Tokens) -> np.ndarray:
        """Every token's tag; texts are decoded as one chain with an outside token between them."""
        n = len(tokens.text)
        if not len(self.weights) or not n:
            return np.zeros(n, np.int64)
        first = 1 + np.cumsum([0, *SHAPES])
        constant, size, changes, signs, assignments, code = (self.weights[a:b] for a, b in zip(first, first[1:]))
        both = lambda a, b: (a[:, None] + b[None, :]).reshape(-1, 3)
        shape = tokens.shape.T
        found = (size + constant)[shape[1]]
        found += both(changes, signs)[shape[2] * len(signs) + shape[3]]
        found += both(assignments, code)[shape[4] * len(code) + shape[5]]
        for rows, where in self.words_around(tokens):
            found[where] += self.weights[rows]
        place = np.arange(n) + tokens.text  # room for one more token before every text
        scores = np.full((place[-1] + 1, 3), NEVER)
        scores[:, OUTSIDE] = 0.0
        scores[place] = found
        return best_tags(scores, self.moves)[place]


NOTHING = TagModel(np.zeros(0, np.uint64), np.zeros((0, 3)), np.zeros((3, 3)))


def _allowed(moves: np.ndarray) -> np.ndarray:
    """A secret's inside follows only its beginning or inside."""
    moves = moves.copy()
    moves[OUTSIDE, INSIDE] = NEVER
    return moves


def train(tokens: Tokens, tags: np.ndarray, importance: np.ndarray, steps: int = 70, penalty: float = 0.05, rare: int = 3) -> TagModel:
    """The field that fits the ``tags`` of short texts best, each text counting with its ``importance``.

    Maximum likelihood with a quadratic penalty, by adaptive gradient steps over
    all texts at once. Only words near a secret, seen at least ``rare`` times, are
    told apart. Without any secret the model tags nothing.
    """
    if not (tags != OUTSIDE).any():
        return NOTHING
    near = np.clip(np.flatnonzero(tags != OUTSIDE)[:, None] + np.array(AROUND), 0, len(tags) - 1)
    words, counts = np.unique(tokens.word, return_counts=True)
    words = np.intersect1d(words[counts >= rare], tokens.word[near])
    model = TagModel(words, np.zeros((1 + sum(SHAPES) + len(AROUND) * len(words), 3)), np.zeros((3, 3)))
    _, first, sizes = np.unique(tokens.text, return_index=True, return_counts=True)
    shape = (int(sizes.max()) + 1, len(sizes))
    column = np.arange(len(tags)) - np.repeat(first, sizes)
    order = np.argsort(-sizes, kind="stable")  # longest first, so that those that go on are always the first ones
    row = np.repeat(np.argsort(order), sizes)
    importance, sizes = importance[tokens.text[first]][order], sizes[order]
    going = [int(n) for n in np.searchsorted(-sizes, -np.arange(shape[0]), "right")]
    alike, same = np.unique(model.features(tokens), axis=0, return_inverse=True)  # tokens with equal features
    used, which = np.unique(alike, return_inverse=True)  # weights that never come up stay 0
    which, same = which.reshape(alike.shape), same.ravel()
    truth, outside = np.zeros((*shape, 3)), np.eye(3)[OUTSIDE]  # what follows a text is outside
    truth[sizes, np.arange(shape[1])] = outside
    wanted, counting = np.eye(3)[tags], importance[row][:, None]
    truth[column, row] = wanted
    true_moves = outside[:, None] * (importance @ truth[0]) + np.einsum("r,irb,irc->bc", importance, truth[:-1], truth[1:])
    weights, moves = np.zeros((len(used), 3)), np.zeros((3, 3))
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    # only what belongs to a text is ever written or read
    ahead, back, scale, chances = np.zeros_like(truth), np.ones_like(truth), np.ones((*shape, 1)), truth.copy()
    for _ in range(steps):
        scores = weights[which].sum(axis=1)[same]
        chances[column, row] = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(_allowed(moves))
        reached = np.broadcast_to(outside, chances[0].shape)
        for i, n in enumerate(going):
            reached = reached[:n] @ step * chances[i, :n]
            scale[i, :n] = reached.sum(axis=1, keepdims=True)
            ahead[i, :n] = reached = reached / scale[i, :n]
        pairs = np.zeros((3, 3))
        for i in range(shape[0] - 1, 0, -1):
            n = going[i]
            following = back[i, :n] * chances[i, :n] / scale[i, :n]
            back[i - 1, :n] = following @ step.T
            pairs += (ahead[i - 1, :n] * importance[:n, None]).T @ following * step
        gap = (wanted - ahead[column, row] * back[column, row]) * counting
        gaps = [np.bincount(same, gap[:, y], len(which)) for y in range(3)]
        slope_w = np.stack([np.bincount(which.ravel(), np.repeat(g, which.shape[1]), len(used)) for g in gaps], 1) - penalty * weights
        slope_w[used == 0] = 0.0
        slope_m = true_moves - outside[:, None] * (importance @ (ahead[0] * back[0])) - pairs - penalty * moves
        seen_w += slope_w**2
        seen_m += slope_m**2
        weights += 0.3 * slope_w / np.sqrt(seen_w)
        moves += 0.3 * slope_m / np.sqrt(seen_m)
    model.weights[used] = weights
    model.moves = _allowed(moves)
    return model

